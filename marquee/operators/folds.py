"""Ordered folds per key, for rules whose every step depends on earlier output.

Some rules cannot be written as a window frame or running sum because each
step reads state produced by the previous steps (a name taken by an earlier
add, the replies accepted so far).  They run as a fold: rows are
hash-partitioned by key, sorted by key and order inside each partition, and
streamed through a small Python step in Arrow batches.  Only the state of the
current key is held, so a key with very many rows is streamed, never
collected into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def sorted_fold(df: DataFrame, keys: list[str], order: list[str], init: Callable[[], object],
                step: Callable[[object, dict], tuple[object, list[dict]]], schema: str,
                finish: Callable[[tuple, object], list[dict]] | None = None) -> DataFrame:
    """Run ``step(state, row) -> (state, out_rows)`` over each key's rows in order.

    ``init()`` gives a fresh state for each key; ``finish(key, state)`` may
    emit rows when a key ends.  ``schema`` is the DDL of the emitted rows.
    """
    out_cols = [f.split()[0].strip("`") for f in _split_ddl(schema)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, buf = None, None, []
        for pdf in batches:
            for row in pdf.to_dict("records"):
                key = tuple(row[k] for k in keys)
                if key != current:
                    if current is not None and finish:
                        buf.extend(finish(current, state))
                    current, state = key, init()
                state, emitted = step(state, row)
                buf.extend(emitted)
            if len(buf) >= 4096:
                yield pd.DataFrame(buf, columns=out_cols, dtype=object)
                buf = []
        if current is not None and finish:
            buf.extend(finish(current, state))
        yield pd.DataFrame(buf, columns=out_cols, dtype=object)

    return (df.repartition(*keys).sortWithinPartitions(*keys, *order)
            .mapInPandas(run, schema))


def _split_ddl(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts
