"""Removal of word passages that repeat across documents.

A window is a run of consecutive words of one document.  A word goes if some
window that covers it also starts in a document with a smaller id, so the
document with the smallest id keeps the passage.

Comparing every window with every other would shuffle one row per word.
Instead only short anchors at chosen word positions are compared first.  The
positions form a difference cover: for any two alignments of a shared window
some offset falls on a chosen position in both, so every shared window holds
an anchor that is shared too.  Windows around shared anchors are then compared
in full.  Both comparisons are exact groupings by hash, never pairs of
documents.  A passage that very many documents hold is settled inside each
task first, and one row per task stands for it in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.sources.tables import load

#: Word positions modulo 7; every difference modulo 7 occurs between two of them.
PERIOD, COVER = 7, (0, 1, 3)
#: Bits that anchor hashes leave unused, for a smaller shuffle; a false match only costs a closer look.
UNUSED = 16


def _rows(ids: pa.Array, rows: np.ndarray, hashes: np.ndarray, smallest: bool) -> pa.RecordBatch:
    """Rows to group by ``key``; ``hash`` is null where it equals the key, which makes the shuffle smaller."""
    keys, rows, hashes, known = W.settle(ids, rows, hashes, smallest, 0 if smallest else UNUSED)
    return pa.RecordBatch.from_arrays(
        [pa.array(W.signed(keys)), ids.take(pa.array(rows)), pa.array(W.signed(hashes), mask=keys == hashes), pa.array(known)],
        names=["key", "id", "hash", "known"])


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            found = W.find_words(batch.column("text"))
            at, hashes = found.ngrams(size)
            chosen = np.isin((at - found.first[found.doc[at]]) % PERIOD, COVER)
            yield _rows(batch.column("id"), found.doc[at[chosen]], hashes[chosen] >> np.uint64(UNUSED), smallest=False)
    return run


def _windows(window: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            found = W.find_words(batch.column("text"))
            at, hashes = found.ngrams(size)
            shared = np.unique(W.list_column(batch, "hashes")[0].view(np.uint64))
            near = np.zeros(len(found.hash) + 1, bool)
            near[at] = np.isin(hashes >> np.uint64(UNUSED), shared) & np.isin((at - found.first[found.doc[at]]) % PERIOD, COVER)
            seen = np.concatenate([[0], np.cumsum(near)])
            at, hashes = found.ngrams(window)
            held = seen[at + window - size + 1] > seen[at]
            yield _rows(batch.column("id"), found.doc[at[held]], hashes[held], smallest=True)
    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            found = W.find_words(batch.column("text"))
            at, hashes = found.ngrams(window)
            gone, row = W.list_column(batch, "hashes")
            own = lambda h, doc: W.mix(h ^ W.mix(doc.astype(np.uint64)))
            hit = np.isin(own(hashes, found.doc[at]), own(gone.view(np.uint64), row))
            removed = W.cover(len(found.hash), at[hit], window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.counts()), pa.array(found.counts(removed)),
                 found.joined(~removed)], names=["id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13) -> DataFrame:
    """Drop every word covered by a ``window`` that also starts in a document with a smaller id.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``text`` (kept words
    joined by one space), one row per input row; other columns are not read.
    Words are separated by ASCII white space.  A null text has no words and
    gives an empty text.  Rows that repeat an id count as one document.  A row
    with a null id keeps all its words and takes none from others.
    """
    size = window - PERIOD + 1
    if size < 1:
        raise ValueError(f"window must be at least {PERIOD}")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = f"key long, id {kind}, hash long, known boolean"
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = texts.where("id is not null")
    dealt = named.repartition(parts, "id")  # both joins below share this one exchange of the texts
    group = Window.partitionBy("key")

    anchors = named.mapInArrow(_anchors(size), rows)
    shared = (anchors.withColumn("least", F.min("id").over(group)).withColumn("most", F.max("id").over(group))
              .where("known or least < most").groupBy("id").agg(F.collect_set(F.coalesce("hash", "key")).alias("hashes")))
    windows = dealt.join(shared, "id").mapInArrow(_windows(window, size), rows)
    gone = (windows.withColumn("least", F.min("id").over(group)).where("known or least < id")
            .groupBy("id").agg(F.collect_set(F.coalesce("hash", "key")).alias("hashes")))
    nameless = texts.where("id is null").withColumn("hashes", F.lit(None).cast("array<long>"))
    out = f"id {kind}, n_words long, n_removed long, text string"
    return (dealt.join(gone, "id", "left").mapInArrow(_remove(window), out)
            .unionByName(nameless.mapInArrow(_remove(window), out)).withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document after repeated 13-word passages go, with a digest of the kept text."""
    kept = remove_repeated_passages(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "text")
