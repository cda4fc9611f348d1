"""Removal of lines that many documents share, such as menus and notices.

Documents are split into lines, each line's normalised form is hashed, and the
distinct documents of each hash are counted.  A line held by too many documents
stays only in the one with the largest id.  The remaining lines are put back
together by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.sources.tables import load


def _lines(texts: pa.Array, min_chars: int) -> tuple[W.Words, np.ndarray]:
    """Lines of each text with the hash of their normalised form, and which are long enough to count.

    White space at both ends is left out of the hash, and A-Z equal a-z.  Every
    text has at least one line.
    """
    data, offsets = W.string_bytes(texts)
    n = len(offsets) - 1
    feeds = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    end = np.sort(np.concatenate([offsets[1:], feeds]), kind="stable")
    doc = np.repeat(np.arange(n), 1 + np.diff(np.searchsorted(feeds, offsets)))
    solid = np.flatnonzero(~W.WHITE_SPACE[data])
    low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
    full = high > low
    key_start, key_end = start.copy(), start.copy()
    key_start[full], key_end[full] = solid[low[full]], solid[high[full] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a character
    found = W.Words(data, start, end, W.span_hashes(data, key_start, key_end, lower=True), doc,
                    np.searchsorted(doc, np.arange(n + 1)))
    return found, chars[key_end] - chars[key_start] >= min_chars


def _keys(min_chars: int, most: int | None):
    """Hashes of the lines of each document, once each; of at most the ``most`` largest ids in a chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            found, counts = _lines(batch.column("text"), min_chars)
            rank = batch.column("id").to_pandas().rank(method="dense", ascending=False).to_numpy(np.int64)
            doc, hashes = found.doc[counts], found.hash[counts]
            by = np.lexsort((rank[doc], hashes))
            doc, hashes = doc[by], hashes[by]
            new_hash = np.ones(len(by), bool)
            new_hash[1:] = hashes[1:] != hashes[:-1]
            new = new_hash.copy()
            new[1:] |= rank[doc[1:]] != rank[doc[:-1]]
            doc, hashes, new_hash = doc[new], hashes[new], new_hash[new]
            if most:
                first = np.flatnonzero(new_hash)
                at = np.arange(len(doc)) - np.repeat(first, np.diff(np.append(first, len(doc))))
                doc, hashes = doc[at < most], hashes[at < most]
            yield pa.RecordBatch.from_arrays([pa.array(W.signed(hashes)), batch.column("id").take(pa.array(doc))],
                                             names=["hash", "id"])
    return run


def _rebuild(min_chars: int, others: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            found, counts = _lines(batch.column("text"), min_chars)
            gone, row = W.list_column(batch, "hashes")
            own = lambda h, doc: W.mix(h ^ W.mix(doc.astype(np.uint64)))
            dropped = counts & np.isin(own(found.hash, found.doc), own(gone.view(np.uint64), row))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.counts()), pa.array(found.counts(dropped)),
                 found.joined(~dropped, 0x0A), *(batch.column(c) for c in others)],
                names=["id", "n_lines", "n_dropped", "text", *others])
    return run


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                      min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents from all but the one with the largest id.

    Lines are compared without the ASCII white space at their ends and with A-Z
    as a-z; those of fewer than ``min_chars`` characters always stay.  Returns the
    rows of ``docs`` with their new texts, ``n_lines`` (before dropping) and
    ``n_dropped``, which replace columns of these names.

    A null or empty text is one empty line and gives an empty text.  Rows that
    repeat an id count as one document.  A row with a null id keeps all its
    lines and doesn't count.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    others = W.other_columns(docs, id_col, text_col, "n_lines", "n_dropped")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *W.numbered(others))
    named = texts.select("id", "text").where("id is not null")
    rows = f"hash long, id {kind}"
    shared = (named.mapInArrow(_keys(min_chars, min_docs), rows).distinct()
              .groupBy("hash").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
              .where(F.col("n") >= min_docs).select("hash", "keeper"))
    gone = (named.mapInArrow(_keys(min_chars, None), rows).join(shared, "hash").where("id < keeper")
            .groupBy("id").agg(F.collect_set("hash").alias("hashes")))
    out = W.row_type(docs, others, f"id {kind}, n_lines long, n_dropped long, text string")
    return (texts.join(gone, "id", "left").mapInArrow(_rebuild(min_chars, out.names[4:]), out)
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_lines", "n_dropped",
                    *W.named_again(others)))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document before and after dropping shared ones, with a digest of the kept text."""
    kept = drop_shared_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "text")
