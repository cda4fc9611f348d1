"""Documents that share most of their word sequences.

Two documents are linked if the Jaccard similarity of their shingle sets
reaches a threshold.  Similar sets must share a shingle among the first few of
each, in any common order, so only these prefixes are joined.  The order is
rare-first, which keeps passages that many documents hold out of the prefixes.

A first pass orders shingles by their rarest word and drops the documents that
share too few of their leading shingles with others.  The rest are joined in the
same order, but with shingles that many sets hold last and by their exact count.
Only those few have to be sent back to their documents.  Length, position and the
spread of the shingles over hash ranges rule out most pairs before the sets are
compared.

In a group of many near copies every document would meet every other.  Each is
first compared with one member per prefix shingle.  Only documents that these
links leave in different components are then compared with each other, so the
components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.llm.components import connected_components
from marquee.plans.common import materialize
from marquee.sources.tables import load

#: A word is common if it makes up this part of all words, so there are at most so many common words.
COMMON = 1 << 17
#: Sets that hold a frequent shingle, at least.
FREQUENT = 16
#: A set's spread: for 64 times as many hash ranges, a bit that is set if it has an odd number of shingles there.
SPREAD = 8
#: Bits that the first pass leaves unused in hashes, for a smaller shuffle; a false match only keeps a document.
UNUSED = 16


class Shingles:
    """Distinct shingles of each text, ordered by text and then from rare to common."""

    def __init__(self, texts: pa.Array, size: int, common: tuple[np.ndarray, np.ndarray] | None = None):
        found = W.find_words(texts, lower=True)
        count = np.zeros(len(found.hash), np.int64)
        if common is not None and len(common[0]) and len(count):
            at = np.minimum(np.searchsorted(common[0], found.hash), len(common[0]) - 1)
            count = np.where(common[0][at] == found.hash, common[1][at], 0)
        start, hashes = found.ngrams(size)
        rarest = count[start]
        for j in range(1, size):
            np.minimum(rarest, count[start + j], out=rarest)
        parts = [(found.doc[start], rarest, hashes)]
        for n in range(1, size):  # a text of fewer words is one shingle
            own = np.flatnonzero(found.counts() == n)
            whole = W.sequence_hash([found.hash[found.first[own] + j] for j in range(n)])
            parts.append((own, np.min([count[found.first[own] + j] for j in range(n)], axis=0), whole))
        doc, rarest, hashes = map(np.concatenate, zip(*parts))
        order = np.lexsort((hashes, rarest, doc))
        doc, hashes = doc[order], hashes[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
        self.doc, self.hash = doc[new], hashes[new]
        self.counts = np.bincount(self.doc, minlength=len(texts))
        self.first = np.concatenate([[0], np.cumsum(self.counts)])

    def leading(self, similarity: int) -> np.ndarray:
        """Mask over the first shingles of each text, half as many again as its prefix."""
        lacking = self.counts - -(-self.counts * similarity // 100)
        return np.arange(len(self.doc)) - self.first[self.doc] < (lacking + lacking // 2 + 1)[self.doc]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that are common inside a chunk, and the number of all words as a row without a hash."""
    for batch in W.chunks(batches, "text"):
        found = W.find_words(batch.column("text"), lower=True)
        hashes, counts = np.unique(found.hash, return_counts=True)
        often = counts * COMMON >= len(found.hash)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*W.signed(hashes[often]).tolist(), None], pa.int64()),
             pa.array(np.append(counts[often], len(found.hash)))], names=["hash", "count"])


def common_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of at most ``COMMON`` words, sorted by hash."""
    counts = materialize(texts.mapInArrow(_count_words, "hash long, count long").groupBy("hash")
                         .agg(F.sum("count").alias("count")), "common-words")
    total = (counts.where("hash is null").first() or (None, 0))[1]
    found = counts.where(F.col("hash").isNotNull() & (F.col("count") * COMMON >= total)).toArrow()
    hashes = found["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["count"].to_numpy()[order]


def _leading_rows(size: int, similarity: int, common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            own = Shingles(batch.column("text"), size, common.value)
            first = own.leading(similarity)
            keys, rows, _, known = W.settle(batch.column("id"), own.doc[first], own.hash[first] >> np.uint64(UNUSED),
                                            smallest=False, unused_bits=UNUSED)
            yield pa.RecordBatch.from_arrays([pa.array(W.signed(keys)), batch.column("id").take(pa.array(rows)),
                                              pa.array(known)], names=["key", "id", "known"])
    return run


def _set_ids(own: Shingles) -> pa.Array:
    """A hash of each text's set of shingles."""
    total = np.concatenate([[0], np.cumsum(own.hash, dtype=np.uint64)]).astype(np.uint64)
    return pa.array(W.signed(W.mix(total[own.first[1:]] - total[own.first[:-1]])))


def _sizes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            own = Shingles(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("id"), _set_ids(own), pa.array(own.counts)],
                                             names=["id", "set_id", "n"])
    return run


def _sets(size: int, common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            own = Shingles(batch.column("text"), size, common.value)
            ranges = (own.hash % np.uint64(64 * SPREAD)).astype(np.int64)
            odd = np.bincount(own.doc * 64 * SPREAD + ranges, minlength=batch.num_rows * 64 * SPREAD) % 2
            spread = np.packbits(odd.astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _set_ids(own), pa.array(own.counts),
                 pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * SPREAD, pa.int32()), pa.array(spread)),
                 pa.ListArray.from_arrays(pa.array(own.first, pa.int32()), pa.array(W.signed(own.hash)))],
                names=["id", "set_id", "n", "spread", "shingles"])
    return run


def _by_place(similarity: int):
    """Whether two prefix rows ``x`` and ``y`` of one shingle can belong to similar sets, by length and position."""
    return F.expr(f"100 * least(x.n, y.n) >= {similarity} * greatest(x.n, y.n) and {100 + similarity} * "
                  f"(least(x.place, y.place) + least(x.n - x.place, y.n - y.place)) >= {similarity} * (x.n + y.n)")


def _by_spread(similarity: int):
    """Whether sets ``x`` and ``y`` can be similar: ranges with a different parity hold a shingle of one set only."""
    apart = " + ".join(f"bit_count(x.spread[{k}] ^ y.spread[{k}])" for k in range(SPREAD))
    return F.expr(f"{100 + similarity} * (x.n + y.n - ({apart})) >= {2 * similarity} * (x.n + y.n)")


def _pairs(rows: DataFrame) -> DataFrame:
    """Each pair of ids once."""
    return rows.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs whose sets are similar."""
    one, other = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(one, "a").join(other, "b")
            .where((100 + similarity) * shared >= similarity * (F.size("a_set") + F.size("b_set"))).select("a", "b"))


def _prefixes(sets: DataFrame, similarity: int) -> DataFrame:
    """The first shingles of each set, so many that similar sets share one, with their places."""
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    frequent = materialize(shingles.groupBy("shingle").agg(F.count("*").alias("count")).where(F.col("count") >= FREQUENT),
                           "frequent-shingles")
    last = (shingles.join(frequent, "shingle").groupBy("id")
            .agg(F.sort_array(F.collect_set(F.struct("count", "shingle"))).getField("shingle").alias("last")))
    ordered = F.when(F.col("last").isNull(), F.col("shingles")).otherwise(
        F.concat(F.array_except("shingles", "last"), F.array_intersect("last", "shingles")))  # rows may share an id
    length = F.expr(f"cast(n - ceil({similarity} * n / 100) + 1 as int)")
    return (sets.join(last, "id", "left")
            .select("id", "n", F.posexplode(F.slice(ordered, F.lit(1), length)).alias("place", "shingle")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                similarity: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity`` percent.

    A shingle is ``size`` consecutive words, A-Z as a-z; a text of fewer words
    is one shingle.  Returns one row per input row: ``id_col``, ``n_shingles``
    and ``component_id``, the smallest id that links lead to, its own included.

    Null, empty and blank texts have no shingles and no links.  Rows that repeat
    an id are one document with the links of each.  A row with a null id has no
    links and a null ``component_id``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = texts.where("id is not null")
    common = docs.sparkSession.sparkContext.broadcast(common_words(named.select("text")))

    # equal sets are represented by their smallest id
    sizes = materialize(texts.mapInArrow(_sizes(size), f"id {kind}, set_id long, n long"), "set-sizes")
    filled = sizes.where("n > 0 and id is not null")
    equal = filled.groupBy("set_id", "n").agg(F.min("id").alias("a"))
    copies = filled.join(equal, ["set_id", "n"]).select("a", F.col("id").alias("b")).where("a < b")

    # A similar text lacks fewer shingles than the prefix has, so it shares the rest of the leading ones.
    group = F.expr("min(id) over (partition by key) < max(id) over (partition by key)")
    lacking = f"n - ceil({similarity} * n / 100)"
    near = (named.mapInArrow(_leading_rows(size, similarity, common), f"key long, id {kind}, known boolean")
            .withColumn("shared", group).where("known or shared").groupBy("id").agg(F.count("*").alias("shared"))
            .join(filled.join(equal.select(F.col("a").alias("id"), "set_id", "n"), ["id", "set_id", "n"]), "id")
            .where(f"shared >= least(n - ({lacking}), floor(({lacking}) / 2) + 1)").select("id").distinct())
    own = materialize(named.join(near, "id").mapInArrow(
        _sets(size, common), f"id {kind}, set_id long, n long, spread array<long>, shingles array<long>"), "shingle-sets")
    spreads = own.select("id", "n", "spread")
    prefixes = materialize(_prefixes(own, similarity), "prefixes")

    # one member of each shingle's group meets all others
    chosen = (prefixes.groupBy("shingle").agg(F.min_by(F.struct("id", "n", "place"), F.xxhash64("id", "shingle")).alias("y"),
                                              F.count("*").alias("members")).where("members > 1").select("shingle", "y.*"))
    first = _pairs(prefixes.alias("x").join(chosen.alias("y"), "shingle").where("x.id <> y.id").where(_by_place(similarity)))
    first = materialize(first.join(spreads.alias("x"), F.col("a") == F.col("x.id"))
                        .join(spreads.alias("y"), F.col("b") == F.col("y.id"))
                        .where(_by_spread(similarity)).select("a", "b").distinct(), "pairs")
    links = materialize(copies.unionByName(_verified(first, own, similarity)), "links")
    found = connected_components(links)

    # documents of one group that are still apart meet each other
    placed = (prefixes.join(found, "id", "left")
              .withColumn("component", F.coalesce("component_id", "id")).drop("component_id"))
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = materialize(placed.join(split.select("shingle"), "shingle").join(spreads, ["id", "n"]), "apart")
    rest = _pairs(apart.alias("x").join(apart.alias("y"), "shingle").where("x.component < y.component")
                  .where(_by_place(similarity)).where(_by_spread(similarity))).join(first, ["a", "b"], "left_anti")
    rest = materialize(rest, "pairs")
    if not rest.isEmpty():
        found = connected_components(links.unionByName(_verified(rest, own, similarity)))

    return (sizes.join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return near_copies(load(spark, data_dir, "documents"))
