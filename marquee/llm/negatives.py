"""Hard negatives: rows of other labels that are nearly as similar as a true match.

Vectors are cut into segments, and each segment is summed up by its mean and
deviation.  For a segment of n numbers, n times the product of two means, plus or
minus n times the product of the deviations, bounds the inner product.  Bounds of
few long segments rule out most of what is far from an anchor's range of scores;
the rest is bounded again with shorter segments, and what is left gets exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.common import materialize
from marquee.sources.tables import load

#: Anchors that a task holds at once, and candidates that it compares with them in turn.
BLOCK_ANCHORS = 4096
GROUP_CANDIDATES = 8192
#: Candidates and anchors in one product.
TILE = 1024
#: Numbers of segments, one after another.
SEGMENTS = (1, 4, 16)


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both scaled by the root of its length."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    sizes = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], 1) / sizes
    spread = vectors - np.repeat(means, sizes, 1)
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(spread ** 2, edges[:-1], 1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.sqrt((a ** 2).sum(1).max(initial=0) * (b ** 2).sum(1).max(initial=0)) < 2 ** 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class Anchors:
    """Anchors of one block with the ranges of scores that each looks for, and the best rows found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int, same_label: bool):
        self.ids, self.vectors, self.labels, self.k, self.same = ids, vectors, labels, k, same_label
        self.floor, self.high = low.astype(np.float64), high.astype(np.float64)  # a row for each anchor, a column for each range
        self.sums = [summaries(vectors, n) for n in SEGMENTS]
        self.slack = np.sqrt((vectors ** 2).sum(1)) * 1e-9
        self.found = [np.empty(0, np.int64)] * 3  # range, id and score

    def _near(self, rows: np.ndarray, sums: tuple, level: int, length: float) -> np.ndarray:
        """Which of the anchors ``rows`` may have a wanted score with each candidate."""
        mean, spread = (x[rows] for x in self.sums[level])
        middle, reach = mean @ sums[0].T, spread @ sums[1].T
        reach += 1 + self.slack[rows, None] * length  # rounding
        return (middle + reach >= self.floor[rows].min(1)[:, None]) & (middle - reach <= self.high[rows].max(1)[:, None])

    def compare(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
        """Look for better rows among some candidates."""
        length = np.sqrt((vectors ** 2).sum(1).max(initial=0))
        sums = [summaries(vectors, n) for n in SEGMENTS]
        fresh = [[], [], []]
        for at in range(0, len(self.ids), TILE):
            rows, columns = np.arange(at, min(at + TILE, len(self.ids))), np.arange(len(ids))
            for level in range(len(SEGMENTS)):
                near = self._near(rows, tuple(x[columns] for x in sums[level]), level, length)
                rows, columns = rows[near.any(1)], columns[near.any(0)]
            if not len(rows):
                continue
            scores = products(self.vectors[rows], vectors[columns])
            out = (self.labels[rows, None] == labels[columns]) != self.same
            out |= self.ids[rows, None] == ids[columns]
            for j in range(self.floor.shape[1]):
                row, column = np.nonzero((scores >= self.floor[rows, j, None]) & (scores <= self.high[rows, j, None]) & ~out)
                for part, values in zip(fresh, (rows[row] * self.floor.shape[1] + j, ids[columns[column]], scores[row, column])):
                    part.append(values)
        if any(map(len, fresh[0])):
            self._keep([np.concatenate([old, *new]) for old, new in zip(self.found, fresh)])

    def _keep(self, found: list[np.ndarray]) -> None:
        """The ``k`` best rows of each range; a full range takes no row below its last."""
        order = np.lexsort((found[1], -found[2], found[0]))
        slot, ids, scores = (x[order] for x in found)
        first = np.searchsorted(slot, slot)
        place = np.arange(len(slot)) - first
        kept = place < self.k
        last = place == self.k - 1
        self.found = [slot[kept], ids[kept], scores[kept]]
        np.maximum.at(self.floor.reshape(-1), slot[last], scores[last])


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _search(k: int, same_label: bool):
    def found(anchors: Anchors) -> pa.RecordBatch:
        slot, ids, scores = anchors.found
        n = anchors.floor.shape[1]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors.ids[slot // n], slot % n, ids, scores)],
                                          names=["anchor_id", "range", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In each cell the anchors come before the candidates."""
        cell, parts, anchors = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                                    for c in ("part", "block", "group", "candidate")])
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(keys)]):
                piece = batch.slice(a, b - a)
                if tuple(keys[a, :3]) != cell:
                    if anchors:
                        yield found(anchors)
                    cell, parts, anchors = tuple(keys[a, :3]), [], None
                ids, labels = (piece.column(c).to_numpy() for c in ("id", "label"))
                vectors = _matrix(piece.column("vector"))
                if not keys[a, 3]:
                    low, high = (_matrix(piece.column(c)) for c in ("low", "high"))
                    parts.append((ids, vectors, labels, low, high))
                elif parts:
                    anchors = anchors or Anchors(*map(np.concatenate, zip(*parts)), k, same_label)
                    for at in range(0, b - a, TILE):
                        anchors.compare(*(x[at:at + TILE] for x in (ids, vectors, labels)))
        if anchors:
            yield found(anchors)
    return run


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and range ``low`` to ``high``, its ``k`` best rows of the same label, or of other ones.

    Rows and anchors are dealt into groups and blocks of bounded size, within a
    label if that has to be the same, and every block meets every group.
    """
    if same_label:
        anchors, rows = (df.withColumn("part", F.col("label")) for df in (anchors, rows))
        counts = (rows.groupBy("part").agg(F.count("*").alias("rows"))
                  .join(anchors.groupBy("part").agg(F.count("*").alias("anchors")), "part"))
        sizes = counts.select("part", F.ceil(F.col("rows") / GROUP_CANDIDATES).alias("groups"),
                              F.ceil(F.col("anchors") / BLOCK_ANCHORS).alias("blocks"))
        anchors, rows = anchors.join(sizes, "part"), rows.join(sizes, "part")
    else:
        sizes = {"part": F.lit(0).cast("long"), "groups": F.lit(-(-rows.count() // GROUP_CANDIDATES)).cast("long"),
                 "blocks": F.lit(-(-anchors.count() // BLOCK_ANCHORS)).cast("long")}
        anchors, rows = anchors.withColumns(sizes), rows.withColumns(sizes)

    def dealt(df: DataFrame, own: str, count: str, other: str, others: str, candidate: bool) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), count))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {others} - 1)")))
                .select("part", "block", "group", F.lit(candidate).alias("candidate"), "id", "label", "vector", "low", "high"))

    none = F.lit(None).cast("array<long>")
    cells = dealt(anchors, "block", "blocks", "group", "groups", False).unionByName(
        dealt(rows.withColumns({"low": none, "high": none}), "group", "groups", "block", "blocks", True))
    found = (cells.repartition("part", "block", "group").sortWithinPartitions("part", "block", "group", "candidate")
             .mapInArrow(_search(k, same_label), "anchor_id long, range long, id long, score long"))
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str, vector_col: str, label_col: str, positives: int = 5,
                   negatives: int = 5, lowest_percent: int = 80) -> DataFrame:
    """The best rows of other labels for each anchor and each of its best rows of the same label.

    ``rows`` holds whole-number ids and labels and arrays of whole numbers, all of
    one size; ``anchor`` tells which rows are anchors.  A row's score is its inner
    product with the anchor.  A negative scores at most as much as the positive,
    and at least ``lowest_percent`` of that.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Equal scores go to the smaller id.

    Rows with a null id or label, or a vector that is null, empty, holds null or
    has another size than the longest, take no part.  Of rows that share an id,
    the smallest by label and vector counts.
    """
    vector = F.col(vector_col).cast("array<long>")
    valid = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"),
                         F.coalesce(anchor, F.lit(False)).alias("anchor"))
             .where("id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)"))
    one = valid.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*")
    one = materialize(one, "labelled-vectors")
    size = one.agg(F.max(F.size("vector"))).first()[0] or 0
    one = one.where(F.size("vector") == size)
    anchors, one = one.where("anchor").drop("anchor"), one.drop("anchor")
    any_score = {"low": F.array(F.lit(-2 ** 62)), "high": F.array(F.lit(2 ** 62))}
    matches = materialize(_best(anchors.withColumns(any_score), one, positives, True)
                          .select("anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    ranges = matches.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    # A range for each positive; those that are missing are empty.
    high = F.expr(f"transform(sequence(0, {positives - 1}), i -> coalesce(get(p, i).positive_score, -1L))")
    low = F.expr(f"transform(high, s -> if(s < 0, {2 ** 62}, (s * {lowest_percent} + 99) div 100))")
    asked = anchors.join(ranges, "id").withColumn("high", high).withColumn("low", low)
    found = _best(asked.drop("p"), one, negatives, False)
    return (found.join(ranges.select(F.col("id").alias("anchor_id"), F.posexplode("p").alias("range", "p")), ["anchor_id", "range"])
            .select("anchor_id", "p.positive_id", "rank", F.col("id").alias("negative_id"), "p.positive_score",
                    F.col("score").alias("negative_score")))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, in steps of 1/256; every seventh label is wrong on purpose."""
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = load(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"), label.alias("label"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0, "vec_id", "vector", "label")
