"""Exact search for the largest inner products.

Candidates are dealt into shards, and every shard meets every query.  Inside a
shard the candidates lie in descending order of length and are rotated onto
their singular vectors, so that the first few coordinates hold most of each
product.  By Cauchy-Schwarz the lengths bound a product, and the lengths of the
remaining coordinates bound what a partial product lacks.  Only candidates
whose bound reaches the worst of a query's best scores so far are computed in
full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.tables import load

#: Candidates of one shard; a task holds one shard at a time.
SHARD_ROWS = 8192
#: Candidates compared with a block of queries at once.
TILE_ROWS = 1024


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


class Shard:
    """Candidates of one shard in descending order of length, with rotated copies."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leading: int):
        distinct = np.unique(np.column_stack([ids, vectors.astype(np.int64)]), axis=0, return_index=True)[1]
        ids, vectors = ids[distinct], vectors[distinct]
        norms = np.sqrt((vectors ** 2).sum(1))
        order = np.argsort(-norms, kind="stable")
        self.ids, self.vectors, self.norms = ids[order], vectors[order], norms[order]
        self.place = np.argsort(np.argsort(self.ids, kind="stable"), kind="stable")  # breaks ties by id
        self.basis = np.linalg.eigh(self.vectors.T @ self.vectors)[1][:, ::-1]
        self.leading = leading
        self.head, self.tail = self._rotate(self.vectors)

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of the rest."""
        rotated = vectors @ self.basis
        return rotated[:, :self.leading], np.sqrt((rotated[:, self.leading:] ** 2).sum(1))

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, candidate row and score of the ``k`` best candidates of each query."""
        n, size = len(queries), len(self.ids)
        lengths = np.sqrt((queries ** 2).sum(1))
        head, tail = self._rotate(queries)
        slack = 1e-6 * (1 + lengths * self.norms[0])  # rounding of the rotated products
        none = np.iinfo(np.int64).min
        top = np.full((n, k), none)  # score * size + a place that grows as the id falls
        for at in range(0, size, TILE_ROWS):
            worst = top.min(1)
            floor = np.where(worst == none, -np.inf, worst // size) - slack
            open_ = np.flatnonzero(lengths * self.norms[at] >= floor)
            if not len(open_):
                break  # all later candidates are shorter
            tile = slice(at, at + TILE_ROWS)
            bound = head[open_] @ self.head[tile].T + np.outer(tail[open_], self.tail[tile])
            near = bound >= floor[open_, None]
            rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(rows):
                continue
            rows, columns = open_[rows], at + columns
            keys = (queries[rows] @ self.vectors[columns].T).astype(np.int64) * size + (size - 1 - self.place[columns])
            keys[query_ids[rows, None] == self.ids[columns]] = none
            both = np.concatenate([top[rows], keys], 1)
            top[rows] = np.partition(both, both.shape[1] - k, 1)[:, -k:]
        row, column = np.nonzero(top != none)
        found = top[row, column]
        by_place = np.empty(size, np.int64)
        by_place[self.place] = np.arange(size)
        return row, by_place[size - 1 - found % size], found // size


def _search(k: int, leading: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's candidates come before its queries."""
        number, parts, shard = None, [], None
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(shards) != 0) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(shards)]):
                ids, vectors = batch.column("id").to_numpy()[a:b], _matrix(batch.column("vector").slice(a, b - a))
                if shards[a] != number:
                    number, parts, shard = shards[a], [], None
                if not asks[a]:
                    parts.append((ids, vectors))
                elif parts:
                    shard = shard or Shard(*map(np.concatenate, zip(*parts)), leading)
                    row, found, scores = shard.best(ids, vectors, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row]), pa.array(shard.ids[found]), pa.array(scores)],
                        names=["query_id", "vec_id", "score"])
    return run


def top_products(queries: DataFrame, candidates: DataFrame, id_col: str, vector_col: str, k: int = 20,
                 leading: int = 16, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables hold a whole-number id and an array of whole numbers, all of the
    same size; products must stay below 2**39.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``.  Equal scores go to the smaller id, and a
    query never finds its own id.  Rows that are equal in both columns count
    once.  Rows with a null id, or a vector that is null, empty, holds null or
    has another size than the longest candidate, take no part; a query without
    candidates has no rows.

    Each shard of about ``shard_rows`` candidates gets a copy of the queries,
    so that no task holds more than one shard and one batch of queries.
    """
    def rows(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<long>")
        return (df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
                .where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"))

    candidates, queries = rows(candidates), rows(queries).distinct()
    n, size = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    candidates, queries = (df.where(F.size("vector") == (size or 0)) for df in (candidates, queries))
    shards = -(-n // shard_rows) or 1
    dealt = candidates.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "*")
    copies = queries.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
                            F.lit(True).alias("asks"), "*")
    found = (dealt.unionByName(copies).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(_search(k, leading), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest products of every twentieth vector with all others, in steps of 1/64."""
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double"))))
    vectors = load(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return top_products(vectors.where("vec_id % 20 = 0"), vectors, "vec_id", "vector")
