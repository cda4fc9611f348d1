"""Similarity search: exact blocked cosine top-k and an inverted-list approximation.

Exact search compares every question with every indexed title, so the work
is inherently questions x titles x dimension.  It is organised as a blocked
matrix product: questions are hashed into blocks of about ``query_block``
rows and titles into blocks of about ``item_block`` rows; each (question
block, title block) tile is one partition.  Its task holds the questions with
their best ``max_k`` titles so far, and reads the titles as a stream, so a block
can be large: titles are copied once for each ``query_block`` questions, and the final
ranking gets at most ``max_k`` rows per question for each ``item_block`` titles.

The approximate form clusters the titles (k-means on a deterministic sample
of seeds), sends every question to its ``nprobe`` nearest lists, and runs the
same tiled product within each list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries scored at once, and the most items that they are scored with at once.
QUERY_ROWS, ITEM_ROWS = 512, 4096
#: Pairs scored in double precision at once.
PAIRS = 4096
#: Queries below which no further tile is made to keep all cores busy.
LEAST_QUERIES = 1024


def _schema_of(df: DataFrame, cols) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"`{c}` {types[c]}" for c in cols)


def vectors_of(column: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix, one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class _Vectors:
    """Queries of one block.  Of vectors that are mostly zeros only the other components are kept."""

    def __init__(self, q: np.ndarray, length: np.ndarray):
        self.length, self.dense = length, None
        if np.count_nonzero(q) * 8 > q.size:
            self.dense = q.copy()
            return
        rows, at = np.nonzero(q)
        self.starts, self.at, self.values = np.searchsorted(rows, np.arange(len(q) + 1)), at.astype(np.int32), q[rows, at].astype(np.float64)
        self.unit = (self.values / length[rows]).astype(np.float32)

    def rough_scores(self, lists: np.ndarray) -> np.ndarray:
        """Similarities in single precision with items of length 1, given as one row per component."""
        if self.dense is not None:
            return (self.dense / self.length[:, None]).astype(np.float32) @ lists
        out = np.empty((len(self.length), lists.shape[1]), np.float32)
        for r, (a, b) in enumerate(zip(self.starts[:-1].tolist(), self.starts[1:].tolist())):
            np.matmul(self.unit[a:b], lists[self.at[a:b]], out=out[r])
        return out

    def scores(self, rows: np.ndarray, x: np.ndarray, cols: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Similarities of the given pairs in double precision; equal items get equal scores."""
        out = np.empty(len(rows))
        for start in range(0, len(rows), PAIRS):
            r, c = rows[start:start + PAIRS], cols[start:start + PAIRS]
            if self.dense is not None:
                product = np.einsum("ij,ij->i", self.dense[r].astype(np.float64), x[c])
            else:
                n = self.starts[r + 1] - self.starts[r]
                first = np.cumsum(n) - n
                part = np.arange(n.sum()) + np.repeat(self.starts[r] - first, n)
                product = np.add.reduceat(self.values[part] * x[np.repeat(c, n), self.at[part]], first)
            out[start:start + PAIRS] = product / (self.length[r] * length[c])
        return out


def _keep_best(best: np.ndarray, at: np.ndarray, rows: np.ndarray, scores: np.ndarray, items: np.ndarray) -> None:
    """Merge scored pairs, at least one, into each row's best ones; equal scores go to earlier items."""
    k, hit = best.shape[1], np.unique(rows)
    row = np.concatenate([np.repeat(hit, k), rows])
    score = np.concatenate([best[hit].ravel(), scores])
    item = np.concatenate([at[hit].ravel(), items])
    order = np.lexsort((item, -score, row))
    pick = order[np.searchsorted(row[order], hit)[:, None] + np.arange(k)]
    best[hit], at[hit] = score[pick], item[pick]


class _BestItems:
    """The queries of one tile, with the best items of those read so far.

    Single precision rules out nearly all pairs; those that it can't rule out
    are scored in double precision.
    """

    def __init__(self, query_keys: list[str], max_k: int):
        self.query_keys, self.max_k = query_keys, max_k
        self.blocks, self.ids, self.n_items = [], [], 0

    def add_queries(self, batch: pa.RecordBatch) -> None:
        for start in range(0, len(batch), QUERY_ROWS):
            part = batch.slice(start, QUERY_ROWS)
            q = vectors_of(part["_qvec"])
            length = np.sqrt(np.square(q, dtype=np.float64).sum(axis=1))
            if not length.all():
                part, q, length = part.filter(pa.array(length > 0)), q[length > 0], length[length > 0]
            if len(q):
                keys = pa.RecordBatch.from_arrays([pa.concat_arrays([part[c]]) for c in self.query_keys], self.query_keys)
                skip = part["_skip"].flatten(), part["_skip"].value_parent_indices().to_numpy()
                self.blocks.append((keys, _Vectors(q, length), skip, np.full((len(q), self.max_k), -np.inf),
                                    np.full((len(q), self.max_k), -1)))

    def add_items(self, batch: pa.RecordBatch) -> None:
        start = 0
        while start < len(batch):
            # Few items at first: nearly all of them are among the best so far.
            part = batch.slice(start, min(ITEM_ROWS, max(64, self.n_items)))
            x = vectors_of(part["_ivec"]).astype(np.float64)
            if part["_iscale"].null_count == 0:
                x = x * part["_iscale"].to_numpy()[:, None].astype(np.float64)
            length, ids = np.sqrt((x * x).sum(axis=1)), part["_id"]
            with np.errstate(divide="ignore", invalid="ignore"):
                lists = np.ascontiguousarray((x / length[:, None]).T.astype(np.float32))
            # No sum of so many products is off by more.
            error = (x.shape[1] + 8) * np.finfo(np.float32).eps
            places = pd.DataFrame({"id": pc.index_in(ids, value_set=ids.unique()).to_numpy(), "col": np.arange(len(ids))})
            for _, q, (skipped, rows), best, at in self.blocks:
                rough = q.rough_scores(lists)
                if len(skipped):
                    found = pc.index_in(skipped, value_set=ids.unique())
                    here = found.is_valid().to_numpy(zero_copy_only=False)
                    if here.any():
                        pairs = pd.DataFrame({"id": found.drop_null().to_numpy(), "row": rows[here]}).merge(places, on="id")
                        rough[pairs["row"], pairs["col"]] = -np.inf
                row, col = np.divmod(np.flatnonzero(rough > (best[:, -1:] - error).astype(np.float32)), len(part))
                if len(row):
                    _keep_best(best, at, row, q.scores(row, x, col, length), self.n_items + col)
            self.ids.append(pa.concat_arrays([ids]))
            self.n_items += len(part)
            start += len(part)

    def results(self) -> Iterator[pa.RecordBatch]:
        if not self.ids:
            return
        ids = pa.concat_arrays(self.ids)
        for keys, _, _, best, at in self.blocks:
            rows, ranks = np.nonzero(at >= 0)
            found = [keys[c].take(pa.array(rows)) for c in self.query_keys]
            yield pa.RecordBatch.from_arrays([*found, ids.take(pa.array(at[rows, ranks])), pa.array(best[rows, ranks])],
                                             [*self.query_keys, "id", "score"])


def block_counts(q: DataFrame, i: DataFrame, query_block: int, item_block: int) -> tuple[int, int]:
    """(query blocks, item blocks): as few as the sizes allow, but enough tiles to keep all cores busy.

    Items are copied to each query block and queries to each item block, so further
    tiles are made where this copies the fewest rows.  The numbers are two
    scalars, known before planning.
    """
    n_queries, n_items = q.count(), i.count()
    nqb, nib = max(1, math.ceil(n_queries / query_block)), max(1, math.ceil(n_items / item_block))
    cores = q.sparkSession.sparkContext.defaultParallelism
    more = max(1, min(cores // (nqb * nib), n_queries // LEAST_QUERIES // nqb))
    ways = [(nqb * a, nib * more // a) for a in range(more, 0, -1) if more % a == 0]
    return min(ways, key=lambda way: way[0] * n_items + way[1] * n_queries)


def deal_blocks(q: DataFrame, i: DataFrame, query_keys, item_id: str, nqb, nib, first=0) -> tuple[DataFrame, DataFrame]:
    """Copies of queries and items so that each query meets each item in one tile, numbered ``_tile`` from ``first``."""
    nqb, nib, first = (F.col(n) if isinstance(n, str) else F.lit(n) for n in (nqb, nib, first))
    q_at = F.pmod(F.xxhash64(*query_keys), nqb).cast("int") * nib + first
    i_at = F.pmod(F.xxhash64(item_id), nib).cast("int") + first
    return (q.withColumn("_ib", F.explode(F.sequence(F.lit(0), nib - 1))).withColumn("_tile", (q_at + F.col("_ib")).cast("int")),
            i.withColumn("_qb", F.explode(F.sequence(F.lit(0), nqb - 1))).withColumn("_tile", (i_at + F.col("_qb") * nib).cast("int")))


def score_tiles(q: DataFrame, i: DataFrame, item_id: str, new_tile: Callable, schema: str, tiles: int | None = None) -> DataFrame:
    """What ``new_tile()`` gives for each ``_tile`` after it got all its queries and then, ordered by id, all its items.

    Both arrive in batches, so a tile need not hold its items.  ``tiles`` is the number of tiles, if known.
    """
    both = (q.withColumn("_item", F.lit(False)).unionByName(i.withColumn("_item", F.lit(True)), allowMissingColumns=True))
    dealt = both.repartitionById(tiles, F.col("_tile")) if tiles else both.repartition("_tile")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, number = None, None
        for batch in batches:
            kind = batch["_tile"].to_numpy().astype(np.int64) * 2 + batch["_item"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.nonzero(np.diff(kind))[0] + 1), len(kind)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if kind[a] // 2 != number:
                    if tile:
                        yield from tile.results()
                    tile, number = new_tile(), kind[a] // 2
                (tile.add_items if kind[a] % 2 else tile.add_queries)(batch.slice(a, b - a))
        if tile:
            yield from tile.results()

    return dealt.sortWithinPartitions("_tile", "_item", item_id).mapInArrow(run, schema)


def tiled_topk(queries: DataFrame, items: DataFrame, max_k: int, query_keys,
               query_vec: str = "qvec", item_id: str = "id", item_vec: str = "embedding",
               group: str | None = None, query_block: int = 131_072, item_block: int = 131_072,
               self_key: str | None = None, item_scale: str | None = None, skip: DataFrame | None = None) -> DataFrame:
    """Candidates ``(query_keys..., id, score)``: each query's best ``max_k`` items
    per tile (ties by id), to be ranked per query afterwards.

    ``group``: only queries and items with equal group values are compared.
    ``self_key``: a query column never matched against an item with that id.
    ``skip``: ``(query_keys..., id)`` of items that a query must not get, without
    repeats.  Each tile gets those of its own items only, at most ``item_block``
    a query.  It can't be combined with ``group`` or ``self_key``.
    """
    query_keys = list(query_keys)
    id_type = dict(items.dtypes)[item_id]
    none = F.array().cast(f"array<{id_type}>")
    skipped = F.array(F.col(self_key)) if self_key else none
    grouped = [F.col(group).alias("_g")] if group else []
    q = queries.select(*query_keys, F.col(query_vec).alias("_qvec"), skipped.alias("_skip"), *grouped)
    i = items.select(F.col(item_id).alias("_id"), F.col(item_vec).alias("_ivec"),
                     (F.col(item_scale) if item_scale else F.lit(None)).cast("float").alias("_iscale"), *grouped)
    tiles = None
    if group is None:
        nqb, nib = block_counts(q, i, query_block, item_block)
        tiles = nqb * nib
        q, i = deal_blocks(q, i, query_keys, "_id", nqb, nib)
        if skip is not None:
            blocks = skip.groupBy(*query_keys, F.pmod(F.xxhash64("id"), F.lit(nib)).cast("int").alias("_ib"))
            q = q.drop("_skip").join(blocks.agg(F.collect_list("id").alias("_skip")), [*query_keys, "_ib"], "left") \
                .withColumn("_skip", F.coalesce("_skip", none))
    else:
        # One small row per group (bounded by the number of groups): broadcast.
        sizes = (q.groupBy("_g").agg(F.count(F.lit(1)).alias("_nq"))
                 .join(i.groupBy("_g").agg(F.count(F.lit(1)).alias("_ni")), "_g")
                 .select("_g", F.ceil(F.col("_nq") / F.lit(query_block)).cast("int").alias("_nqb"),
                         F.ceil(F.col("_ni") / F.lit(item_block)).cast("int").alias("_nib")))
        before = F.sum(F.col("_nqb") * F.col("_nib")).over(Window.orderBy("_g")) - F.col("_nqb") * F.col("_nib")
        sizes = F.broadcast(sizes.withColumn("_first", before))
        q, i = deal_blocks(q.join(sizes, "_g"), i.join(sizes, "_g"), query_keys, "_id", "_nqb", "_nib", "_first")
    schema = _schema_of(queries, query_keys) + f", `id` {id_type}, `score` double"
    return score_tiles(q.select("_tile", *query_keys, "_qvec", "_skip"), i.select("_tile", "_id", "_ivec", "_iscale"), "_id",
                       lambda: _BestItems(query_keys, max_k), schema, tiles)


def rank_candidates(cands: DataFrame, query_keys, k: int | str, rank_col: str = "rank") -> DataFrame:
    """Rank each query's candidates by score desc, id asc; keep rank <= k.

    ``k`` may be a number or the name of a per-query column.
    """
    w = Window.partitionBy(*query_keys).orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = cands.withColumn(rank_col, F.row_number().over(w))
    limit = F.col(k) if isinstance(k, str) else F.lit(k)
    return ranked.where(F.col(rank_col) <= limit)


def largest_k(queries: DataFrame, k: int | str) -> int:
    """How many candidates a tile must keep: ``k``, or the largest value of the column it names."""
    return k if isinstance(k, int) else queries.agg(F.max(k)).first()[0] or 1


def cosine_topk(queries: DataFrame, index: DataFrame, query_keys, k: int | str = 12,
                max_k: int | None = None, query_vec: str = "qvec", **tiles) -> DataFrame:
    """Exact top-k titles per query by cosine similarity, ranks from 1.

    A query vector of zeros matches nothing and gives no rows.
    """
    max_k = max_k or largest_k(queries, k)
    cands = tiled_topk(queries, index, max_k, query_keys, query_vec=query_vec, **tiles)
    if isinstance(k, str):
        cands = cands.join(queries.select(*query_keys, k), list(query_keys))
    out = rank_candidates(cands, query_keys, k)
    return out.select(*query_keys, F.col("rank").cast("int"), "id", "score")


def similar_titles(index: DataFrame, k: int = 12, query_block: int = 32_768, **tiles) -> DataFrame:
    """For every indexed id, its ``k`` most similar other ids (never itself).

    A task holds the vectors of its queries, so these come in smaller blocks than questions.
    """
    queries = index.select(F.col("id").alias("qid"), F.col("embedding").alias("qvec"))
    cands = tiled_topk(queries, index, k, ["qid"], self_key="qid", query_block=query_block, **tiles)
    ranked = rank_candidates(cands, ["qid"], k)
    return ranked.select(F.col("qid").alias("id"), F.col("rank").cast("int"),
                         F.col("id").alias("neighbor_id"), "score")


# --- filters applied after the search ---------------------------------------

def filter_score(hits: DataFrame, max_distance: float = 0.9, literal: bool = False) -> DataFrame:
    """Keep hits with cosine distance ``1 - score <= max_distance``; no refill.

    ``literal=True`` instead drops hits whose score exceeds ``max_distance``.
    """
    if literal:
        return hits.where(F.col("score") <= F.lit(max_distance))
    return hits.where((F.lit(1.0) - F.col("score")) <= F.lit(max_distance))


def dedupe_hits(hits: DataFrame, query_keys) -> DataFrame:
    """First hit per (query, id) by rank; a null id counts as one id."""
    w = Window.partitionBy(*query_keys, F.coalesce(F.col("id"), F.lit("\u0000null"))).orderBy("rank")
    return hits.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def cap_hits(hits: DataFrame, intents: DataFrame, query_keys) -> DataFrame:
    """Keep 1 hit for a specific request, else 4 for a recommendation, else all."""
    capped = hits.join(intents.select(*query_keys, "is_rec", "is_specific"), list(query_keys))
    cap = F.when(F.col("is_specific"), 1).when(F.col("is_rec"), 4).otherwise(1 << 30)
    w = Window.partitionBy(*query_keys).orderBy("rank")
    capped = capped.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= cap)
    n = F.count(F.lit(1)).over(Window.partitionBy(*query_keys))
    return capped.select(*query_keys, F.col("pos").cast("int"), "id", "score",
                         n.cast("int").alias("n_kept"))


def extract_hit_ids(capped: DataFrame, query_keys) -> DataFrame:
    """Per query with kept hits: ordered ``{imdb_id}`` records of non-empty ids."""
    recs = F.array_sort(F.collect_list(F.struct("pos", "id")))
    grouped = capped.groupBy(*query_keys).agg(recs.alias("_r"))
    hits = F.transform(F.filter("_r", lambda r: r["id"].isNotNull() & (r["id"] != "")),
                       lambda r: F.struct(r["id"].alias("imdb_id")))
    return grouped.select(*query_keys, hits.alias("hits"))


# --- inverted lists -----------------------------------------------------------

def _normalize_rows(m: np.ndarray) -> np.ndarray:
    n = np.sqrt((m * m).sum(axis=1, keepdims=True))
    return np.divide(m, n, out=np.zeros_like(m), where=n > 0)


def _assign_fn(centroids_b, vec_col: str, out_col: str, nprobe: int):
    def assign(batches):
        c = centroids_b.value
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{out_col: pd.Series([], dtype=object)})
                continue
            v = _normalize_rows(np.stack(pdf[vec_col].to_numpy()).astype(np.float64))
            s = v @ c.T
            top = np.argsort(-s, axis=1, kind="stable")[:, :nprobe]
            yield pdf.assign(**{out_col: [list(map(int, t)) for t in top]})
    return assign


def train_lists(index: DataFrame, nlist: int, iterations: int = 6, seed: int = 17) -> np.ndarray:
    """k-means centroids (unit length) of the index vectors.

    Seeds are the ``nlist`` ids with the smallest seeded hash - a deterministic
    sample.  Each iteration assigns every vector to its nearest centroid on the
    executors and averages per list; only ``nlist x dim`` numbers reach the
    driver, a size fixed by the parameter, not by the data.
    """
    spark = index.sparkSession
    seeds = (index.orderBy(F.xxhash64(F.col("id"), F.lit(seed))).limit(nlist)
             .select("embedding").collect())
    c = _normalize_rows(np.array([r[0] for r in seeds], dtype=np.float64))
    for _ in range(iterations):
        b = spark.sparkContext.broadcast(c)
        assigned = index.select("embedding").mapInPandas(
            _assign_fn(b, "embedding", "_lists", 1), "embedding array<float>, _lists array<int>")
        sums = (assigned.select(F.col("_lists")[0].alias("list"),
                                F.posexplode("embedding").alias("d", "v"))
                .groupBy("list", "d").agg(F.sum("v").alias("s")).collect())
        new = c.copy()
        acc = np.zeros_like(c)
        for r in sums:
            acc[r["list"], r["d"]] = r["s"]
        filled = np.abs(acc).sum(axis=1) > 0
        new[filled] = _normalize_rows(acc[filled])
        c = new
        b.unpersist()
    return c


def ivf_cosine_topk(queries: DataFrame, index: DataFrame, query_keys, k: int | str = 12,
                    max_k: int | None = None, query_vec: str = "qvec", nlist: int | None = None,
                    nprobe: int | None = None, **tiles) -> DataFrame:
    """Approximate top-k by cosine over the ``nprobe`` nearest inverted lists.

    Reported scores are exact cosines of the reported pairs; only the
    candidate set is approximate.
    """
    spark = index.sparkSession
    max_k = max_k or largest_k(queries, k)
    n = index.count()
    if n == 0:
        return cosine_topk(queries, index, query_keys, k, max_k, query_vec, **tiles)
    nlist = nlist or max(1, int(math.sqrt(n)))
    nprobe = min(nlist, nprobe or max(1, math.ceil(nlist / 3)))
    cents = train_lists(index, nlist)
    b = spark.sparkContext.broadcast(cents)
    i_schema = ", ".join(f"`{c}` {t}" for c, t in index.select("id", "embedding").dtypes)
    items = (index.select("id", "embedding")
             .mapInPandas(_assign_fn(b, "embedding", "_lists", 1), i_schema + ", _lists array<int>")
             .select("id", "embedding", F.col("_lists")[0].alias("list")))
    q_cols = list(query_keys) + ([k] if isinstance(k, str) else [])
    q_schema = ", ".join(f"`{c}` {t}" for c, t in queries.select(*q_cols, query_vec).dtypes)
    probes = (queries.select(*q_cols, query_vec)
              .mapInPandas(_assign_fn(b, query_vec, "_lists", nprobe), q_schema + ", _lists array<int>")
              .select(*q_cols, query_vec, F.explode("_lists").alias("list")))
    cands = tiled_topk(probes, items, max_k, query_keys, query_vec=query_vec, group="list", **tiles)
    if isinstance(k, str):
        cands = cands.join(queries.select(*query_keys, k), list(query_keys))
    out = rank_candidates(cands, query_keys, k)
    return out.select(*query_keys, F.col("rank").cast("int"), "id", "score")


# --- scalar quantisation with exact re-ranking ---------------------------------

def quantize_int8(index: DataFrame, vec: str = "embedding") -> DataFrame:
    """Unit-normalised vectors as int8 codes plus one scale each (4x smaller)."""
    def q8(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(codes=pd.Series([], dtype=object), scale=pd.Series([], dtype="float32"))
                continue
            v = _normalize_rows(np.stack(pdf[vec].to_numpy()).astype(np.float64))
            scale = np.abs(v).max(axis=1) / 127.0
            safe = np.where(scale > 0, scale, 1.0)
            codes = np.rint(v / safe[:, None]).astype(np.int8)
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "codes": list(codes),
                                "scale": scale.astype(np.float32)})
    return index.select("id", vec).mapInPandas(q8, "id string, codes array<tinyint>, scale float")


def _exact_scores(query_keys, query_vec: str):
    def rescore(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf[list(query_keys) + ["id"]].assign(score=pd.Series([], dtype="float64"))
                continue
            q = np.stack(pdf[query_vec].to_numpy()).astype(np.float64)
            x = np.stack(pdf["embedding"].to_numpy()).astype(np.float64)
            s = (q * x).sum(axis=1) / (np.sqrt((q * q).sum(axis=1)) * np.sqrt((x * x).sum(axis=1)))
            yield pd.DataFrame({**{c: pdf[c].to_numpy() for c in query_keys}, "id": pdf["id"].to_numpy(),
                                "score": s})
    return rescore


def quantized_cosine_topk(queries: DataFrame, index: DataFrame, query_keys, k: int | str = 12,
                          max_k: int | None = None, query_vec: str = "qvec", oversample: int = 2, **tiles) -> DataFrame:
    """Approximate top-k: rank on int8-quantised vectors, re-rank exactly.

    The all-pairs scan ships and multiplies 1-byte codes instead of 4-byte
    floats; each query keeps its best ``oversample * max_k`` candidates per
    tile, and only those are re-scored with the original vectors, so every
    reported score is the exact cosine of its pair.
    """
    keys = list(query_keys)
    max_k = max_k or largest_k(queries, k)
    codes = quantize_int8(index)
    cands = tiled_topk(queries, codes, oversample * max_k, keys, query_vec=query_vec,
                       item_vec="codes", item_scale="scale", **tiles)
    cands = rank_candidates(cands, keys, oversample * max_k).select(*keys, "id")
    pairs = (cands.join(queries.select(*keys, query_vec), keys)
             .join(index.select("id", "embedding"), "id"))
    schema = _schema_of(queries, keys) + ", `id` string, `score` double"
    exact = pairs.select(*keys, "id", query_vec, "embedding").mapInPandas(_exact_scores(keys, query_vec), schema)
    if isinstance(k, str):
        exact = exact.join(queries.select(*keys, k), keys)
    out = rank_candidates(exact, keys, k)
    return out.select(*keys, F.col("rank").cast("int"), "id", "score")


def approx_cosine_topk(queries: DataFrame, index: DataFrame, query_keys, k: int | str = 12,
                       max_k: int | None = None, query_vec: str = "qvec", method: str = "quantized", **opts) -> DataFrame:
    """Approximate top-k by cosine: ``quantized`` (default) or inverted ``ivf`` lists.

    Inverted lists prune the most work but route well only when questions and
    titles share an embedding space; quantisation scans every title at a
    quarter of the bytes and keeps recall close to exact.
    """
    find = ivf_cosine_topk if method == "ivf" else quantized_cosine_topk
    return find(queries, index, query_keys, k, max_k, query_vec, **opts)
