"""Alignment of two tokenizers' tokens over the same texts.

Both models cut the bytes of a text into tokens.  Every token points to the
farthest-right token of the other model that it overlaps, or to itself if
none reaches further.  Replacing all successors by those of their successors,
again and again, leads each token to the last one of its group: the tokens
between two places where both models cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.llm.encoders import ByteEncoder, Encoder, PieceEncoder, offsets_of, read_file, runs
from marquee.plans.common import materialize
from marquee.sources.tables import load

#: An id pair is one number: the first model's id times this, plus the second's.
PAIR = 1 << 20
#: Pairs that are broadcast with their counts, 16 MB; rarer ones are joined.
BROADCAST_PAIRS = 1_000_000

ALIGNED = "a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>, links array<long>"


@dataclass
class Side:
    """One model's tokens of several texts in a row, with the byte where each ends."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray


def _side(encoder: Encoder, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[Side, np.ndarray]:
    """Tokens of all texts, and whether they spell each."""
    ids, counts = encoder.encode(texts)
    sizes = offsets_of(encoder.sizes[ids])[offsets_of(counts)]
    good = np.diff(sizes) == np.diff(offsets)
    spelled = encoder.spell(ids)
    if good.all():
        wrong = np.flatnonzero(spelled != data)
        good[np.searchsorted(offsets, wrong, "right") - 1] = False
    else:
        for k in np.flatnonzero(good).tolist():
            good[k] = np.array_equal(spelled[sizes[k]:sizes[k + 1]], data[offsets[k]:offsets[k + 1]])
    return Side(ids, counts, np.empty(0, np.int64)), good


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side, the number of the second side's token that ends its group."""
    n = len(a_ends)
    from_a = np.searchsorted(b_ends, a_ends)  # the token that holds the last byte
    from_b = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends))
    follow = np.concatenate([n + from_a, np.where(a_ends[from_b] > b_ends, from_b, n + own)]) if n else own
    while True:
        further = follow[follow]
        if np.array_equal(further, follow):
            return follow[:n] - n, follow[n:] - n
        follow = further


def align_texts(texts: pa.Array, first: Encoder, second: Encoder) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for each text."""
    empty = pc.equal(pc.binary_length(texts), 0).fill_null(True)
    texts = pc.if_else(empty, "", pc.binary_join_element_wise(" ", texts.fill_null(""), ""))
    data, offsets = W.string_bytes(texts)
    (a, a_good), (b, b_good) = _side(first, texts, data, offsets), _side(second, texts, data, offsets)
    good = a_good & b_good
    for side, encoder in ((a, first), (b, second)):
        side.ids = side.ids[np.repeat(good, side.counts)]
        side.counts = np.where(good, side.counts, 0)
        side.ends = np.cumsum(encoder.sizes[side.ids])
    a_last, b_last = last_of_group(a.ends, b.ends)
    # Two tokens overlap in one stretch, which ends where either of them does.
    stretch = np.union1d(a.ends, b.ends)
    left, right = np.searchsorted(a.ends, stretch), np.searchsorted(b.ends, stretch)
    text_ends = np.cumsum(np.where(good, np.diff(offsets), 0))
    links = np.diff(np.searchsorted(stretch, text_ends, "right"), prepend=0)
    starts = np.ones(len(b_last), bool)
    starts[1:] = b_last[1:] != b_last[:-1]
    number = np.cumsum(starts) - 1  # of the group, over all texts
    before = np.concatenate([number, [0]])[offsets_of(b.counts)[:-1]]

    def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), pa.array(values))

    return [lists(a.ids, a.counts), lists(b.ids, b.counts),
            lists((number[a_last] - np.repeat(before, a.counts)).astype(np.int32), a.counts),
            lists((number[b_last] - np.repeat(before, b.counts)).astype(np.int32), b.counts),
            lists(a.ids[left].astype(np.int64) * PAIR + b.ids[right], links)]


_compiled: dict[int, tuple[Encoder, Encoder]] = {}


def _encoders(models) -> tuple[Encoder, Encoder]:
    """Both encoders of a broadcast pair of models, one pair in each Python process."""
    key = hash(models.value)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = ByteEncoder(models.value[0], plain=True), PieceEncoder(models.value[1])
    return _compiled[key]


def aligned_batches(batches: Iterator[pa.RecordBatch], text_col: str, models) -> Iterator[pa.RecordBatch]:
    """Batches with their text replaced by the columns of ``ALIGNED``."""
    encoders = _encoders(models)
    for part in W.chunks(batches, text_col):
        out = part.drop_columns([text_col])
        for name, column in zip((x.split()[0] for x in ALIGNED.split(", ")), align_texts(part.column(text_col), *encoders)):
            out = out.append_column(name, column)
        yield out
    for encoder in encoders:
        encoder.forget()


def align(docs: DataFrame, byte_model: str, piece_model: bytes, text_col: str = "text") -> DataFrame:
    """Tokens of each text by two models, and how they belong together.

    The models are the contents of a byte-level tokenizer file and of a
    SentencePiece model; both read the text with a space before it.  The text is
    replaced by ``a_ids`` and ``b_ids``, ``a_groups`` and ``b_groups`` (the group
    of each token, from 0) and ``links``: ``a_id * PAIR + b_id`` for each two
    tokens that overlap, in order.  Strings of special tokens are plain text.
    All lists are empty for null and empty texts, and for those that a model
    doesn't spell exactly.  Other columns stay; those named like new ones go.
    """
    made = [x.split()[0] for x in ALIGNED.split(", ")]
    kept = docs.select(*(f"`{c}`" for c in W.other_columns(docs, text_col, *made)))
    models = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), ALIGNED])
    return docs.select(*kept.columns, text_col).mapInArrow(lambda batches: aligned_batches(batches, text_col, models), schema)


def pair_counts(docs: DataFrame, pairs_col: str = "pairs") -> DataFrame:
    """``pair``, ``n``: how many rows hold it in their lists, and ``best``: whether no pair of the same first id has more.

    Each list holds a pair once.
    """
    counts = docs.select(F.explode(pairs_col).alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    first = F.expr(f"pair div {PAIR}").alias("a_id")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    return counts.withColumn("a_id", first).join(most, "a_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_support(docs: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows with distinct ``pairs`` and how many ``times`` each stands there.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds up the
    counts of all links and ``n_best`` counts the links whose pair no other of the
    same first id exceeds.  The ``broadcast_pairs`` most frequent pairs, which make
    up most links, are sent to all tasks; only the others are joined.  ``docs``
    is read several times, so it should be a written table.  ``row`` names its rows.
    """
    spark, counts = docs.sparkSession, materialize(pair_counts(docs), "pair-counts")
    common = counts.orderBy(F.desc("n"), "pair").limit(broadcast_pairs).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            held, row = W.list_column(batch, "pairs")
            times = W.list_column(batch, "times")[0].astype(np.int64)
            at = np.minimum(np.searchsorted(pair, held), max(len(pair) - 1, 0))
            known = pair[at] == held if len(pair) else np.zeros(len(held), bool)
            out = batch.drop_columns(["pairs", "times"])
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], row[known], times[known] * best[at[known]])
            np.add.at(sums[1], row[known], times[known] * n[at[known]])
            rest = offsets_of(np.bincount(row[~known], minlength=batch.num_rows)).astype(np.int32)
            for name, column in (("n_best", pa.array(sums[0])), ("count_sum", pa.array(sums[1])),
                                 ("_pairs", pa.ListArray.from_arrays(pa.array(rest), pa.array(held[~known]))),
                                 ("_times", pa.ListArray.from_arrays(pa.array(rest), pa.array(times[~known])))):
                out = out.append_column(name, column)
            yield out

    others = docs.drop("pairs", "times")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema),
                        "n_best long, count_sum long, _pairs array<long>, _times array<long>"])
    scored = docs.select(*others.columns, "pairs", "times").mapInArrow(run, schema)
    if counts.count() <= broadcast_pairs:
        return scored.drop("_pairs", "_times")
    scored = materialize(scored, "links")
    rare = (scored.select("row", F.explode(F.arrays_zip("_pairs", "_times")).alias("p"))
            .select("row", F.col("p._pairs").alias("pair"), F.col("p._times").alias("times")).join(counts, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                                F.sum(F.col("times") * F.col("n")).alias("_sum")))
    more = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    return scored.drop("_pairs", "_times").join(rare, "row", "left").withColumns(more).drop("_best", "_sum")


def _group_texts(a: tuple, b: tuple, counts: np.ndarray) -> Iterator[bytes]:
    """Ids of each text's groups as ``a1,a2|b1;a3|b2,b3``; a and b hold ids and groups over all texts."""
    ids = np.concatenate([a[0], b[0]])
    place = np.concatenate([2 * a[1], 2 * b[1] + 1])
    order = np.argsort(place, kind="stable")
    ids, place = ids[order], place[order]
    written = [str(i).encode() for i in range(int(ids.max(initial=0)) + 1)]
    sizes = np.fromiter(map(len, written), np.int64, len(written))
    digits, at = np.frombuffer(b"".join(written), np.uint8), np.cumsum(sizes) - sizes
    ends = np.cumsum(sizes[ids] + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, ord(","), np.uint8)
    last = np.ones(len(ids), bool)
    last[:-1] = place[1:] != place[:-1]
    mark = np.where(place % 2 == 0, ord("|"), ord(";"))
    inside = np.ones(len(out), bool)
    inside[ends - 1] = False
    out[ends[last] - 1] = mark[last]
    out[inside] = digits[runs(at[ids], sizes[ids])]
    cut = np.concatenate([[0], ends])[offsets_of(counts)].tolist()
    for start, end in zip(cut, cut[1:]):
        yield out[start:max(start, end - 1)].tobytes()


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how its tokens by two models align, and how usual its links are in all documents."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    models = spark.sparkContext.broadcast((read_file("byte_bpe_50k.json").decode(), read_file("piece_bpe_32k.model")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in aligned_batches(batches, "text", models):
            (a, a_row), (b, b_row), (links, row) = (W.list_column(batch, c) for c in ("a_ids", "b_ids", "links"))
            a_groups, b_groups = (W.list_column(batch, c)[0].astype(np.int64) for c in ("a_groups", "b_groups"))
            n, rows = batch.num_rows, np.arange(batch.num_rows + 1)
            n_a, n_b, n_links = (np.bincount(x, minlength=n) for x in (a_row, b_row, row))
            groups = np.zeros(n, np.int64)
            full = n_b > 0
            groups[full] = b_groups[np.cumsum(n_b)[full] - 1] + 1
            before = np.cumsum(groups) - groups
            texts = _group_texts((a, a_groups + before[a_row]), (b, b_groups + before[b_row]), n_a + n_b)
            digests = [hashlib.sha256(t).hexdigest() if t else "" for t in texts]
            order = np.lexsort((links, row))
            links, row = links[order], row[order]
            new = np.ones(len(links), bool)
            new[1:] = (links[1:] != links[:-1]) | (row[1:] != row[:-1])
            at = np.flatnonzero(new)
            cuts = pa.array(np.searchsorted(row[at], rows).astype(np.int32))
            times = np.diff(np.append(at, len(links))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (n_a, n_b, groups, n_links)), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(cuts, pa.array(links[at])), pa.ListArray.from_arrays(cuts, pa.array(times))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    digests = docs.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                   "pairs array<long>, times array<int>")
    written = materialize(digests.withColumn("row", F.monotonically_increasing_id()), "aligned")
    return link_support(written).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
