"""Quality scores of documents by the votes of similar labelled ones.

A document is described by its words, hashed and weighted by their rarity among
the labelled ones, and by how its characters follow one another: counts of pairs
of neighbouring character kinds, and of words that repeat the word before.  The
singular vectors of a labelled sample turn these counts into a short latent vector.  Every document is compared with all labelled vectors by
exact cosine products, in blocks, and its nearest neighbours vote, weighted by
their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.sources.tables import load

#: Labelled documents that are fitted and broadcast, half of each label if there are enough.
SAMPLE_ROWS = 4096
LATENT = 24
#: Hash buckets that words are counted in.
BUCKETS = 2048
#: Weight of the words of a text against its characters.
WORD_WEIGHT = 0.5
#: Documents compared with the labelled vectors at once.
BLOCK_ROWS = 1024
#: Documents described at once; each takes about 100 KB meanwhile, however short it is.
CHUNK_ROWS = 512


def _kinds() -> np.ndarray:
    """Kind of each byte: letters by case, digits, non-ASCII, white space, and each punctuation mark."""
    kinds = np.full(256, 3, np.int64)
    for kind, symbols in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789")):
        kinds[list(symbols)] = kind
    kinds[:32] = 4
    kinds[[0x20, 0x0A]] = 5, 6
    marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    kinds[marks] = np.arange(7, 7 + len(marks))
    return kinds


_KINDS = _kinds()
_N = int(_KINDS.max()) + 1


def describe(texts: pa.Array) -> np.ndarray:
    """Counts of each text's character pairs, then of its words by bucket, damped; null counts as empty.

    The character part has length 1.
    """
    found = W.find_words(texts)
    n = len(texts)
    offsets = W.string_bytes(texts)[1]
    doc = np.repeat(np.arange(n), np.diff(offsets))
    kinds = _KINDS[found.data]
    pairs = (doc[1:] * _N + kinds[:-1]) * _N + kinds[1:]
    counts = np.bincount(pairs[doc[1:] == doc[:-1]], minlength=n * _N * _N).reshape(n, -1)
    repeats = np.zeros(len(found.hash), bool)
    repeats[1:] = (found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])
    share = found.counts(repeats) / np.maximum(found.counts(), 1)
    rows = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    rows = np.column_stack([rows, 2 * share, np.full(n, 0.1)])  # the constant keeps empty texts comparable
    rows /= np.sqrt((rows ** 2).sum(1, keepdims=True))
    plain = W.find_words(texts, W.NOT_ALPHANUMERIC, lower=True)
    words = np.bincount(plain.doc * BUCKETS + (plain.hash % np.uint64(BUCKETS)).astype(np.int64), minlength=n * BUCKETS)
    return np.column_stack([rows.astype(np.float32), np.log1p(words.reshape(n, BUCKETS), dtype=np.float32)])


def weigh(rows: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """``rows`` of ``describe`` with words weighted by ``rarity`` and scaled to ``WORD_WEIGHT``."""
    words = rows[:, -BUCKETS:]
    words *= rarity
    words *= WORD_WEIGHT / np.maximum(np.sqrt((words ** 2).sum(1, keepdims=True)), 1e-12)
    return rows


def singular_vectors(rows: np.ndarray, n: int, steps: int = 20) -> np.ndarray:
    """The ``n`` leading right singular vectors of ``rows``, as columns.

    Subspace iteration needs little memory besides ``rows``; a full decomposition takes several times as much.
    """
    some = np.random.default_rng(0).standard_normal((rows.shape[1], min(n + 16, *rows.shape)), np.float32)
    for _ in range(steps):
        some = np.linalg.qr(rows.T @ (rows @ some))[0]
    return (some @ np.linalg.svd(rows @ some, full_matrices=False)[2][:n].T).astype(np.float32)


@dataclass
class Voters:
    """Latent vectors of labelled documents."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    rarity: np.ndarray

    def latent(self, rows: np.ndarray) -> np.ndarray:
        out = rows @ self.basis
        return out / np.maximum(np.sqrt((out ** 2).sum(1, keepdims=True)), 1e-12)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Share of label 1 among each text's neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        near, out = self.latent(weigh(describe(texts), self.rarity)), []
        k = min(self.neighbours, len(self.labels))
        for at in range(0, len(near), BLOCK_ROWS):
            products = near[at:at + BLOCK_ROWS] @ self.vectors.T
            best = np.argpartition(products, -k, 1)[:, -k:]
            weights = np.maximum(np.take_along_axis(products, best, 1).astype(np.float64), 1e-6) ** 8
            out.append((weights * self.labels[best]).sum(1) / weights.sum(1))
        return np.clip(np.concatenate(out), 0, 1) if out else np.empty(0)


def fit(labelled: DataFrame, text_col: str, label_col: str, latent: int = LATENT, neighbours: int = 15,
        sample_rows: int = SAMPLE_ROWS) -> Voters:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of their text.

    Labels are 0 and 1; other rows are left out.  Each label gives up to half of
    the sample, so that a rare one has enough votes.  The bound holds for what
    reaches the driver as well as for what is broadcast.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    picked = [rows.where(F.col("label") == label).orderBy(F.xxhash64("text"), "text").limit(sample_rows // 2)
              for label in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text", rows=CHUNK_ROWS):
            found = describe(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in found], pa.binary())],
                                             names=["label", "row"])

    table = picked[0].unionByName(picked[1]).mapInArrow(run, "label int, row binary").toArrow()
    found = np.frombuffer(b"".join(table["row"].to_pylist()), np.float32)
    voters = Voters(np.empty((0, 0)), np.empty((0, 0)), table["label"].to_numpy().astype(np.float64), neighbours,
                    np.ones(BUCKETS, np.float32))
    if len(found):
        found = found.reshape(table.num_rows, -1)
        holders = (found[:, -BUCKETS:] > 0).sum(0)
        voters.rarity = np.log((1 + len(found)) / (1 + holders)).astype(np.float32)
        found = weigh(found.copy(), voters.rarity)
        voters.basis = singular_vectors(found, latent)
        voters.vectors = voters.latent(found)
    return voters


def score(docs: DataFrame, voters: Voters, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the score of every whole text, from 0 to 1; higher means that label 1 is likelier.

    Null and empty texts are scored alike.  Other columns are kept; one named
    like ``score_col`` is replaced.  Without labelled documents all score 0.5.
    """
    kept = [c for c in docs.columns if c != score_col]
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, text_col, rows=CHUNK_ROWS):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(shared.value.score(batch.column(text_col)))],
                names=[*kept, score_col])

    return docs.mapInArrow(run, docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add(score_col, "double"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the third that is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Voters:
    """Learn ``quality`` from at most ``sample_rows`` labelled documents that aren't held out.

    The sample is drawn from the labels, by a hash of the id, so it is small
    enough to be broadcast to the documents.
    """
    known = labels.where(~held_out()).select("doc_id", "quality")
    picked = [known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
              for label in (0, 1)]
    return fit(docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id"),
               "text", "quality", sample_rows=sample_rows)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit_on_tables(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
