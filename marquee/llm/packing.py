"""Packing tokenised documents into training sequences of one length.

Pieces are sorted into classes by the reciprocals of the capacity: a piece of
class k is at most a k-th of a sequence long, and k of them fill one.  Documents
are cut so that each piece nearly reaches the bound of its class: whole
sequences first, then the largest such part of the rest, until what is left fits
a class by itself.  Every task fills the sequences of all classes on its own.
Pieces in sequences that are still open when its documents end are put end to
end, and the last of these sequences is cut at powers of two, which need no
padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from marquee.llm import words as W
from marquee.llm.encoders import ByteEncoder, Encoder, offsets_of, read_file
from marquee.sources.tables import load

CAPACITY = 2048
#: Tokens of a piece's room that may stay empty before the piece is cut instead.
SLACK = 4
#: Tokens that each side of such a cut has at least.
SHORTEST = 32
#: Tokens returned at once.
BATCH_TOKENS = 1 << 18

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, tokens array<int>"


def cuts(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Length and class of each piece of a document of ``length`` tokens."""
    out = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        k, piece = capacity // rest, rest
        if capacity // k - rest > SLACK and rest >= 2 * SHORTEST:
            while rest - piece < SHORTEST:
                k += 1
                piece = capacity // k
        out.append((piece, k))
        rest -= piece
    return out


class Packer:
    """Sequences of one task.  A piece is a document's other columns, its start there, its tokens and the document's length."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list] = defaultdict(list)
        self.cuts = [cuts(n, capacity) for n in range(capacity)]

    def _close(self, pieces: list) -> Iterator[tuple]:
        at = 0
        for row, start, ids, total in pieces:
            yield row, start, ids, total, self.next, at
            at += len(ids)
        self.next += 1

    def add(self, row, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document; gives the pieces of all sequences that are now full."""
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._close([(row, start, ids[start:start + self.capacity], len(ids))])
        start = whole
        for length, k in self.cuts[len(ids) - whole]:
            self.open[k].append((row, start, ids[start:start + length].copy(), len(ids)))
            start += length
            if len(self.open[k]) == k:
                yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Put the pieces of open sequences end to end."""
        left = [piece for _, pieces in sorted(self.open.items()) for piece in pieces]
        self.open.clear()
        total, pieces, free = sum(len(ids) for _, _, ids, _ in left), [], 0
        for row, start, ids, length in left:
            while len(ids):
                if not free:  # a whole sequence, or the largest power of two that the rest fills
                    free = self.capacity if total >= self.capacity else 1 << total.bit_length() - 1
                    total -= free
                pieces.append((row, start, ids[:free], length))
                start, ids, free = start + len(ids[:free]), ids[free:], free - len(ids[:free])
                if not free:
                    yield from self._close(pieces)
                    pieces = []


def _batch(pieces: list[tuple], kept: pa.Schema) -> pa.RecordBatch:
    rows, start, ids, total, sequence, offset = zip(*pieces)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    tokens = pa.ListArray.from_arrays(pa.array(offsets_of(lengths).astype(np.int32)), pa.array(np.concatenate(ids)))
    columns = [pa.array([row[k] for row in rows], field.type) for k, field in enumerate(kept)]
    return pa.RecordBatch.from_arrays(
        [*columns, *(pa.array(x, pa.int64()) for x in (start, lengths, total, sequence, offset)), tokens],
        names=[*kept.names, "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])


def packed_batches(batches: Iterator[pa.RecordBatch], text_col: str, encoder: Callable[[], Encoder], end_id: int,
                   capacity: int = CAPACITY) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents of one task; see ``pack``."""
    packer, encode = Packer(capacity, TaskContext.get().partitionId() << 33), encoder()
    out, size, kept = [], 0, None

    def results(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        nonlocal out, size
        for piece in pieces:
            out.append(piece)
            size += len(piece[2])
            if size >= BATCH_TOKENS:
                yield _batch(out, kept)
                out, size = [], 0

    for part in W.chunks(batches, text_col):
        others = part.drop_columns([text_col])
        kept = others.schema
        ids, counts = encode.encode(part.column(text_col))
        ends = offsets_of(counts)
        columns = [c.to_pylist() for c in others.columns]
        for k in range(part.num_rows):
            own = np.append(ids[ends[k]:ends[k + 1]], np.int32(end_id))
            yield from results(packer.add(tuple(c[k] for c in columns), own))
    yield from results(packer.finish())
    if out:
        yield _batch(out, kept)


def _byte_encoder(model) -> Callable[[], Encoder]:
    return lambda: ByteEncoder(model.value)


def _encoded(docs: DataFrame, text_col: str, model: str):
    """Documents with their text and all columns that the pieces don't have, and the model for the tasks."""
    made = [x.split()[0] for x in PIECES.split(", ")]
    kept = docs.select(*(f"`{c}`" for c in W.other_columns(docs, text_col, *made)))
    return docs.select(*kept.columns, text_col), kept.schema, docs.sparkSession.sparkContext.broadcast(model)


def pack(docs: DataFrame, model: str, text_col: str = "text", end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Cut the tokens of all texts into pieces and place these in sequences of at most ``capacity`` tokens.

    ``model`` is the content of a byte-level tokenizer file.  Each document's ids
    are followed by ``end_id``, so a null or empty text is one token.  Returns a
    row for each piece: the other columns of ``docs`` (but for those named like
    the new ones), ``start`` (ids of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (ids before it there) and its
    ``tokens``.  Repeated rows are documents of their own.

    A sequence lies within one partition of ``docs``.  If the order of rows there
    isn't fixed, as after a shuffle, write the result before reading it twice.
    """
    rows, kept, shared = _encoded(docs, text_col, model)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), PIECES])
    return rows.mapInArrow(lambda batches: packed_batches(batches, text_col, _byte_encoder(shared), end_id, capacity), schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    rows, _, shared = _encoded(docs, "text", read_file("byte_bpe_50k.json").decode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed_batches(batches, "text", _byte_encoder(shared), 1):
            ids, ends = batch.column("tokens").flatten().to_numpy().astype("<u4"), offsets_of(batch.column("length").to_numpy())
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
            yield batch.drop_columns(["tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    return rows.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                                "ids_crc32 long")
