"""Words and word n-grams of whole Arrow batches, hashed with array operations.

A word is a maximal run of bytes outside a separator set.  Every byte of a
non-ASCII character is at least 0x80, so byte classes over ASCII separators
give the same words as character classes.  A word's 64-bit hash is a
polynomial of its bytes; equal words get equal hashes in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once; the arrays built for them take about 40 times as much.
CHUNK_BYTES = 1 << 20

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 byte values, true inside the closed ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo:hi + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but digits and lower-case and upper-case letters.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _byte_values(lower: bool) -> np.ndarray:
    """A fixed pseudo-random 64-bit value per byte; with ``lower``, A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _WORD_BASE)
    if lower:
        values[65:91] = values[97:123]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sequence_hash(parts: list[np.ndarray]) -> np.ndarray:
    """Hash of sequences of words: ``parts[j]`` holds the hash of each sequence's word ``j``."""
    h = parts[0].copy()
    for part in parts[1:]:
        h *= _WORD_BASE
        h += part
    return mix(h)


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _byte_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((int(_BYTE_BASE), pow(int(_BYTE_BASE), -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of several texts in order: byte range, hash and text number of each word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # of text i: words first[i] to first[i + 1]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``n`` words inside one text."""
        m = len(self.hash) - n + 1
        if m <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        h = sequence_hash([self.hash[j:m + j] for j in range(n)])
        at = np.flatnonzero(self.doc[:m] == self.doc[n - 1:])
        return at, h[at]

    def joined(self, keep: np.ndarray, by: int = 0x20) -> pa.Array:
        """Each text's kept words joined by the byte ``by``; ``keep`` is a mask over all words."""
        start, end, doc = self.start[keep], self.end[keep], self.doc[keep]
        last = np.ones(len(doc), bool)
        last[:-1] = doc[1:] != doc[:-1]
        sizes = end - start
        padded = sizes + ~last
        ends = np.cumsum(padded)
        out = np.full(int(padded.sum()), by, np.uint8)
        inside = np.ones(len(out), bool)
        inside[ends[~last] - 1] = False
        marks = np.zeros(len(self.data) + 1, np.int8)
        full = sizes > 0  # empty lines have no bytes to copy
        marks[start[full]] += 1
        marks[end[full]] -= 1  # a word may begin where the last word of the text before ends
        out[inside] = self.data[np.cumsum(marks[:-1], dtype=np.int8).view(bool)]
        n = len(self.first) - 1
        offsets = np.concatenate([[0], np.cumsum(np.bincount(doc, padded, n))]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())

    def counts(self, chosen: np.ndarray | None = None) -> np.ndarray:
        """Words of each text; with a mask over all words, only those chosen."""
        doc = self.doc if chosen is None else self.doc[chosen]
        return np.bincount(doc, minlength=len(self.first) - 1)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the n + 1 offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    powers, inverse = _byte_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * powers[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """All words of ``texts``; with ``lower``, A-Z hash like a-z."""
    data, offsets = string_bytes(texts)
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.empty(0, np.uint64), none, np.zeros(len(texts) + 1, np.int64))
    inside = ~separators[data]
    cut = np.zeros(n + 1, bool)  # no word crosses from one text to the next
    cut[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = span_hashes(data, start, end, lower)
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(data, start, end, hashes, doc, np.searchsorted(doc, np.arange(len(texts) + 1)))


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES,
           rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` whole rows whose texts together hold about ``size`` bytes."""
    for batch in batches:
        offsets = string_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            to = min(to, at + rows)
            yield batch.slice(at, to - at)
            at = to
    release()


def release() -> None:
    """Give freed memory back to the system, since the process goes on to other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory
    if trim:
        trim(0)


def signed(h: np.ndarray) -> np.ndarray:
    """Hashes as Spark's signed 64-bit integers."""
    return h.view(np.int64)


def cover(n: int, at: np.ndarray, length: int) -> np.ndarray:
    """Mask over ``n`` words, true inside each run of ``length`` words that starts at ``at``."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, at, 1)
    np.add.at(marks, at + length, -1)
    return np.cumsum(marks[:-1]) > 0


def list_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a list column, and the row each belongs to; a null list has none."""
    column = batch.column(name)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def settle(ids: pa.Array, rows: np.ndarray, hashes: np.ndarray,
           smallest: bool, unused_bits: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, text number, hash and ``known`` of rows to group by hash, after settling what this chunk can tell.

    A hash held by several ids of the chunk is represented by its smallest id;
    the others are known to be shared and get a key of their own, so that they
    add nothing to a hot group.  With ``smallest`` the representative itself is
    not yet settled, else it is.  Hashes may leave their highest bits unused.
    """
    order = ids.to_pandas().rank(method="dense").fillna(0).to_numpy(np.int64)[rows]
    by = np.lexsort((order, hashes))
    hashes, order, rows = hashes[by], order[by], rows[by]
    new_hash = np.ones(len(hashes), bool)
    new_hash[1:] = hashes[1:] != hashes[:-1]
    new = new_hash.copy()
    new[1:] |= order[1:] != order[:-1]
    hashes, rows, new_hash = hashes[new], rows[new], new_hash[new]  # one row per id and hash
    known = ~new_hash
    if not smallest:
        known[:-1] |= ~new_hash[1:]
    keys = np.where(new_hash, hashes, mix(hashes + rows.astype(np.uint64) + np.uint64(1)) >> np.uint64(unused_bits))
    return keys, rows, hashes, known


def other_columns(docs: DataFrame, *made: str) -> list[str]:
    """Columns that an operator passes on: all but those that it reads or makes."""
    return [c for c in docs.columns if c not in made]


def row_type(docs: DataFrame, others: list[str], made: str) -> StructType:
    """Schema of the columns ``made`` followed by ``others`` under numbered names, which can't clash."""
    own = StructType.fromDDL(made)
    for k, name in enumerate(others):
        own.add(f"_{k}", docs.schema[name].dataType)
    return own


def numbered(others: list[str]) -> list[Column]:
    """``others`` under the names that ``row_type`` gives them."""
    return [F.col(f"`{name}`").alias(f"_{k}") for k, name in enumerate(others)]


def named_again(others: list[str]) -> list[Column]:
    return [F.col(f"_{k}").alias(name) for k, name in enumerate(others)]
