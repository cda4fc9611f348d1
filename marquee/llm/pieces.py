"""Encoding text into the pieces of a SentencePiece model, and decoding it.

The model becomes a weighted transducer.  Its normaliser writes each space as a
mark and puts one before the text.  A state is the piece written last; an arc
writes a piece that spells the next characters, or bytes for a character that
no piece holds.  Merging is expressed by weights: an arc from one piece to
another costs nothing if merging their joined characters leaves just these two,
and infinitely much otherwise.  A sequence of pieces is what merging makes of a
text exactly if each neighbouring pair is, so the shortest path in the tropical
semiring is the model's own encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType

from marquee.llm import words as W
from marquee.sources.tables import load

MARK = "▁"  # stands for a space inside pieces
#: Segments of more characters are encoded one at a time, without padding.
LONG = 48
#: Distinct segments whose encodings a task remembers; it then starts anew.
REMEMBERED = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_NORMAL, _UNKNOWN, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 4, 5, 6  # kinds of pieces in a model file


class PieceTransducer:
    """Shortest paths of texts through a model's pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.model_type != 2:
            raise ValueError("only merging models that keep all characters are supported")
        if any(p.type in (_USER_DEFINED, _UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces aren't supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.text = [p.piece for p in proto.pieces]
        self.id = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.byte = np.array([i for i, p in enumerate(proto.pieces) if p.type == _BYTE], np.int32)
        if len(self.byte) != 256 or any(MARK in p.lstrip(MARK) or "\n" in p for p in self.id):
            raise ValueError("the model needs byte pieces, and marks only at the start of pieces")
        self.longest = max(map(len, self.id))
        self.unknown = len(self.text)  # state after a character that no piece holds
        self.start = self.unknown + 1
        hashes = np.array([_hash(p) for p in self.id], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.fromiter(self.id.values(), np.int32)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True
        self.arcs, self.free = np.empty(0, np.int64), np.empty(0, bool)
        self._spelled()
        self.forget()

    def _spelled(self) -> None:
        """Bytes of each piece, as decoding writes them."""
        byte = {int(i): bytes([b]) for b, i in enumerate(self.byte)}
        spelled = [byte.get(i) or (p.replace(MARK, " ").encode() if p in self.id else b"")
                   for i, p in enumerate(self.text)]
        self.sizes = np.array([len(b) for b in spelled])
        self.at = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def forget(self) -> None:
        """Free what earlier texts taught."""
        self.seen = np.empty(0, np.uint64)
        self.seen_at = self.seen_size = np.empty(0, np.int64)
        self.tokens = np.empty(0, np.int32)

    def merged(self, text: str) -> list[str]:
        """Pieces left when the best pair of neighbours is merged again and again, the leftmost of equals first."""
        parts = list(text)
        while True:
            pairs = [(-self.score[p], i) for i, p in enumerate(map(str.__add__, parts, parts[1:])) if p in self.score]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def costs_nothing(self, last: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Whether each arc from piece ``last`` to piece ``new`` has weight 0."""
        arcs = last.astype(np.int64) << 32 | new
        at = np.searchsorted(self.arcs, arcs)
        known = at < len(self.arcs)
        known[known] = self.arcs[at[known]] == arcs[known]
        if not known.all():
            fresh = np.unique(arcs[~known])
            free = np.fromiter(map(self._weigh, (fresh >> 32).tolist(), (fresh & 0xFFFFFFFF).tolist()), bool)
            place = np.searchsorted(self.arcs, fresh)
            self.arcs, self.free = np.insert(self.arcs, place, fresh), np.insert(self.free, place, free)
            at = np.searchsorted(self.arcs, arcs)
        return self.free[at]

    def _weigh(self, last: int, new: int) -> bool:
        if new == self.unknown:
            return True
        b = self.text[new]
        if last >= self.unknown:
            return self.merged(b) == [b]
        a = self.text[last]
        if not any(a[i:] + b[:k] in self.id for i in range(len(a)) for k in range(1, len(b) + 1)):
            return self.merged(b) == [b]
        return self.merged(a + b) == [a, b]

    def _long(self, text: str) -> list[int]:
        """States on the shortest path of one text."""
        last, back, free = [self.start], [0], {}
        for i in range(1, len(text) + 1):
            for j in range(max(0, i - self.longest), i):
                new = self.id.get(text[j:i])
                if new is None and j == i - 1:
                    new = self.unknown
                if new is not None:
                    arc = last[j], new
                    if arc not in free:
                        free[arc] = self._weigh(*arc)
                    if free[arc]:
                        break
            last.append(new)
            back.append(j)
        path, i = [], len(text)
        while i:
            path.append(last[i])
            i = back[i]
        return path[::-1]

    def _short(self, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States on the shortest paths of many texts of at most ``LONG`` characters.

        ``chars`` holds one text a row, the longest first.  Returns the states of
        all rows in a row, and how many each has.
        """
        n, width = chars.shape
        last = np.full((n, width + 1), -1, np.int32)
        last[:, 0] = self.start
        back = np.zeros((n, width + 1), np.int8)
        running = np.zeros((n, width), np.uint64)  # hash of the characters from each start to here
        for i in range(1, width + 1):
            rows = int(np.searchsorted(-sizes, -i, "right"))
            low = max(0, i - self.longest)
            h = running[:rows, low:i]
            h += chars[:rows, i - 1:i]
            h *= _BASE
            mixed = W.mix(h)
            row, start = np.nonzero(self.maybe[mixed >> np.uint64(44)])
            found = mixed[row, start]
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            good = self.hashes[at] == found
            row, start, new = row[good], start[good] + low, self.ids[at[good]]
            none = np.ones(rows, bool)
            none[row[start == i - 1]] = False
            none = np.flatnonzero(none)
            free = self.costs_nothing(last[row, start], new)
            last[none, i], back[none, i] = self.unknown, i - 1
            last[row[free], i], back[row[free], i] = new[free], start[free]
        path = np.full((n, width), -1, np.int32)
        at, row = sizes.copy(), np.arange(n)
        for k in range(width - 1, -1, -1):
            row = row[at[row] > 0]
            path[row, k] = last[row, at[row]]
            at[row] = back[row, at[row]]
        return path[path >= 0], (path >= 0).sum(1)

    def _bytes_for_unknown(self, text: str, path: list[int]) -> list[int]:
        out, i = [], 0
        for state in path:
            if state == self.unknown:
                out += self.byte[list(text[i].encode())].tolist()
                i += 1
            else:
                out.append(state)
                i += len(self.text[state])
        return out

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new segments and remember them."""
        if len(self.seen) + len(texts) > REMEMBERED:
            self.forget()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        paths: list[np.ndarray] = []
        counts = np.zeros(len(texts), np.int64)
        for k in order[sizes[order] > LONG].tolist():
            paths.append(np.array(self._bytes_for_unknown(texts[k], self._long(texts[k])), np.int32))
            counts[k] = len(paths[-1])
        short = order[sizes[order] <= LONG]
        for rows in np.array_split(short, len(short) // 20_000 + 1):
            if not len(rows):
                continue
            width = int(sizes[rows[0]])
            padded = "".join([texts[k].ljust(width, "\0") for k in rows.tolist()])
            chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(-1, width)
            path, n = self._short(chars.astype(np.uint64), sizes[rows])
            if (path == self.unknown).any():
                ends = np.cumsum(n)
                each = [self._bytes_for_unknown(texts[k], path[e - m:e].tolist()) if (path[e - m:e] == self.unknown).any()
                        else path[e - m:e] for k, e, m in zip(rows.tolist(), ends.tolist(), n.tolist())]
                path, n = np.concatenate(each).astype(np.int32), np.fromiter(map(len, each), np.int64)
            paths.append(path)
            counts[rows] = n
        at = np.empty(len(texts), np.int64)
        at[order] = len(self.tokens) + np.cumsum(counts[order]) - counts[order]
        self.tokens = np.concatenate([self.tokens, *paths])
        seen = np.concatenate([self.seen, hashes])
        by = np.argsort(seen)
        self.seen, self.seen_at, self.seen_size = (
            seen[by], np.concatenate([self.seen_at, at])[by], np.concatenate([self.seen_size, counts])[by])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of each text; none for an empty text, null for null."""
        marked = pc.replace_substring(texts.cast(pa.large_string()), MARK, " ")
        prefix, between = (pa.scalar(x, pa.large_string()) for x in (self.prefix, ""))
        marked = pc.if_else(pc.equal(pc.binary_length(marked), 0), marked,
                            pc.binary_join_element_wise(prefix, marked, between))
        data, offsets = W.string_bytes(marked)
        space, line = data == 0x20, data == 0x0A
        starts = space | line  # no piece crosses into a run of spaces or over a line feed
        starts[1:] &= ~space[:-1] | line[1:]
        starts[1:] |= line[:-1]
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(starts)
        end = np.append(start[1:], len(data))[:len(start)]
        hashes = W.span_hashes(data, start, end)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.seen, distinct)
        new = self.seen[np.minimum(place, len(self.seen) - 1)] != distinct if len(self.seen) else np.ones(len(distinct), bool)
        if new.any():
            if len(self.seen) + int(new.sum()) > REMEMBERED:
                new[:] = True
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode().replace(" ", MARK) for a, b in
                                        zip(start[first[new]].tolist(), end[first[new]].tolist())])
            place = np.searchsorted(self.seen, distinct)
        place = place[which]
        sizes = self.seen_size[place]
        tokens = self.tokens[_runs(self.seen_at[place], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        cuts = ends[np.searchsorted(start, offsets)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens), mask=texts.is_null())

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """Texts that the pieces spell; bytes that are not UTF-8 become U+FFFD."""
        sizes = tokens.value_lengths().fill_null(0).to_numpy()
        ids = tokens.flatten().to_numpy(zero_copy_only=False)
        lengths = self.sizes[ids]
        data = self.bytes[_runs(self.at[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        skipped = np.zeros(len(sizes), np.int64)
        if self.prefix:
            full = np.flatnonzero(np.diff(ends) > 0)
            skipped[full] = data[ends[full]] == 0x20
        kept = np.ones(len(data), bool)
        kept[ends[:-1][skipped > 0]] = False
        ends[1:] -= np.cumsum(skipped)
        out = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)),
                                                                             pa.py_buffer(data[kept])])
        try:
            texts = out.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([b.decode(errors="replace") for b in out.to_pylist()], pa.large_string())
        return pc.if_else(tokens.is_null(), None, texts).cast(pa.string())


def _hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h + ord(c)) * int(_BASE) & 0xFFFFFFFFFFFFFFFF
    return int(W.mix(np.array([h], np.uint64))[0])


def _runs(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for sizes[0] numbers, then the same for the next."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(start - before, sizes) + np.arange(int(sizes.sum()))


_compiled: dict[int, PieceTransducer] = {}


def _transducer(model) -> PieceTransducer:
    """The transducer of a broadcast model, compiled once in each Python process."""
    key = hash(model.value)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = PieceTransducer(model.value)
    return _compiled[key]


def _mapped(docs: DataFrame, model: bytes, source: str, made: dict[str, DataType], convert) -> DataFrame:
    """``docs`` with the columns ``made`` that ``convert`` makes from ``source``; all others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.types.is_string(batch.column(source).type)
            for part in W.chunks(iter([batch]), source) if texts else [batch]:
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *convert(_transducer(shared), part.column(source))],
                    names=[*kept, *made])
        _transducer(shared).forget()
        W.release()

    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema
    for name, kind in made.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, model: bytes, text_col: str = "text", tokens_col: str = "tokens",
           decoded_col: str | None = None) -> DataFrame:
    """Add the piece ids of each text as an array; ``model`` is the content of a model file.

    An empty text has no pieces and a null text gets null.  With ``decoded_col``
    the text that the ids spell is added too.  Other columns are kept; columns
    named like the new ones are replaced.
    """
    def convert(transducer: PieceTransducer, texts: pa.Array) -> list[pa.Array]:
        tokens = transducer.encode(texts)
        return [tokens, transducer.decode(tokens)] if decoded_col else [tokens]

    made = {tokens_col: ArrayType(IntegerType())} | ({decoded_col: StringType()} if decoded_col else {})
    return _mapped(docs, model, text_col, made, convert)


def decode(docs: DataFrame, model: bytes, tokens_col: str = "tokens", text_col: str = "text") -> DataFrame:
    """Add the text that each array of piece ids spells; null gives null.

    Decoding an encoded text gives the text back, with the mark character of
    the model read as a space.
    """
    return _mapped(docs, model, tokens_col, {text_col: StringType()}, lambda t, tokens: [t.decode(tokens)])


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a model file on the driver's disk, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with a digest of the text decoded from them."""
    tokens = encode(load(spark, data_dir, "documents").select("doc_id", "text"), read_model(), decoded_col="decoded")
    return tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                         F.sha2("decoded", 256).alias("decoded_sha256"))
