"""Token ids of whole Arrow batches by public tokenizer files.

A batch is cut before spaces that follow visible characters, where neither kind
of tokenizer joins two tokens.  Each distinct part is encoded once and its ids
are dealt out to all places where it stands, so ids equal those of whole texts.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa

from marquee.llm.words import span_hashes, string_bytes

#: Parts of text whose ids a process remembers before it starts anew.
REMEMBERED = 400_000
#: New parts that are encoded as one string.
JOINED = 64
#: How byte-level models split text before they merge bytes: endings of English contractions, letters, digits, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def runs(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for sizes[0] numbers, then the same for the next."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(start - before, sizes) + np.arange(int(sizes.sum()))


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins, and the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes)])


def _part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the parts: those of texts, and spaces right after a character that surely isn't white space."""
    starts = np.zeros(len(data), bool)
    before = data[:-1]
    starts[1:] = (data[1:] == 0x20) & (before > 0x20) & (before != 0x7F)
    for back, leads in ((2, [0xC2]), (3, [0xE1, 0xE2, 0xE3])):  # first bytes of wider white space
        starts[back:] &= (data[back - 1:-1] < 0x80) | ~np.isin(data[:-back], leads)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


class Encoder:
    """Ids of texts and the bytes that each id spells; kinds of models say how strings are encoded."""

    spelled: list[bytes]
    #: Strings whose ids may spell other bytes than the text has; parts that hold one are encoded by themselves.
    apart: tuple[str, ...] = ()

    def __init__(self):
        self.sizes = np.fromiter(map(len, self.spelled), np.int64, len(self.spelled))
        self.at = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.spelled), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Free what earlier batches taught."""
        self.seen, self.seen_at, self.seen_size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def strings(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, inner: np.ndarray) -> None:
        """Encode new parts; those inside texts are joined, since no token crosses from one to the next."""
        raw = data.tobytes()
        parts = [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        if any(x.encode() in raw for x in self.apart):
            inner = inner & ~np.fromiter((any(x in p for x in self.apart) for p in parts), bool, len(parts))
        order = np.argsort(~inner, kind="stable")
        n = int(inner.sum())
        each = self.strings(["".join([parts[k] for k in some.tolist()]) for some in
                             np.array_split(order[:n], n // JOINED + 1)] + [parts[k] for k in order[n:].tolist()])
        lengths = np.fromiter(map(len, each), np.int64, len(each))
        ids = np.fromiter(chain.from_iterable(each), np.int32, int(lengths.sum()))
        groups = len(each) - len(parts) + n
        spelled = np.cumsum(self.sizes[ids[:int(lengths[:groups].sum())]])
        ends = np.searchsorted(spelled, np.cumsum((end - start)[order[:n]])) + 1
        counts = np.empty(len(parts), np.int64)
        counts[order] = np.concatenate([np.diff(ends, prepend=0), lengths[groups:]])
        at = np.empty(len(parts), np.int64)
        at[order] = len(self.ids) + np.cumsum(counts[order]) - counts[order]
        place = np.searchsorted(self.seen, hashes)
        self.ids = np.concatenate([self.ids, ids])
        self.seen, self.seen_at, self.seen_size = (
            np.insert(a, place, b) for a, b in ((self.seen, hashes), (self.seen_at, at), (self.seen_size, counts)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; null counts as empty."""
        data, offsets = string_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        start = _part_starts(data, offsets)
        end = np.append(start[1:], len(data))
        distinct, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.seen) > REMEMBERED:
            self.forget()
        new = np.ones(len(distinct), bool)
        if len(self.seen):
            new = self.seen[np.minimum(np.searchsorted(self.seen, distinct), len(self.seen) - 1)] != distinct
        if new.any():
            a, b = start[first[new]], end[first[new]]
            self._learn(distinct[new], data, a, b, ~(np.isin(a, offsets) | np.isin(b, offsets)))
        place = np.searchsorted(self.seen, distinct)[which]
        counts = self.seen_size[place]
        ends = offsets_of(counts)
        return self.ids[runs(self.seen_at[place], counts)], np.diff(ends[np.searchsorted(start, offsets)])

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """Bytes that the ids spell one after another."""
        return self.bytes[runs(self.at[ids], self.sizes[ids])]


class ByteEncoder(Encoder):
    """A byte-level merging model from the content of a ``tokenizers`` file.

    Ids must follow the order of merges.  Strings of special tokens inside texts
    get the ids of these tokens, or with ``plain`` are text like any other.
    """

    def __init__(self, content: str, plain: bool = False):
        import tiktoken

        spec = json.loads(content)
        model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # these bytes stand for themselves
        hidden = [b for b in range(256) if b not in printed]
        byte = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        if any(model["vocab"][m] != 256 + k for k, m in enumerate(merged)) or spec["normalizer"]:
            raise ValueError("the model's ids must follow the order of its merges, without a normaliser")
        self._bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.apart = () if plain else tuple(special)
        by_id = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.spelled = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        super().__init__()

    def strings(self, texts: list[str]) -> list[list[int]]:
        plain = self._bpe.encode_ordinary
        return [self._bpe.encode(t, allowed_special="all") if any(x in t for x in self.apart) else plain(t) for t in texts]


class PieceEncoder(Encoder):
    """A SentencePiece model that keeps all characters, from the content of its file.  It adds no space before a text."""

    def __init__(self, content: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        mark = "▁"  # stands for a space inside pieces
        if model.normalizer_spec.remove_extra_whitespaces or any(mark in p.piece.lstrip(mark) for p in model.pieces):
            raise ValueError("the model must keep all white space, and have marks only at the start of pieces")
        model.normalizer_spec.add_dummy_prefix = False
        self.apart = (mark,)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace(mark, " ").encode()
                        for p in model.pieces]
        super().__init__()

    def strings(self, texts: list[str]) -> list[list[int]]:
        return self._pieces.encode(texts, num_threads=1)


def read_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file on the driver's disk, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
