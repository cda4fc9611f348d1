"""Finding benchmark test items inside training documents.

All test items form one generalised suffix automaton over words.  A document's
words stream through it, and after each word the automaton knows how many of
the last words also stand together in some item.  Wherever that length reaches
a window, the window's words are hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.sources.tables import load

#: Words of test items in one automaton, which takes about a kilobyte a word in each task.
BLOCK_WORDS = 100_000


def benchmark_words(texts: pa.Array) -> W.Words:
    """Words of digits, letters and non-ASCII characters; A-Z equal a-z."""
    return W.find_words(texts, W.NOT_ALPHANUMERIC, lower=True)


class ItemAutomaton:
    """Suffix automaton of several word sequences that knows the windows of each.

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but at least one, is a single window.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.names = [name for name, _ in items]
        self.vocabulary = np.unique(np.concatenate([h for _, h in items]))
        self.shortest = min(min(len(h), window) for _, h in items)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set[int]] = defaultdict(set)  # state of each prefix: items that begin with it
        self.whole: dict[int, set[int]] = defaultdict(set)  # state of a short item: that item
        for item, (_, hashes) in enumerate(items):
            last = 0
            for word in np.searchsorted(self.vocabulary, hashes).tolist():
                last = self._extend(last, word)
                ends[last].add(item)
            if len(hashes) < window:
                self.whole[last].add(item)
        # An item holds every suffix of its prefixes, so items move up the links.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= window:
                ends[self.link[state]] |= ends[state]
        self.items = dict(ends)

    def _copy(self, last: int, word: int, to: int, length: int) -> int:
        """Split off the sequences of ``to`` that are at most ``length`` long."""
        self.next.append(dict(self.next[to]))
        self.link.append(self.link[to])
        self.length.append(length)
        new = len(self.link) - 1
        while last >= 0 and self.next[last].get(word) == to:
            self.next[last][word] = new
            last = self.link[last]
        self.link[to] = new
        return new

    def _extend(self, last: int, word: int) -> int:
        """State of the sequence at ``last`` followed by ``word``."""
        longer = self.length[last] + 1
        to = self.next[last].get(word)
        if to is not None:
            return to if self.length[to] == longer else self._copy(last, word, to, longer)
        self.next.append({})
        self.link.append(0)
        self.length.append(longer)
        new, at = len(self.link) - 1, last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            self.link[new] = to if self.length[to] == self.length[at] + 1 else self._copy(
                at, word, to, self.length[at] + 1)
        return new

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """End position, length and items of every window inside ``sequence``."""
        state = matched = 0
        for at, word in enumerate(sequence):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            up = state
            while up > 0:
                if self.length[up] <= matched and up in self.whole:
                    yield at + 1, self.length[up], self.whole[up]
                if self.length[self.link[up]] < self.window <= min(self.length[up], matched):
                    yield at + 1, self.window, self.items[up]
                up = self.link[up]

    def search(self, found: W.Words) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Mask of hit words, and the items that occur in each text."""
        n = len(found.hash)
        ids = np.searchsorted(self.vocabulary, found.hash)
        known = self.vocabulary[np.minimum(ids, len(self.vocabulary) - 1)] == found.hash
        # Only runs of words that all occur in some item can hold a window.
        edge = np.zeros(n + 1, bool)
        edge[found.first] = True
        begins, ends = known.copy(), known.copy()
        begins[1:] &= ~known[:-1] | edge[1:-1]
        ends[:-1] &= ~known[1:] | edge[1:-1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        marks, items = np.zeros(n + 1, np.int64), defaultdict(set)
        for a, b in zip(*(x[ends - begins >= self.shortest].tolist() for x in (begins, ends))):
            for end, length, own in self.matches(ids[a:b].tolist()):
                marks[a + end - length] += 1
                marks[a + end] -= 1
                items[int(found.doc[a])] |= own
        return np.cumsum(marks[:-1]) > 0, items


def item_blocks(items: DataFrame, id_col: str, text_col: str, window: int,
                block_words: int) -> Iterable[ItemAutomaton]:
    """Automata over consecutive test items, each of about ``block_words`` words at most."""
    block, size = [], 0
    for name, text in items.select(F.col(id_col).cast("string"), text_col).where(
            F.col(text_col).isNotNull()).toLocalIterator():
        hashes = benchmark_words(pa.array([text])).hash
        if len(hashes):
            block.append((name, hashes))
            size += len(hashes)
        if size >= block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    if block:
        yield ItemAutomaton(block, window)


def _cut(text: str, gone: np.ndarray, longer: int) -> str:
    """The text without the spans from the first to the last word of each run of more than ``longer`` hit words."""
    found, raw, kept, at = benchmark_words(pa.array([text])), text.encode(), [], 0
    for run in np.split(gone, np.flatnonzero(np.diff(gone) != 1) + 1):
        if len(run) > longer:
            kept.append(raw[at:found.start[run[0]]])
            at = found.end[run[-1]]
    return b"".join([*kept, raw[at:]]).decode()


def _without_hits(batch: pa.RecordBatch, min_share: float, longest_span: int | None) -> pa.RecordBatch:
    """Searched documents with ``n_hit`` in place of ``hits``, cut texts, and whether they are contaminated and cut."""
    texts, contaminated, cut, n_hit = batch.column("text").to_pylist(), [], [], []
    hits = [h.values.to_numpy() for h in batch.column("hits")]
    for k, (own, n_words) in enumerate(zip(hits, batch.column("n_words").to_pylist())):
        n_hit.append(len(own))
        contaminated.append(len(own) > 0 and len(own) >= min_share * n_words)
        longer = 0 if contaminated[k] else longest_span
        text = _cut(texts[k], own, longer) if len(own) and longer is not None else texts[k]
        cut.append(text != texts[k])
        texts[k] = text
    made = {"text": pa.array(texts, pa.string()), "hits": pa.array(n_hit, pa.int64())}
    columns = [made.get(c, batch.column(c)) for c in batch.schema.names]
    return pa.RecordBatch.from_arrays([*columns, pa.array(contaminated, pa.bool_()), pa.array(cut, pa.bool_())],
                                      names=[*batch.schema.names, "contaminated", "cut"])


def _search(automaton, others: list[str], finish=None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = automaton.value if automaton else None
        for batch in W.chunks(batches, "text"):
            found = benchmark_words(batch.column("text"))
            hit, items = own.search(found) if own else (np.zeros(len(found.hash), bool), {})
            before, row = W.list_column(batch, "hits")
            hit[found.first[row] + before.astype(np.int64)] = True
            at = np.flatnonzero(hit)
            hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, found.first), pa.int32()),
                                            pa.array(at - found.first[found.doc[at]], pa.int32()))
            names = [sorted({*(old or ()), *(own.names[i] for i in items.get(k, ()) if own.names[i] is not None)})
                     for k, old in enumerate(batch.column("items").to_pylist())]
            out = pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(found.counts()), hits,
                 pa.array(names, pa.list_(pa.string())), *(batch.column(c) for c in others)],
                names=["id", "text", "n_words", "hits", "items", *others])
            yield finish(out) if finish else out
    return run


def decontaminate(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                  min_share: float = 0.05, longest_span: int | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find test items in documents and cut out those that exceed a limit of coverage or length.

    Returns the rows of ``docs`` with new columns of these names: ``n_words``, ``n_hit``
    (words inside a window of an item), ``items`` (sorted ids, as text, of the
    items found), ``contaminated`` (some word is hit, and hit words make up at
    least ``min_share`` of all) and ``cut`` (the text has changed).  All hit spans are
    cut from the texts of contaminated documents.  From the others those of more
    than ``longest_span`` words are cut, if it is given.

    A null text has no words and stays null; null ids are kept.  Items without
    words match nothing, and an item with a null id is matched but not listed.
    The test items are read in blocks of ``block_words`` words, and each block
    takes one pass over the documents, without a shuffle.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    others = W.other_columns(docs, id_col, text_col, "n_words", "n_hit", "items", "contaminated", "cut")
    schema = W.row_type(docs, others, f"id {kind}, text string, n_words long, hits array<int>, items array<string>")
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"), *W.numbered(others))
    blocks = [spark.sparkContext.broadcast(x)
              for x in item_blocks(items, item_id_col, item_text_col, window, block_words)]
    *earlier, last = blocks or [None]
    for block in earlier:
        out = out.mapInArrow(_search(block, schema.names[5:]), schema)
    made = W.row_type(docs, others, f"id {kind}, text string, n_words long, hits long, items array<string>")
    made = made.add("contaminated", "boolean").add("cut", "boolean")
    out = out.mapInArrow(_search(last, schema.names[5:], lambda batch: _without_hits(batch, min_share, longest_span)), made)
    return out.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_words", F.col("hits").alias("n_hit"), "items",
                      "contaminated", "cut", *W.named_again(others))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a 13-word window of a test item, and the items found there."""
    found = decontaminate(load(spark, data_dir, "documents").select("doc_id", "text"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
