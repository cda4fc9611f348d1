"""Corpus operators against plain Python over small rows.  All texts are made up for the tests."""

import re
from itertools import combinations

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

import corpus_pipeline
from marquee.llm import decontaminate, lines, near_copies, passages, pieces

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PASSAGE = " ".join(f"word{i}" for i in range(30))
COPY = PASSAGE.replace("word29", "other")
DOCS = [(5, PASSAGE), (1, f"Start {PASSAGE} end"), (2, COPY), (2, COPY), (3, None), (4, ""), (None, PASSAGE), (7, " \t\n"),
        (8, "a" * 5000), (9, "  A line that stands in many texts \nown"), (10, "a LINE that stands in many texts\n\n"),
        (11, "A line that stands in many texts"), (12, "é 日本 🎬"), (13, "three short words"), (14, "Three short WORDS")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", n) for n, (i, t) in enumerate(DOCS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, `odd name` int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shared_lines(docs):
    key = lambda line: line.strip(" \t\n\r\v\f").translate(LOWER)
    holders = {}
    for i, t in DOCS:
        for line in (t or "").split("\n") if i is not None else ():
            holders.setdefault(key(line), set()).add(i)
    for row in lines.drop_shared_lines(docs).collect():
        i, t = DOCS[row["odd name"]]
        kept = [x for x in (t or "").split("\n") if i is None or len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (row.doc_id, row.text, row.n_words) == (i, "\n".join(kept), "x")


def test_repeated_passages(docs):
    first = {}
    for i, t in sorted((i, t) for i, t in DOCS if i is not None and t):
        for at in range(len(words(t)) - 12):
            first.setdefault(tuple(words(t)[at:at + 13]), i)
    rows = sorted(tuple(r) for r in passages.remove_repeated_passages(docs).where("doc_id is not null").collect())
    expected = []
    for i, t in DOCS:
        if i is not None:
            own, gone = words(t), set()
            for at in range(len(own) - 12):
                if first[tuple(own[at:at + 13])] < i:
                    gone |= set(range(at, at + 13))
            expected.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    assert rows == sorted(expected)


def test_near_copies(docs):
    def shingles(text):
        own = words((text or "").translate(LOWER))
        return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    group = {i: i for i, _ in DOCS if i is not None}
    for (a, s), (b, t) in combinations([(i, shingles(t)) for i, t in DOCS if i is not None], 2):
        if 100 * len(s & t) >= 80 * len(s | t) > 0:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    found = sorted((tuple(r) for r in near_copies.near_copies(docs).collect()), key=str)
    assert found == sorted(((i, len(shingles(t)), group.get(i)) for i, t in DOCS), key=str)


def test_different_texts_of_one_id_are_kept(spark):
    other = " ".join(f"other{i}" for i in range(30))
    rows = [(1, PASSAGE), (2, COPY), (2, other), (2, other), (3, "a third text"), (None, PASSAGE)]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, PASSAGE), (2, other), (3, "a third text"), (None, PASSAGE)], key=str)


def test_benchmark_items(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "short, words"), (3, None), (None, "end")], "item_id int, text string")
    found = {r["odd name"]: r for r in decontaminate.decontaminate(docs, items, block_words=5).collect()}
    assert [found[k].items for k in (0, 3, 4, 13)] == [["1"], ["1"], [], ["2"]]
    assert (found[1].text, found[1].n_hit, found[13].text) == ("Start ", 31, "three ")
    assert all(found[k].text == DOCS[k][1] for k in (4, 5, 7, 8, 12))


def test_long_spans_are_cut_from_long_documents(spark):
    other = " ".join(f"filler{i}" for i in range(2000))
    docs = spark.createDataFrame([(1, f"{other} {PASSAGE} end"), (2, f"{other} short item")], "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE), (2, "short item")], "item_id int, text string")
    for limit, text in ((None, f"{other} {PASSAGE} end"), (30, f"{other} {PASSAGE} end"), (29, f"{other}  end")):
        first, second = decontaminate.decontaminate(docs, items, longest_span=limit).orderBy("doc_id").collect()
        assert (first.text, first.contaminated, first.cut) == (text, False, limit == 29)
        assert second.text == docs.collect()[1].text


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id int, text string")
    assert lines.drop_shared_lines(none).count() == passages.remove_repeated_passages(none).count() == 0
    assert near_copies.near_copies(none).count() == decontaminate.decontaminate(none, items).count() == 0
    assert not any(r.contaminated for r in decontaminate.decontaminate(docs, items).collect())


def test_pieces_equal_the_library_and_decode_exactly(spark, docs):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode(docs, model)
    for row in pieces.decode(encoded.withColumnRenamed("text", "old"), model).collect():
        assert row.text == row.old
        assert row.tokens == (None if row.old is None else library.encode(row.old))


@pytest.mark.parametrize("kind", [4, 5])
def test_models_with_pieces_outside_merging_are_refused(kind):
    model = sentencepiece_model_pb2.ModelProto.FromString(pieces.read_model())
    model.pieces[-1].type = kind
    with pytest.raises(ValueError, match="user-defined or unused"):
        pieces.PieceTransducer(model.SerializeToString())
