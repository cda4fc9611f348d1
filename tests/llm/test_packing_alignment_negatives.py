"""Packing, alignment and hard negatives against plain Python.  All made-up rows serve only the tests."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import alignment, encoders, negatives, packing

TEXTS = [None, "", "Hello  world\n\n twice", "Hello  world\n\n twice", "é 日本 🎬　x  ", "<|endoftext|> and </s> inside", "a▁b", " \t ",
         "word " * 3000, "x" * 5000, "don't stop. 123456 !!", "\u0000\u0085 odd\r\n marks​"]


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def byte_model():
    return encoders.read_file("byte_bpe_50k.json").decode()


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(n // 2, t, "own", n) for n, t in enumerate(texts)], "doc_id long, text string, start string, n int")


def test_encoders_equal_the_libraries(byte_library, byte_model):
    draw = np.random.default_rng(2)
    signs = [" ", "  ", "\n", "\t", " ", "　", "a", "B", "é", "日", "12", "'s", "<|endoftext|>", "<s>", "▁", "!", "🎬", "\u0085", " the"]
    texts = ["".join(draw.choice(signs, draw.integers(0, 20))) for _ in range(3000)] + [t or "" for t in TEXTS]
    library = sentencepiece.SentencePieceProcessor(model_proto=encoders.read_file("piece_bpe_32k.model"))
    own = encoders.ByteEncoder(byte_model), encoders.PieceEncoder(encoders.read_file("piece_bpe_32k.model"))
    for encoder, given, expected in (
            (own[0], texts, [e.ids for e in byte_library.encode_batch(texts, add_special_tokens=False)]),
            (own[1], [" " + t if t else t for t in texts], library.encode(texts))):
        for _ in range(2):  # new, and remembered
            ids, counts = encoder.encode(pa.array(given))
            assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_pieces_lie_gapless_in_sequences(spark, byte_library, byte_model):
    rows = packing.pack(documents(spark), byte_model, capacity=256).toPandas()
    for n, text in enumerate(TEXTS):
        own = rows[rows.n == n].sort_values("start")
        ids = byte_library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.concatenate(own.tokens.tolist()).tolist() == ids and set(own.doc_tokens) == {len(ids)} and set(own.doc_id) == {n // 2}
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    padding = 0
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        total = sequence.length.sum()
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and total <= 256
        padding += 0 if total & (total - 1) == 0 else 256 - total
    assert padding < 0.02 * rows.length.sum()
    assert packing.pack(documents(spark).where("false"), byte_model).count() == 0


def test_cuts_fit_their_classes():
    for length in range(5000):
        pieces = packing.cuts(length)
        assert sum(n for n, _ in pieces) == length and all(n * k <= packing.CAPACITY for n, k in pieces)


def test_packed_documents(spark, sf_small, byte_library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = packing.packed_documents(spark, sf_small).toPandas()
    assert set(found.doc_id) == set(texts)
    for r in found.itertuples():
        ids = byte_library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())


def expected_alignment(texts):
    """Tokens, groups and links of each text, found byte by byte."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=encoders.read_file("piece_bpe_32k.model"))
    spelled = encoders.ByteEncoder(encoders.read_file("byte_bpe_50k.json").decode()).spelled
    for text in texts:
        a, b = (library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if b"".join(b_bytes) != (" " + text if text else "").encode():
            a, b, b_bytes = [], [], []
        owner_a = [k for k, i in enumerate(a) for _ in spelled[i]]
        owner_b = [k for k, x in enumerate(b_bytes) for _ in x]
        links = [(a[x], b[y]) for x, y in dict.fromkeys(zip(owner_a, owner_b))]
        groups, start = [], 0
        for at in range(1, len(owner_a) + 1):
            if at == len(owner_a) or owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]:
                groups.append(tuple([ids[k] for k in dict.fromkeys(owner[start:at])] for ids, owner in ((a, owner_a), (b, owner_b))))
                start = at
        yield a, b, groups, links


def test_alignment(spark, byte_model):
    rows = {r.n: r for r in alignment.align(documents(spark), byte_model, encoders.read_file("piece_bpe_32k.model")).collect()}
    for n, (a, b, groups, links) in enumerate(expected_alignment(TEXTS)):
        r = rows[n]
        assert (r.a_ids, r.b_ids, r.start, r.links) == (a, b, "own", [x * alignment.PAIR + y for x, y in links])
        found = [tuple([i for i, g in zip(ids, own) if g == k] for ids, own in ((r.a_ids, r.a_groups), (r.b_ids, r.b_groups)))
                 for k in range(max(r.b_groups, default=-1) + 1)]
        assert found == groups


def test_long_chain_of_overlaps():
    a, b = np.arange(2, 2001, 2), np.append(np.arange(1, 1999, 2), 2000)  # both cut at the end alone
    assert {len(set(x.tolist())) for x in alignment.last_of_group(a, b)} == {1}


def test_aligned_tokens(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    expected = dict(zip([d.doc_id for d in docs], expected_alignment([d.text for d in docs])))
    counts = Counter(link for *_, links in expected.values() for link in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for r in alignment.aligned_tokens(spark, sf_small).collect():
        a, b, groups, links = expected[r.doc_id]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(r)[1:] == (len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[0]] for x in links),
                                sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_rare_links_are_joined(spark, tmp_path):
    pair = lambda a, b: a * alignment.PAIR + b
    rows = [(0, [pair(1, 1), pair(1, 2)], [2, 1]), (1, [pair(1, 1)], [1]), (2, [], []), (3, [pair(1, 1), pair(2, 1), pair(2, 2)], [1, 1, 3])]
    docs = spark.createDataFrame(rows, "row long, pairs array<long>, times array<int>")
    for limit in (0, 1, 2, 100):
        found = sorted(tuple(r) for r in alignment.link_support(docs, limit).select("row", "n_best", "count_sum").collect())
        assert found == [(0, 2, 7), (1, 1, 3), (2, 0, 0), (3, 5, 7)]
    assert alignment.link_support(docs.where("false")).count() == 0


def expected_negatives(rows):
    out = []
    for i, v, label, is_anchor in rows:
        if not is_anchor:
            continue
        ranked = sorted((-int(np.dot(v, w)), j, other) for j, w, other, _ in rows if j != i)
        for score, j, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            out += [(i, j, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(fit)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "GROUP_CANDIDATES", 60)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(negatives, "TILE", 16)
    draw = np.random.default_rng(3)
    rows = [(i, (draw.integers(-9, 30, 20) if i % 3 else np.full(20, i % 5)).tolist(), int(draw.choice([0, 1, 1, 1, 2])), i % 10 == 0)
            for i in range(300)]
    odd = [(300, None, 1, True), (301, [1, None], 1, True), (302, [1] * 20, None, True), (None, [1] * 20, 1, True), (303, [1] * 19, 1, True),
           rows[5], rows[10]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>, label int, rank boolean")
    found = negatives.hard_negatives(table, F.col("rank"), "id", "vector", "label")
    assert sorted(tuple(r) for r in found.collect()) == expected_negatives(rows)
    assert negatives.hard_negatives(table.where("false"), F.col("rank"), "id", "vector", "label").count() == 0


def test_mined_negatives(spark, sf_small):
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, float)).astype(int), (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label,
             r.vec_id % 100 == 0) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
            if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    assert sorted(tuple(r) for r in negatives.mined_negatives(spark, sf_small).collect()) == expected_negatives(rows)
