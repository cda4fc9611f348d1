"""Hand-written cases for the rules, with small inputs built here."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import rows
from marquee.functions.chunking import split_text
from marquee.functions.embed import hash_embed
from marquee.operators import catalog as cat
from marquee.operators import conversations as conv
from marquee.operators import index as idx
from marquee.operators import intent, search

QUESTIONS = [
    ("Recommend some good sci-fi movies", True, False, "Good sci-fi movies with high ratings", 12),
    ("Tell me about Inception", False, True, "inception", 5),
    ("What movies are similar to The Matrix?", True, False, "What movies are similar to The Matrix?", 12),
    ("Suggest horror or comedy", True, False, "Good comedy, horror movies with high ratings", 12),
    ("Tell me about Schindler's List", True, True, "Tell me about Schindler's List", 5),
    ("info on Scary Movie 2?", False, True, "scary 2", 5),
    ("Who directed Heat?", False, False, "Who directed Heat?", 12),
    ("Any realistic western?", True, False, "Any realistic western?", 12),
]


def test_intent_title_and_search_text(spark):
    df = spark.createDataFrame([(1, i, q) for i, (q, *_) in enumerate(QUESTIONS)], "conv_id long, turn int, question string")
    got = {r["turn"]: r for r in intent.understand(df).collect()}
    for i, (q, is_rec, is_spec, search_text, k) in enumerate(QUESTIONS):
        r = got[i]
        assert (r["is_rec"], r["is_specific"], r["search_text"], r["k"]) == (is_rec, is_spec, search_text, k), q


def test_title_deletion_is_global_and_trims_unicode_space(spark):
    df = spark.createDataFrame([(1, 1, "tell me about space movies"), (1, 2, "about Up　film. "),
                                (1, 3, "tell me something")], "conv_id long, turn int, question string")
    got = {r["turn"]: r["title"] for r in intent.extract_title(df).collect()}
    assert got == {1: "spaces", 2: "up", 3: None}


def test_pivot_keeps_first_seen_order_per_role(spark):
    p = spark.createDataFrame([("t1", 1, "n2", "actor"), ("t1", 2, "n1", "actor"), ("t1", 3, "n2", "actor"),
                               ("t1", 4, "n5", "director"), ("t1", 5, "n9", "self"), ("t2", 1, "\\N", "writer"),
                               ("t2", 2, "n7", "Actor")],
                              "tconst string, ordering int, nconst string, category string")
    got = {r["tconst"]: r.asDict() for r in cat.pivot_roles(p).collect()}
    assert got["t1"]["actor"] == "n2,n1" and got["t1"]["director"] == "n5" and got["t1"]["writer"] is None
    # A writer credit without a person id still makes a row; 'Actor' is not a catalog role.
    assert all(got["t2"][r] is None for r in cat.ROLES)


def test_resolve_keeps_unknown_ids_and_order(spark):
    wide = spark.createDataFrame([("t1", "n1, n9", None, "n9", None, None)],
                                 "tconst string, actor string, actress string, director string, producer string, writer string")
    names = spark.createDataFrame([("n1", "Ann", 1), ("n1", "Ann Lee, Jr.", 5)], "nconst string, primaryName string, line_no long")
    r = cat.resolve_id_lists(wide, cat.dedupe_lookup(names)).collect()[0]
    assert r["actor"] == ["Ann Lee, Jr.", "n9"] and r["actress"] is None and r["director"] == ["n9"]


def test_resolve_salts_hot_persons_exactly(spark):
    n = 400
    wide = spark.createDataFrame([(f"t{i}", "hot,n%d" % i, None, None, None, None) for i in range(n)],
                                 "tconst string, actor string, actress string, director string, producer string, writer string")
    names = spark.createDataFrame([("hot", "Popular", 1)] + [(f"n{i}", f"P{i}", 2) for i in range(n)],
                                  "nconst string, primaryName string, line_no long")
    out = cat.resolve_id_lists(wide, cat.dedupe_lookup(names), min_hot_rows=10, rows_per_bucket=50)
    got = {r["tconst"]: r["actor"] for r in out.collect()}
    assert len(got) == n and all(got[f"t{i}"] == ["Popular", f"P{i}"] for i in range(n))


def test_typed_metadata_defaults_and_rejects(spark):
    df = spark.createDataFrame([
        ("t1", "2019.0", None, "90", "1204", None, "x,y"),
        ("t2", None, None, None, None, 7.5, None),
        ("t3", "2001", None, "90m", "3", None, None),
        ("t4", "2001", None, "5", "1,204", None, None)],
        "tconst string, startYear string, endYear string, runtimeMinutes string, numVotes string, averageRating double, genres string")
    for c in ("primaryTitle", "originalTitle", "description") + cat.ROLES:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("isAdult", F.lit(None).cast("boolean"))
    typed, rejects = idx.typed_metadata_with_rejects(df)
    got = {r["tconst"]: r for r in typed.collect()}
    assert set(got) == {"t1", "t2"}
    assert got["t1"]["startYear"] == 2019 and got["t1"]["endYear"] == 0 and got["t1"]["genres"] == ["x", "y"]
    assert got["t2"]["averageRating"] == 7.5 and got["t2"]["actor"] == ["Unknown"] and got["t2"]["isAdult"] is False
    assert got["t2"]["description"] == "No description available."
    assert rows(rejects) == [("t3", "runtimeMinutes"), ("t4", "numVotes")]


def test_coerce_parses_flags_and_numbers(spark):
    df = spark.createDataFrame([("a", "0", " 2015", "\\N"), ("b", "1", "abc", "2019.0"), ("c", "\\N", "90d", "nan")],
                               "tconst string, isAdult string, startYear string, endYear string")
    df = df.withColumn("runtimeMinutes", F.when(F.col("tconst") == "c", F.lit("\\N")).otherwise(F.lit("90m")))
    got = rows(cat.coerce_types(df), "tconst", "isAdult", "startYear", "endYear", "runtimeMinutes")
    assert got == [("a", False, 2015.0, None, "90m"), ("b", True, None, 2019.0, "90m"), ("c", None, None, None, "\\N")]


def _brute_vector(text, dim=384):
    v = np.zeros(dim, dtype=np.float32)
    for tok in re.findall(r"[^\W_]+", text.lower()):
        # Letters and decimal digits only; Python's \w also admits other digit kinds.
        tok = "".join(ch for ch in tok if ch.isalpha() or ch.isdecimal())
        if tok:
            v[int(hashlib.md5(tok.encode()).hexdigest()[:16], 16) % dim] += 1
    return v


def test_hash_embedding_matches_direct_computation(spark):
    texts = ["Hello hello World", "Ünïcode ÉCOLE 42 x_y", "", "   ", "tab\tsep　ideo", "emoji 😀 ok"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [np.array(r[0]) for r in df.select(hash_embed("t")).collect()]
    for t, v in zip(texts, got):
        assert np.array_equal(v, _brute_vector(t)), t


def test_cosine_topk_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8)).astype(np.float32)
    items = [(f"i{j:02d}", base[j].tolist()) for j in range(40)] + [("i99", base[5].tolist())]
    queries = [(1, t, rng.normal(size=8).astype(np.float32).tolist(), 5 if t % 2 else 12) for t in range(30)]
    queries.append((1, 99, [0.0] * 8, 12))
    idf = spark.createDataFrame(items, "id string, embedding array<float>")
    qdf = spark.createDataFrame(queries, "conv_id long, turn int, qvec array<float>, k int")
    got = search.cosine_topk(qdf, idf, ["conv_id", "turn"], k="k", query_block=7, item_block=9)
    got = sorted((r["turn"], r["rank"], r["id"]) for r in got.collect())
    want = []
    ids = [i for i, _ in items]
    mat = np.array([v for _, v in items], dtype=np.float64)
    for _, t, q, k in queries:
        q = np.array(q, dtype=np.float64)
        if not q.any():
            continue
        s = mat @ q / (np.linalg.norm(mat, axis=1) * np.linalg.norm(q))
        order = sorted(range(len(ids)), key=lambda j: (-s[j], ids[j]))[:k]
        want += [(t, r + 1, ids[j]) for r, j in enumerate(order)]
    assert got == sorted(want)


@pytest.mark.parametrize("method", ["quantized", "ivf"])
def test_approximate_search_recall(spark, method):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 16))
    items = [(f"i{j:03d}", (centers[j % 12] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist()) for j in range(300)]
    queries = [(1, t, (centers[t % 12] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist()) for t in range(60)]
    idf = spark.createDataFrame(items, "id string, embedding array<float>")
    qdf = spark.createDataFrame(queries, "conv_id long, turn int, qvec array<float>")
    exact = search.cosine_topk(qdf, idf, ["conv_id", "turn"], k=12)
    approx = search.approx_cosine_topk(qdf, idf, ["conv_id", "turn"], k=12, method=method)
    e = {}
    for r in exact.collect():
        e.setdefault(r["turn"], set()).add(r["id"])
    a = {}
    for r in approx.collect():
        a.setdefault(r["turn"], []).append(r["id"])
    assert all(len(v) == len(set(v)) for v in a.values())
    recall = np.mean([len(e[t] & set(a.get(t, []))) / len(e[t]) for t in e])
    assert recall >= 0.9


def test_carry_last_title_example(spark):
    qs = ["tell me about Up please", "tell me about Heat please", "tell me about Jaws", "yes"]
    df = spark.createDataFrame([(1, i + 1, q) for i, q in enumerate(qs)], "conv_id long, turn int, question string")
    df = intent.detect_followup(intent.understand(df)).withColumn("candidate", F.col("is_specific") & (F.col("title") != ""))
    got = [r["remembered"] for r in conv.carry_last_title(df).orderBy("turn").collect()]
    assert got == [None, "up please", "up please", "jaws"]


def test_suppress_repeats_example(spark):
    replies = ["a", "b", "c", "a", "d", "a"]
    df = spark.createDataFrame([(7, 2 * i + 2, r) for i, r in enumerate(replies)], "conv_id long, turn int, content string")
    got = [r["suppressed"] for r in conv.suppress_repeats(df).orderBy("turn").collect()]
    assert got == [False, False, False, True, False, False]


def _events(spark, rows_):
    return spark.createDataFrame(rows_, "event_id long, owner string, conv_id long, action string, name string")


def test_unique_names_take_smallest_free_suffix(spark):
    ev = _events(spark, [(1, "u", 1, "add", "x"), (2, "u", 2, "add", "x_1"), (3, "u", 3, "add", "x"),
                         (4, "u", 4, "add", ""), (5, "u", 5, "add", None), (6, "v", 6, "add", "x")])
    got = {r["event_id"]: r["name"] for r in conv.unique_session_names(ev).collect()}
    assert got == {1: "x", 2: "x_1", 3: "x_2", 4: "New Chat", 5: "New Chat_1", 6: "x"}


def test_session_replay_renames_deletes_and_positions(spark):
    ev = _events(spark, [(1, "u", 1, "add", "a"), (2, "u", 2, "add", "b"), (3, "u", 2, "rename", "a"),
                         (4, "u", 2, "rename", "c"), (5, "u", 1, "delete", None), (6, "u", 3, "add", "c"),
                         (7, "u", 9, "rename", "z"), (8, "w", 4, "add", "k"), (9, "w", 4, "delete", None)])
    got = rows(conv.manage_sessions(ev), "owner", "position", "conv_id", "name")
    assert got == [("u", 1, 2, "c"), ("u", 2, 3, "c_1"), ("w", 1, None, "New Chat")]


def _greedy(sizes, max_records, max_bytes):
    out, batch, count, total = [], 0, 0, 0
    for s in sizes:
        if count and (count >= max_records or total + s > max_bytes):
            batch, count, total = batch + 1, 0, 0
        out.append(batch)
        count, total = count + 1, total + s
    return out


def test_chunks_stay_within_limits_and_cover_text():
    words = ["w%03d" % i for i in range(400)] + ["x" * 1200] + ["tail"]
    text = " ".join(words)
    chunks = split_text(text, 500, 100)
    assert all(len(c) <= 500 for c in chunks)
    assert chunks[0].startswith("w000")
    joined = " ".join(chunks)
    assert all(w in joined for w in words[:400])
    assert split_text("", 500, 100) == []


def test_search_copies_titles_once_a_core_and_not_for_each_small_block(spark):
    cores = spark.sparkContext.defaultParallelism
    for questions, titles, expected in ((100_000, 50_000, (cores, 1)), (500, 50_000, (1, 1)), (1_400_000, 300_000, (11, 3))):
        assert search.block_counts(spark.range(questions), spark.range(titles), 131_072, 131_072) == expected


def test_search_copies_questions_too_where_titles_are_as_many(spark):
    questions, titles = 80_000, 70_000
    nqb, nib = search.block_counts(spark.range(questions), spark.range(titles), 262_144, 131_072)
    assert nqb * nib == spark.sparkContext.defaultParallelism
    assert nqb * titles + nib * questions < spark.sparkContext.defaultParallelism * titles + questions


def test_best_titles_of_a_long_stream_with_rising_scores(spark):
    # Every batch of titles is better than all before it, and each score occurs twice.
    titles = spark.range(9000).select(F.format_string("t%05d", "id").alias("id"),
                                      F.array(F.lit(1.0), F.floor(F.col("id") / 2) / 100.0).cast("array<float>").alias("embedding"))
    asked = spark.createDataFrame([(1, [0.0, 1.0])], "q int, qvec array<float>")
    found = search.cosine_topk(asked, titles, ["q"], 4).orderBy("rank").collect()
    assert [r["id"] for r in found] == ["t08998", "t08999", "t08996", "t08997"]
