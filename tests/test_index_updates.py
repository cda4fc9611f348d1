"""An index that follows its catalog, links between catalogs, and citations.  All small rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from helpers import rows
from marquee.operators import citations, linking, vector_table
from marquee.operators.enrich import backfill_descriptions
from marquee.operators.vector_table import VectorTable
from marquee.plans import chat_jobs
from marquee.sources.tables import load


def unused(text):
    """An encoder that must not be called."""
    return F.raise_error(F.concat(F.lit("embedded again: "), text)).cast("array<float>")


def length(text):
    return F.array(F.length(text).cast("float"))


def test_table_follows_what_is_wanted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_table, "MOST_LOADS", 3)
    table = VectorTable(spark, str(tmp_path / "index"), ["id", "part"])
    schema = "id string, part int, text string, year int, genre string"
    first = [("a", 0, "one", 1, "x"), ("a", 1, "two", 1, None), ("b", 0, "three", 2, "x"), ("c", 0, "", 3, None), ("d", 0, None, 3, None)]
    second = [("a", 0, "one", 1, "x"), ("a", 1, "other", 1, None), ("b", 0, "three", None, "x"), ("e", 0, "new", 1, None)]

    def sync(wanted, encoder=length):
        return sorted((r.id, r.part, r.change) for r in table.sync(spark.createDataFrame(wanted, schema), encoder, 1).collect())

    def now():
        return sorted((r.id, r.part, r.text, r.metadata.year, r.embedding) for r in table.current().collect())

    assert table.current() is None
    assert sync(first) == [("a", 0, "added"), ("a", 1, "added"), ("b", 0, "added"), ("c", 0, "added")]
    assert sync(first, unused) == []
    (tmp_path / "index" / "00000009-changes").mkdir()  # a load that failed
    for _ in range(2):
        assert sync(second) == [("a", 1, "text"), ("b", 0, "metadata"), ("c", 0, "removed"), ("e", 0, "added")]
        assert now() == [("a", 0, "one", 1, [3.0]), ("a", 1, "other", 1, [5.0]), ("b", 0, "three", None, [5.0]), ("e", 0, "new", 1, [3.0])]
        assert sync(first) == [("a", 1, "text"), ("b", 0, "metadata"), ("c", 0, "added"), ("e", 0, "removed")]
        assert now() == [("a", 0, "one", 1, [3.0]), ("a", 1, "two", 1, [3.0]), ("b", 0, "three", 2, [5.0]), ("c", 0, "", 3, [0.0])]
    assert any(p.name.endswith("-whole") for p in (tmp_path / "index").iterdir())
    assert sync([]) == [("a", 0, "removed"), ("a", 1, "removed"), ("b", 0, "removed"), ("c", 0, "removed")] and now() == []


def test_only_titles_that_match_nothing_else_are_linked(spark):
    catalog = [("t1", "movie", "Up  Town", "Uptown", 2001.0), ("t2", "movie", "Twin", "Twin", 2002.0), ("t3", "movie", "TWIN", None, 2002.0),
               ("t4", "movie", "One", "Other", 2003.0), ("t5", "movie", None, " ", 2004.0), ("t6", "short", "Short", "Short", 2005.0),
               ("t7", "movie", "No year", "No year", None), ("t8", "movie", "Last", "Letzter", 2006.0)]
    titles = [("s1", "MOVIE", "UP TOWN", 2001.0, "text"), ("s2", "MOVIE", "twin", 2002.0, "text"), ("s3", "MOVIE", "one", 2003.0, "text"),
              ("s4", "MOVIE", "other", 2003.0, "text"), ("s5", "MOVIE", " ", 2004.0, "text"), ("s6", "MOVIE", "Short", 2005.0, "text"),
              ("s7", "MOVIE", "No year", float("nan"), "text"), ("s8", "MOVIE", "letzter", 2006.0, "N/A"), ("s9", "SHOW", "last", 2006.0, "x")]
    merged = linking.merge_catalogs(
        spark.createDataFrame(catalog, "tconst string, titleType string, primaryTitle string, originalTitle string, startYear double"),
        spark.createDataFrame(titles, "id string, type string, title string, release_year double, description string"))
    assert {r.tconst: (r.source_id, r.description) for r in merged.collect() if r.source_id} == {"t1": ("s1", "text"), "t8": ("s8", None)}
    assert merged.count() == len(catalog)


def test_citations_belong_to_the_last_question(spark):
    messages = spark.createDataFrame([
        (1, 1, "bot", "Hello (IMDb: tt1)"), (1, 4, "user", "first"), (1, 6, "user", None), (1, 9, "bot", "(IMDb: tt2), (IMDb: tt3), (IMDb: tt2)"),
        (1, 10, "bot", "(IMDb: tt3) (imdb: tt2) (IMDb:tt2) (IMDb: tt)"), (1, 11, "user", "second (IMDb: tt2)"), (1, 12, "bot", "(IMDb: tt2)")],
        "conv_id long, turn int, role string, content string")
    found = spark.createDataFrame([(1, 4, ["tt2", "tt9"]), (1, 11, ["tt3"])], "conv_id long, turn int, hit_ids array<string>")
    catalog = spark.createDataFrame([("tt1",), ("tt3",), ("tt3",)], "tconst string")
    audited = citations.audit_citations(citations.citations(messages), catalog, found)
    assert sorted(tuple(r)[1:] for r in audited.collect()) == [
        (1, "tt1", True, False), (9, "tt2", False, True), (9, "tt3", True, False), (10, "tt3", True, False), (12, "tt2", False, False)]


def test_every_citation_of_the_chat_log_is_audited(spark, sf_small):
    audited = chat_jobs.audit_citations(spark, sf_small)
    cited = load(spark, sf_small, "chat_messages").where("role = 'bot'").select("conv_id", "turn", F.explode(
        F.regexp_extract_all("content", F.lit(citations.CITATION), 1)).alias("tconst")).distinct()
    assert rows(audited, "conv_id", "turn", "tconst") == rows(cited)


def test_questions_without_a_model_have_a_status_of_their_own(spark, sf_small):
    routed = chat_jobs.route_status_no_model(spark, sf_small)
    assert {r.status for r in routed.collect()} == {"no_model"} and routed.select("reply").distinct().count() == 1
    assert rows(routed, "conv_id", "turn") == rows(chat_jobs.route_status(spark, sf_small), "conv_id", "turn")
