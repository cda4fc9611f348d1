"""Encoder dimension check, generator admission and the unavailable-index path."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.functions.embed import embed
from marquee.plans import chat_jobs
from marquee.sources.tables import load


def test_wrong_dimension_fails(spark):
    df = spark.createDataFrame([("some text",)], "t string")
    def three(c):
        return F.array(F.lit(1.0), F.lit(2.0), F.lit(3.0)).cast("array<float>")

    with pytest.raises(Exception, match="dimension"):
        df.select(embed("t", three, 384)).collect()
    assert len(df.select(embed("t")).first()[0]) == 384


def test_generator_sees_only_admitted_questions(spark, sf_small):
    def generator(pdf: pd.DataFrame) -> pd.Series:
        return pd.Series(["generated"] * len(pdf))

    out = chat_jobs.answer_questions(spark, sf_small, generator=generator)
    rows = out.collect()
    answered = [r for r in rows if r["status"] == "answered"]
    others = [r for r in rows if r["status"] != "answered"]
    assert answered and all(r["answer"] == "generated" for r in answered)
    assert all(r["answer"] != "generated" and r["hit_ids"] == [] for r in others)
    assert len(rows) == len({(r["conv_id"], r["turn"]) for r in rows})


def test_fact_sheet_of_a_keyword_replaces_the_fallback(spark, sf_small):
    # Made-up fact sheet; with one title in the index few questions have hits.
    index = chat_jobs.try_index(spark, sf_small).orderBy("id").limit(1)
    sheets = {"Movie": "A sheet about movies."}
    found = chat_jobs.prompt_table(spark, sf_small, index=index, fact_sheets=sheets).where("prompt is not null").collect()
    with_sheet = [r.prompt.endswith("A sheet about movies.") for r in found]
    assert any(with_sheet) and with_sheet == [r.context is None and "movie" in r.question.lower() for r in found]


def test_unreadable_index_marks_every_question(spark, sf_small, tmp_path):
    folder = str(tmp_path / "no_index")
    load(spark, sf_small, "chat_messages").write.parquet(f"{folder}/chat_messages.parquet")
    out = chat_jobs.retrieve(spark, folder).collect()
    assert out and all(r["index_error"] and r["hit_ids"] == [] and r["n_found"] == 0 for r in out)
    routed = chat_jobs.route_status(spark, folder).collect()
    assert {r["status"] for r in routed} <= {"too_long", "index_error"}


def test_search_works_out_each_question_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def search_text(texts: pd.Series) -> pd.Series:
        worked_out.add(len(texts))
        return texts

    # Made-up questions and vectors for the test.
    asked = spark.createDataFrame([(1, turn, f"film {turn}", 5, False, False) for turn in range(1, 9)],
                                  "conv_id bigint, turn int, text string, k int, is_rec boolean, is_specific boolean")
    index = spark.range(6).select(F.concat(F.lit("tt"), "id").alias("id"), embed(F.lit("film")).alias("embedding"))
    found, _ = chat_jobs.retrieval(asked.withColumn("search_text", search_text("text")), index)
    assert [r["n_found"] for r in found.collect()] == [5] * 8
    assert worked_out.value == 8
