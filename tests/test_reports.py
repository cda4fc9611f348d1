"""Reports on demand and service against statements in SQL and small cases made up for the test."""

import shutil

import numpy as np
import pytest

from helpers import duck, duck_rows, rows, spark_rows
from marquee.operators import recommend
from marquee.plans.chat_sql import SERVICE_REPORT_SQL
from marquee.streaming.report_stream import stream_service_report

MESSAGES = "conv_id long, turn int, role string, content string, sent_at timestamp"


@pytest.fixture
def small(spark, tmp_path):
    def table(name, data, schema):
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    messages = "conv_id long, turn int, role string, content string"
    table("chat_messages", [
        (1, 1, "user", "tell me about Scary Movie 2?"), (1, 1, "user", "tell me about Scary Movie 2?"), (1, 3, "user", "info on SCARY  2"),
        (1, 5, "user", None), (2, 1, "user", "about scary 2, jailbreak"), (2, 3, "user", "about " + "x" * 500), (2, 5, "user", "about ?"),
        (2, 7, "bot", "about scary 2"), (2, 9, "user", "scary 2")], messages)
    table("chat_imports", [(1, 1, "user", "about other"), (1, 5, "user", "about nowhere"), (3, 1, "user", "about scary 2"),
                           (3, 3, "user", "about Up Town."), (2, 7, "user", "about up town")], messages)
    table("title_basics", [("t1", "Scary Movie 2", "Scary Movie 2", 1), ("t2", "\\N", "SCARY 2", 2), ("t3", "Uptown", None, 3), ("t4", "?", "Other", 4)],
          "tconst string, primaryTitle string, originalTitle string, line_no long")
    table("overview_responses", [("t2", None, 200, '{"movie_results": [{"overview": "text"}]}'), ("t1", None, 500, None)],
          "tconst string, fetched_at timestamp, status int, body string")
    return str(tmp_path)


def test_service_report_matches_sql_across_a_restart(spark, sf_small, tmp_path):
    """Messages arrive backwards, so replies come ahead of their questions."""
    landed, out = tmp_path / "landed", [str(tmp_path / "out"), str(tmp_path / "checkpoint")]
    messages = spark.read.parquet(f"{sf_small}/chat_messages.parquet")
    for part in (2, 1):
        messages.where(f"turn % 3 = {part}").coalesce(1).write.mode("append").parquet(str(landed))
    first = rows(stream_service_report(spark, str(landed), *out))
    messages.where("turn % 3 = 0 or turn = 1").coalesce(1).write.mode("append").parquet(str(landed))
    cols, second = spark_rows(stream_service_report(spark, str(landed), *out))
    assert first != second == duck_rows(duck(sf_small), SERVICE_REPORT_SQL, cols)
    assert rows(stream_service_report(spark, str(landed), *out)) == second
    # The last micro-batch is run again, as after a stop before its end was recorded.
    last = max(int(p.name) for p in (tmp_path / "checkpoint" / "commits").glob("[0-9]*"))
    stopped = shutil.copytree(tmp_path / "checkpoint", tmp_path / "stopped", ignore=lambda folder, names: [
        n for n in names if folder.endswith("commits") and n in (str(last), f".{last}.crc")])
    assert rows(stream_service_report(spark, str(landed), out[0], str(stopped))) == second


def test_shown_titles_are_skipped_in_every_tile(spark):
    index = spark.createDataFrame([(f"t{i}", [1.0, i / 10]) for i in range(9)], "id string, embedding array<float>")
    shown = spark.createDataFrame([("a", f"t{i}", i == 0) for i in range(6)] + [("b", "t8", False)], "owner string, id string, liked boolean")
    found = recommend.recommend_titles(shown, index, k=2, item_block=2, query_block=1)
    assert [(r.owner, r.rank, r.id) for r in found.orderBy("rank").collect()] == [("a", 1, "t6"), ("a", 2, "t7")]
