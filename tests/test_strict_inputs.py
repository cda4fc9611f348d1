"""Inputs that must not be lost, changed or accepted silently."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from marquee.functions.json_bodies import parsed_body
from marquee.operators import index, search
from marquee.operators.folds import sorted_fold
from marquee.plans.chat_jobs import try_index


def test_more_than_twelve_hits_over_several_tiles(spark):
    vectors = spark.range(100).select(F.col("id").cast("string"), F.array(F.cos("id"), F.sin("id")).cast("array<float>").alias("embedding"))
    asked = vectors.limit(1).select(F.lit(1).alias("q"), F.col("embedding").alias("qvec"), F.lit(30).alias("k"))
    for k, n in ((20, 20), ("k", 30)):
        found = search.cosine_topk(asked, vectors, ["q"], k, item_block=16).collect()
        assert sorted(r["rank"] for r in found) == list(range(1, n + 1))


@pytest.mark.parametrize("body, good", [('{"a":1}', True), ('{"a":1} <html>', False), ('{"a":1},2', False),
                                        ('{"a":1}] [2', False), ("", False), (None, False), ("{", False)])
def test_only_one_whole_json_value(spark, body, good):
    row = spark.createDataFrame([(body,)], "body string").select(parsed_body("body").isNotNull()).first()
    assert row[0] is good


def test_vector_with_a_null_component(spark):
    rows = spark.createDataFrame([([1.0, None],), ([1.0, 2.0],)], "embedding array<float>")
    assert [r[0] for r in rows.select(index.vector_reject_reason(dim=2)).collect()] == ["non-finite", None]


def test_large_ids_next_to_null(spark):
    big = 1_800_000_000_000_000_001
    rows = spark.createDataFrame([(1, 1), (1, 2)], "key int, at int")
    out = sorted_fold(rows, ["key"], ["at"], lambda: None, lambda state, row: (state, [{"id": big if row["at"] == 1 else None}]),
                      "id long")
    assert {r.id for r in out.collect()} == {big, None}


def test_damaged_index_is_reported_and_other_errors_are_not_hidden(spark, tmp_path):
    vectors = spark.range(20).select(F.col("id").cast("string"), F.array_repeat(F.lit(1.0).cast("float"), 384).alias("embedding"),
                                     F.current_timestamp().alias("indexed_at"))
    vectors.repartition(2).write.parquet(f"{tmp_path}/title_vectors.parquet")
    assert try_index(spark, str(tmp_path)).count() == 20
    part = sorted(glob.glob(f"{tmp_path}/title_vectors.parquet/part-*"))[1]
    with open(part, "wb") as file:
        file.write(b"PAR1 cut off for the test")
    for name in glob.glob(f"{tmp_path}/title_vectors.parquet/.part-*.crc"):
        os.rename(name, name + ".old")
    assert try_index(spark, str(tmp_path)) is None
    assert try_index(spark, f"{tmp_path}/missing") is None
