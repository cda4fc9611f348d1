"""Reruns, appends and streams: repeating work adds nothing; a restart changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows
from marquee.operators import conversations as conv
from marquee.operators import index as idx
from marquee.plans import chat_jobs
from marquee.plans.common import current_index, described_catalog
from marquee.sources.tables import load
from marquee.streaming import backfill_stream
from marquee.streaming.backfill_stream import stream_backfill_descriptions
from marquee.streaming.memory_stream import stream_conversation_memory
from marquee.operators.enrich import backfill_descriptions


def test_title_landed_twice_is_indexed_once(spark, sf_small):
    catalog = described_catalog(spark, sf_small).limit(20)
    twice = catalog.unionByName(catalog)
    none = current_index(spark, sf_small).limit(0)
    once = idx.new_index_rows(idx.typed_metadata(catalog), catalog, none)
    assert rows(idx.new_index_rows(idx.typed_metadata(twice), twice, none), "id") == rows(once, "id")


def test_upsert_merge_is_idempotent(spark, sf_small):
    log = load(spark, sf_small, "title_vectors")
    once = idx.upsert_vectors(log)
    twice = idx.upsert_vectors(once.unionByName(log.select(*once.columns)))
    assert rows(once, "id", "indexed_at") == rows(twice, "id", "indexed_at")


def test_backfill_rerun_changes_nothing(spark, sf_small):
    from marquee.plans.common import wide_catalog
    responses = load(spark, sf_small, "overview_responses")
    once = backfill_descriptions(wide_catalog(spark, sf_small), responses)
    again = backfill_descriptions(once, responses)
    assert rows(once, "tconst", "description") == rows(again, "tconst", "description")


def test_append_twice_changes_nothing(spark, sf_small):
    msgs = load(spark, sf_small, "chat_messages")
    early = msgs.where(F.col("turn") <= 2)
    once = conv.append_turns(early, msgs)
    twice = conv.append_turns(once, msgs)
    assert rows(once) == rows(twice) == rows(conv.distinct_messages(msgs))


def test_backfill_stream_parses_one_file_in_several_tasks(spark, tmp_path, monkeypatch):
    """Responses made up for the test; the number of the task that parses a response stands in for its overview."""
    parse = backfill_stream.parse_overview_json
    monkeypatch.setattr(backfill_stream, "parse_overview_json",
                        lambda df: parse(df).withColumn("overview", F.spark_partition_id().cast("string")))
    ids = spark.range(40).select(F.format_string("t%d", "id").alias("tconst"))
    responses = ids.selectExpr("tconst", "200 as status", "'{}' as body", "timestamp'2026-01-01' as fetched_at")
    responses.coalesce(1).write.parquet(str(tmp_path / "responses"))
    out = stream_backfill_descriptions(spark, ids, str(tmp_path / "responses"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert out.select("description").distinct().count() > 1


def test_backfill_stream_survives_restart(spark, sf_small, tmp_path):
    from marquee.plans.common import wide_catalog
    responses = load(spark, sf_small, "overview_responses")
    src = str(tmp_path / "responses")
    ck = str(tmp_path / "ck")
    data = responses.collect()
    half = len(data) // 2
    spark.createDataFrame(data[:half], responses.schema).coalesce(1).write.parquet(src)
    catalog = wide_catalog(spark, sf_small)
    stream_backfill_descriptions(spark, catalog, src, str(tmp_path / "out"), ck)
    spark.createDataFrame(data[half:], responses.schema).coalesce(1).write.mode("append").parquet(src)
    out = stream_backfill_descriptions(spark, catalog, src, str(tmp_path / "out"), ck)
    want = backfill_descriptions(catalog, responses)
    assert rows(out, "tconst", "description") == rows(want, "tconst", "description")


def test_memory_stream_equals_batch_across_restart(spark, sf_small, tmp_path):
    msgs = load(spark, sf_small, "chat_messages")
    data = msgs.collect()
    src = str(tmp_path / "messages")
    cut = len(data) // 3
    spark.createDataFrame(data[:cut], msgs.schema).coalesce(1).write.parquet(src)
    index = chat_jobs.try_index(spark, sf_small)
    out_dir = str(tmp_path / "mem")
    ck = str(tmp_path / "ck")
    stream_conversation_memory(spark, src, index, out_dir, ck, input_complete=False)
    rest = data[cut:]
    step = -(-len(rest) // 2)
    for i in range(0, len(rest), step):
        spark.createDataFrame(rest[i:i + step], msgs.schema).coalesce(1).write.mode("append").parquet(src)
    got = stream_conversation_memory(spark, src, index, out_dir, ck, input_complete=False)
    want = chat_jobs.conversation_memory(spark, sf_small)
    assert rows(got) == rows(want)
    assert os.path.isdir(out_dir)


def test_memory_stream_needs_to_know_whether_input_is_complete(spark, tmp_path):
    with pytest.raises(TypeError, match="input_complete"):
        stream_conversation_memory(spark, str(tmp_path), None, str(tmp_path / "mem"), str(tmp_path / "ck"))


def test_memory_stream_finishes_rows_behind_a_missing_turn(spark, sf_small, tmp_path):
    msgs = load(spark, sf_small, "chat_messages")
    first_conv = msgs.agg(F.min("conv_id")).first()[0]
    # Made-up gap for the test: turn 2 of one conversation never arrives.
    gapped = msgs.where(~((F.col("conv_id") == first_conv) & (F.col("turn") == 2)))
    src = str(tmp_path / "messages")
    gapped.coalesce(1).write.parquet(src)
    index = chat_jobs.try_index(spark, sf_small)
    got = stream_conversation_memory(spark, src, index, str(tmp_path / "mem"), str(tmp_path / "ck"),
                                     input_complete=True)
    q = chat_jobs.with_candidates(chat_jobs.retrieval(
        chat_jobs.intent.detect_followup(chat_jobs.ans.guard_length(chat_jobs.intent.understand(
            gapped.where((F.col("role") == "user") & F.col("content").isNotNull())
            .dropDuplicates(["conv_id", "turn"]).select("conv_id", "turn", F.col("content").alias("question"))))),
        index)[0])
    want = conv.conversation_memory(chat_jobs.memory_rows(gapped, q))
    assert rows(got) == rows(want)


def test_memory_stream_visits_conversations_once_for_all_waiting_inputs(spark, tmp_path):
    # Made-up messages for the test, in three files.
    src, out_dir = str(tmp_path / "messages"), str(tmp_path / "mem")
    for turn in (1, 2, 3):
        rows_of_turn = [(conv_id, turn, "user", "Tell me about Solaris") for conv_id in range(5)]
        spark.createDataFrame(rows_of_turn, "conv_id bigint, turn int, role string, content string") \
            .coalesce(1).write.mode("append").parquet(src)
    got = stream_conversation_memory(spark, src, None, out_dir, str(tmp_path / "ck"), input_complete=False)
    assert got.count() == 15
    assert len([d for d in os.listdir(os.path.join(out_dir, "memory")) if d.startswith("epoch=")]) == 1
