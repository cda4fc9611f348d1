"""Hourly service report while chat messages arrive in any order.

The stream emits two kinds of facts, each exactly once: a question when its
first copy arrives, and an exchange when both the question and its reply are
there.  Each micro-batch sums its facts by the hour of the question and writes
these few rows to its own epoch folder, which a replay replaces.  The report
adds them up, so a late message corrects an hour that was already reported.

No message is ever too late, hence there is no watermark: the state keeps the
key and time of every message, never its text, and lies on the executors' disks
if the session uses the RocksDB state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.answer import guard_blocklist, guard_length
from marquee.streaming.epochs import parquet_stream, read_epochs, run_available, write_epoch

KEYS = ["conv_id", "turn"]
COUNTS = ["questions", "too_long", "blocked", "replies", "waited"]
CHANGES = "hour timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)


def service_facts(messages: DataFrame) -> DataFrame:
    """One row per question and one per answered question, each with what it adds to the counts of its hour."""
    texts = messages.where("content is not null")
    asked = texts.where("role = 'user'")
    guarded = guard_blocklist(guard_length(asked, "content"), "content")
    questions = guarded.select(*KEYS, "sent_at", F.lit(1).alias("questions"), F.col("too_long").cast("int").alias("too_long"),
                               F.expr("int(blocked and not too_long)").alias("blocked"), F.lit(0).alias("replies"),
                               F.lit(0).cast("bigint").alias("waited")).dropDuplicates(KEYS)
    replies = texts.where("role = 'bot'").select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("sent_at").alias("replied_at"))
    waited = F.unix_micros("replied_at") - F.unix_micros("sent_at")
    exchanges = asked.select(*KEYS, "sent_at").join(replies, KEYS).select(
        *KEYS, "sent_at", F.lit(0).alias("questions"), F.lit(0).alias("too_long"), F.lit(0).alias("blocked"),
        F.lit(1).alias("replies"), waited.alias("waited")).dropDuplicates(KEYS)
    return questions.unionByName(exchanges)


def hourly_changes(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.date_trunc("hour", "sent_at").alias("hour")).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


def service_report(changes: DataFrame) -> DataFrame:
    """The report that all changes written so far add up to, one row per hour with a question."""
    total = changes.groupBy("hour").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return total.select("hour", "questions", "too_long", "blocked", (F.col("questions") - F.col("replies")).alias("unanswered"),
                        F.expr("if(replies > 0, waited / 1e6D / replies, null)").alias("mean_wait"))


def stream_service_report(spark: SparkSession, messages_dir: str, out_dir: str, checkpoint: str,
                          files_per_trigger: int = 1) -> DataFrame:
    """Read every available message file and return the hourly report over all messages so far.

    ``hour`` is the start of the hour in the session's time zone.  Rows without
    text count neither as questions nor as replies, and repeated rows count once.
    """
    changes = os.path.join(out_dir, "changes")
    messages = parquet_stream(spark, messages_dir, spark.read.parquet(messages_dir).schema, files_per_trigger)
    run_available(service_facts(messages).writeStream
                  .foreachBatch(lambda facts, epoch: write_epoch(hourly_changes(facts), changes, epoch))
                  .option("checkpointLocation", checkpoint))
    return service_report(read_epochs(spark, changes, CHANGES))
