"""Description backfill while lookup responses stream in.

A streaming aggregation keeps, per title, the earliest-fetched non-empty
overview seen so far (state survives restarts in the checkpoint).  Each
micro-batch writes the titles whose best overview changed to its epoch
folder; the final catalog takes, per title, the earliest over all epochs, so
a late-arriving earlier response still wins, and descriptions the catalog
already had never change.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.enrich import parse_overview_json, with_description
from marquee.sources.tables import persist_and_reload
from marquee.streaming.epochs import parquet_stream, read_epochs, run_available, write_epoch

BEST = "tconst string, fetched_at timestamp, overview string"


def stream_backfill_descriptions(spark: SparkSession, catalog: DataFrame, responses_dir: str,
                                 out_dir: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    schema = spark.read.parquet(responses_dir).schema
    # A file may be a single task to read, and parsing takes far longer than reading.
    arrived = parquet_stream(spark, responses_dir, schema, files_per_trigger).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    parsed = parse_overview_json(arrived)
    # Empty overviews are left out here, since a filter would parse the responses before they are dealt out.
    best = (parsed.groupBy("tconst").agg(F.min(F.when(F.col("overview") != "", F.struct("fetched_at", "overview"))).alias("b"))
            .where("b is not null").select("tconst", "b.fetched_at", "b.overview"))
    best_root = os.path.join(out_dir, "best")
    run_available(best.writeStream.outputMode("update")
                  .foreachBatch(lambda df, epoch: write_epoch(df, best_root, epoch))
                  .option("checkpointLocation", checkpoint))
    found = (read_epochs(spark, best_root, BEST).groupBy("tconst")
             .agg(F.min(F.struct("fetched_at", "overview")).alias("b"))
             .select("tconst", F.col("b.overview").alias("_fetched")))
    filled = (with_description(catalog).join(found, "tconst", "left")
              .withColumn("description", F.coalesce("description", "_fetched")).drop("_fetched"))
    return persist_and_reload(filled, os.path.join(out_dir, f"catalog-{uuid.uuid4().hex[:12]}"))
