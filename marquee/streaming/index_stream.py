"""Incremental indexing as a file stream of landed catalog files.

Each micro-batch types its catalog rows (rejects are quarantined), skips ids
already in the base index or written by an earlier epoch, embeds only the new
titles and writes them to its own epoch folder.  A restart resumes from the
checkpoint: replayed epochs replace their own output, so no id is written or
embedded twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.embed import Encoder
from marquee.operators import index as idx
from marquee.sources.tables import persist_and_reload
from marquee.streaming.epochs import epoch_finished, parquet_stream, read_epochs, run_available, write_epoch

NEW_ROWS = "id string, text string, embedding array<float>"
REJECTS = "tconst string, column string"


def stream_incremental_index(spark: SparkSession, catalog_dir: str, index: DataFrame, out_dir: str,
                             checkpoint: str, encoder: Encoder | None = None,
                             files_per_trigger: int = 1) -> dict:
    """Index every available catalog file; return the new rows and the new snapshot."""
    schema = spark.read.parquet(catalog_dir).schema
    # The base index is read by every micro-batch: written once.
    index = persist_and_reload(index, os.path.join(out_dir, f"base-{uuid.uuid4().hex[:12]}"))
    base_ids = index.select("id")
    new_root = os.path.join(out_dir, "new")
    rejects_root = os.path.join(out_dir, "rejects")

    def process(batch: DataFrame, epoch_id: int) -> None:
        if epoch_finished(spark, new_root, epoch_id):
            return
        typed, rejects = idx.typed_metadata_with_rejects(batch)
        write_epoch(rejects, rejects_root, epoch_id)
        earlier = read_epochs(spark, new_root, NEW_ROWS, before=epoch_id).select("id")
        known = base_ids.unionByName(earlier)
        write_epoch(idx.new_index_rows(typed, batch, known, encoder), new_root, epoch_id)

    run_available(parquet_stream(spark, catalog_dir, schema, files_per_trigger)
                  .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    new_rows = read_epochs(spark, new_root, NEW_ROWS)
    additions = new_rows.select("id", "embedding", F.current_timestamp().alias("indexed_at"))
    snapshot = persist_and_reload(idx.merge_snapshot(index.select("id", "embedding", "indexed_at"), additions),
                                  os.path.join(out_dir, f"snapshot-{uuid.uuid4().hex[:12]}"))
    return {"new_rows": new_rows, "snapshot": snapshot}
