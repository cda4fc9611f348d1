"""Per-conversation memory over the chat log read as a stream.

Two chained streams, both checkpointed:

1. Messages -> memory inputs.  Each micro-batch runs the batch retrieval plan
   for its questions (whether a question could set the memory depends on
   whether the search found anything) and writes one row per message to its
   epoch folder.
2. Memory inputs -> memory, with ``applyInPandasWithState`` keyed by
   conversation.  The state is the fold state (memory flag, remembered title,
   last three accepted replies), the next turn to process and a buffer of
   rows that arrived ahead of a missing earlier turn.  Rows are processed in
   turn order, never arrival order; a resend of a processed or buffered turn
   is ignored.  No timeout is used: a processing-time timeout keeps an
   available-now query running no-data batches forever, and a conversation's
   state may only be dropped once all its rows were seen.  When the caller
   declares the input complete, rows still waiting for a turn that never
   came are finished by a batch fold over their conversations.
"""

from __future__ import annotations

import json
import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from marquee.operators import answer as ans
from marquee.operators import conversations as conv
from marquee.operators import intent
from marquee.sources.tables import persist_and_reload
from marquee.streaming.epochs import parquet_stream, read_epochs, run_available, write_epoch

INPUTS = ("conv_id bigint, turn int, role string, content string, candidate boolean, followup boolean, "
          "title string, is_rec boolean, is_specific boolean")
STATE = "next_turn int, is_set boolean, title string, replies array<string>, pending string"
_ROW_KEYS = ("conv_id", "turn", "role", "content", "candidate", "followup", "title", "is_rec", "is_specific")


def _clean(v):
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _memory_fn():
    def fn(key, pdfs, state):
        if state.exists:
            nxt, is_set, title, replies, pending = state.get
            replies = tuple(replies or ())
            pending = {int(k): v for k, v in json.loads(pending).items()}
        else:
            nxt, is_set, title, replies, pending = 1, False, None, (), {}
        for pdf in pdfs:
            for row in pdf.to_dict("records"):
                t = int(row["turn"])
                if t >= nxt and t not in pending:
                    pending[t] = {k: _clean(row[k]) for k in _ROW_KEYS}
        out = []
        fold = (is_set, title, replies)
        while nxt in pending:
            t = nxt
            row = pending.pop(t)
            if row["content"] is not None:
                fold, emitted = conv.memory_step(fold, row)
                out.extend(emitted)
            nxt = t + 1
        state.update((nxt, fold[0], fold[1], list(fold[2]), json.dumps({str(k): v for k, v in pending.items()})))
        cols = [c.split()[0] for c in conv.MEMORY_SCHEMA.split(", ")]
        yield pd.DataFrame(out, columns=cols)
    return fn


def stream_conversation_memory(spark: SparkSession, messages_dir: str, index: DataFrame | None,
                               out_dir: str, checkpoint: str, files_per_trigger: int = 1, *,
                               input_complete: bool) -> DataFrame:
    """Run both streams over everything available; return the memory rows.

    ``input_complete`` declares that no further messages will arrive: rows
    still waiting for a missing earlier turn are then finished by a batch
    fold over their conversations, in turn order.  Without it, those rows are
    not returned yet but wait in the checkpoint for a later call, so the caller
    has to choose.
    """
    from marquee.plans import chat_jobs

    schema = spark.read.parquet(messages_dir).schema
    inputs_root = os.path.join(out_dir, "inputs")
    if index is not None:
        # The index is a static input of every micro-batch: written once.
        index = persist_and_reload(index, os.path.join(out_dir, f"index-{uuid.uuid4().hex[:12]}"))

    def inputs(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("conv_id", "turn", "role", "content").dropDuplicates(["conv_id", "turn"])
        q = rows.where((F.col("role") == "user") & F.col("content").isNotNull()) \
            .select("conv_id", "turn", F.col("content").alias("question"))
        q = intent.detect_followup(ans.guard_length(intent.understand(q)))
        found, _ = chat_jobs.retrieval(q, index)
        marked = chat_jobs.with_candidates(found).select(
            "conv_id", "turn", "candidate", "followup", "title", "is_rec", "is_specific")
        write_epoch(rows.join(marked, ["conv_id", "turn"], "left"), inputs_root, epoch_id)

    run_available(parquet_stream(spark, messages_dir, schema, files_per_trigger)
                  .writeStream.foreachBatch(inputs)
                  .option("checkpointLocation", os.path.join(checkpoint, "inputs")))

    memory_root = os.path.join(out_dir, "memory")
    # All waiting inputs at once: every epoch has files of its own tasks, and each
    # of them holds rows of nearly all conversations, whose states would be read again.
    src = spark.readStream.schema(INPUTS + ", epoch bigint").parquet(inputs_root).drop("epoch")
    mem = src.groupBy("conv_id").applyInPandasWithState(
        _memory_fn(), conv.MEMORY_SCHEMA, STATE, "append", GroupStateTimeout.NoTimeout)
    run_available(mem.writeStream.outputMode("append")
                  .foreachBatch(lambda df, epoch: write_epoch(df, memory_root, epoch))
                  .option("checkpointLocation", os.path.join(checkpoint, "memory")))
    memory = read_epochs(spark, memory_root, conv.MEMORY_SCHEMA)
    if not input_complete:
        return memory
    inputs_all = read_epochs(spark, inputs_root, INPUTS).dropDuplicates(["conv_id", "turn"]) \
        .where(F.col("content").isNotNull())
    stuck = inputs_all.join(memory.select("conv_id", "turn"), ["conv_id", "turn"], "left_anti")
    stuck_convs = stuck.select("conv_id").distinct()
    redone = conv.conversation_memory(inputs_all.join(stuck_convs, "conv_id", "left_semi"))
    finished = redone.join(stuck.select("conv_id", "turn"), ["conv_id", "turn"], "left_semi")
    return memory.unionByName(finished)
