"""Session and transcript jobs over the chat log and the session change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import conversations as conv
from marquee.plans.common import materialize
from marquee.sources.tables import load


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every message to an (initially empty) stored history, write it, and
    return each conversation's ordered transcript."""
    msgs = load(spark, data_dir, "chat_messages")
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, content string")
    history = materialize(conv.append_turns(empty, msgs), "chat_history")
    return conv.transcripts(history)


def manage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session table and the history without deleted sessions; return sessions."""
    events = load(spark, data_dir, "session_events")
    sessions = materialize(conv.manage_sessions(events), "sessions")
    materialize(conv.delete_sessions(load(spark, data_dir, "chat_messages"), events), "history_live")
    return sessions


def unique_session_names(spark, data_dir):
    """The unique name each session add receives within its owner."""
    return conv.unique_session_names(load(spark, data_dir, "session_events"))


def rename_sessions(spark, data_dir):
    """Every added session's final name and position after renames."""
    return conv.rename_sessions(load(spark, data_dir, "session_events"))


def delete_sessions(spark, data_dir):
    """Rewrite sessions and history without deleted sessions; return the kept messages."""
    events = load(spark, data_dir, "session_events")
    materialize(conv.manage_sessions(events), "sessions")
    kept = materialize(conv.delete_sessions(load(spark, data_dir, "chat_messages"), events), "history_live")
    return kept.select("conv_id", "turn", "role")


def list_sessions(spark, data_dir):
    """Each owner's live sessions in creation order, or one 'New Chat'."""
    return conv.list_sessions(conv.manage_sessions(load(spark, data_dir, "session_events")))


def load_transcripts(spark, data_dir):
    """Each live session with its ordered messages."""
    sessions = conv.manage_sessions(load(spark, data_dir, "session_events"))
    return conv.load_transcripts(sessions, load(spark, data_dir, "chat_messages"))
