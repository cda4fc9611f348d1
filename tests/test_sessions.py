"""Session names and lists on small invented event logs."""

import time

from marquee.operators import conversations as conv

SCHEMA = "event_id long, owner string, conv_id long, action string, name string"


def _replayed(spark, events, job):
    return [tuple(r) for r in job(spark.createDataFrame(events, SCHEMA)).orderBy("owner", "position").collect()]


def test_released_suffix_is_used_again(spark):
    events = [(1, "ann", 1, "add", "a"), (2, "ann", 2, "add", "a"), (3, "ann", 3, "add", "a"),
              (4, "ann", 4, "add", "a"), (5, "ann", 2, "delete", None), (6, "ann", 5, "add", "a"),
              (7, "ann", 3, "rename", "b"), (8, "ann", 6, "add", "a"), (9, "ann", 7, "add", "a")]
    assert _replayed(spark, events, conv.manage_sessions) == [
        ("ann", 1, 1, "a"), ("ann", 2, 3, "b"), ("ann", 3, 4, "a_3"), ("ann", 4, 5, "a_1"),
        ("ann", 5, 6, "a_2"), ("ann", 6, 7, "a_4")]


def test_renames_ignore_deletes_and_names_in_use(spark):
    events = [(1, "ann", 1, "add", None), (2, "ann", 2, "add", ""), (3, "ann", 1, "delete", None),
              (4, "ann", 2, "rename", "New Chat"), (5, "ann", 1, "rename", "films")]
    got = [tuple(r) for r in conv.rename_sessions(spark.createDataFrame(events, SCHEMA)).orderBy("position").collect()]
    assert got == [("ann", 1, 1, "films"), ("ann", 2, 2, "New Chat_1")]


def test_sessions_listed_by_position(spark):
    events = [(1, "ann", 9, "add", "x"), (2, "ann", 8, "add", "y"), (3, "bob", 7, "add", "z"), (4, "bob", 7, "delete", None)]
    listed = conv.list_sessions(conv.manage_sessions(spark.createDataFrame(events, SCHEMA))).orderBy("owner").collect()
    assert [(r.owner, [tuple(s) for s in r.sessions], r.n_sessions) for r in listed] == [
        ("ann", [(9, "x"), (8, "y")], 2), ("bob", [(None, "New Chat")], 0)]


def test_many_equal_names_take_linear_time(spark):
    n = 100_000
    events = spark.range(n).selectExpr("id as event_id", "'ann' as owner", "id as conv_id", "'add' as action", "'' as name")
    start = time.monotonic()
    last = conv.unique_session_names(events).orderBy("event_id", ascending=False).first()
    assert last.name == f"New Chat_{n - 1}"
    assert time.monotonic() - start < 60
