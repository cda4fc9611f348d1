"""The ordered folds over the landed tables, against direct Python walks."""

import os

import pyarrow.parquet as pq
import pytest

from helpers import rows
from marquee.plans import chat_jobs, session_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _free(name, taken):
    if name not in taken:
        return name
    n = 1
    while f"{name}_{n}" in taken:
        n += 1
    return f"{name}_{n}"


def test_suppress_repeats_walk(spark, folder):
    msgs = {}
    for r in _table(folder, "chat_messages"):
        if r["role"] == "bot" and r["content"] is not None:
            msgs[(r["conv_id"], r["turn"])] = r["content"]
    want, hist = [], {}
    for (c, t) in sorted(msgs):
        h = hist.setdefault(c, [])
        hit = msgs[(c, t)] in h
        if not hit:
            h.append(msgs[(c, t)])
            del h[:-3]
        want.append((c, t, hit))
    assert rows(chat_jobs.suppress_repeats(spark, folder)) == sorted(want, key=repr)


def test_unique_names_walk(spark, folder):
    taken, want = {}, []
    for e in sorted(_table(folder, "session_events"), key=lambda e: e["event_id"]):
        if e["action"] != "add":
            continue
        req = e["name"] if e["name"] else "New Chat"
        t = taken.setdefault(e["owner"], set())
        name = _free(req, t)
        t.add(name)
        want.append((e["event_id"], e["owner"], e["conv_id"], name))
    assert rows(session_jobs.unique_session_names(spark, folder)) == sorted(want, key=repr)


def test_session_replay_walk(spark, folder):
    live = {}
    for e in sorted(_table(folder, "session_events"), key=lambda e: e["event_id"]):
        s = live.setdefault(e["owner"], {})
        names = {v[0] for v in s.values()}
        conv, name, act = e["conv_id"], e["name"], e["action"]
        if act == "add" and conv not in s:
            s[conv] = [_free(name if name else "New Chat", names), e["event_id"]]
        elif act == "rename" and conv in s and name and name != s[conv][0] and name not in names:
            s[conv][0] = name
        elif act == "delete" and conv in s:
            del s[conv]
    want = []
    for owner, s in live.items():
        ordered = sorted(s.items(), key=lambda kv: kv[1][1])
        if not ordered:
            want.append((owner, 1, None, "New Chat"))
        want += [(owner, i + 1, c, v[0]) for i, (c, v) in enumerate(ordered)]
    got = rows(session_jobs.manage_sessions(spark, folder), "owner", "position", "conv_id", "name")
    assert got == sorted(want, key=repr)
