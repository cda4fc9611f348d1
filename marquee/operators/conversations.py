"""Conversations and sessions: stored transcripts, session lists and memory.

Messages are ``(conv_id, turn, role, content)``; a client resend repeats a
row exactly, so ``(conv_id, turn)`` identifies a message.  Session changes are
``(event_id, owner, conv_id, action, name)`` events replayed in event order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.folds import sorted_fold

DEFAULT_SESSION_NAME = "New Chat"
REPEAT_MEMORY = 3

MESSAGE_STRUCT = "array<struct<turn:int,role:string,content:string>>"


# --- transcripts --------------------------------------------------------------

def distinct_messages(messages: DataFrame) -> DataFrame:
    return messages.select("conv_id", "turn", "role", "content").dropDuplicates(["conv_id", "turn"])


def append_turns(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History plus the batch's turns not stored yet; appending twice adds nothing."""
    stored = distinct_messages(history)
    fresh = distinct_messages(batch).join(stored.select("conv_id", "turn"), ["conv_id", "turn"], "left_anti")
    return stored.unionByName(fresh)


def transcripts(history: DataFrame) -> DataFrame:
    """One row per conversation: messages sorted by turn, their count and last turn."""
    msgs = distinct_messages(history)
    grouped = msgs.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "content"))).alias("messages"),
        F.max("turn").alias("last_turn"))
    return grouped.select("conv_id", "messages", F.size("messages").cast("int").alias("n_messages"),
                          F.col("last_turn").cast("int"))


# --- sessions -----------------------------------------------------------------

def requested_name(name):
    return F.when(name.isNull() | (name == ""), F.lit(DEFAULT_SESSION_NAME)).otherwise(name)


class _Names:
    """Names in use; for each name, every suffix below ``free_from`` is in use too."""

    def __init__(self):
        self.used: set[str] = set()
        self.free_from: dict[str, int] = {}

    def take(self, requested: str) -> str:
        """Reserve the name, or else the name with the smallest free suffix."""
        name = requested
        if name in self.used:
            n = self.free_from.get(requested, 1)
            while f"{requested}_{n}" in self.used:
                n += 1
            self.free_from[requested] = n + 1
            name = f"{requested}_{n}"
        self.used.add(name)
        return name

    def release(self, name: str) -> None:
        self.used.discard(name)
        stem, _, suffix = name.rpartition("_")
        if stem in self.free_from and suffix.isdecimal():
            self.free_from[stem] = max(1, min(self.free_from[stem], int(suffix)))


def unique_session_names(events: DataFrame) -> DataFrame:
    """Name every add uniquely among the owner's earlier adds (smallest free suffix).

    Two requested names can only compete for the same final name when they
    share a root, so the fold runs per (owner, root): a heavy owner is split
    across as many tasks as it has distinct name roots.
    """
    adds = (events.where(F.col("action") == "add")
            .select("event_id", "owner", "conv_id", requested_name(F.col("name")).alias("requested")))
    adds = adds.withColumn("root", F.regexp_replace("requested", r"(_[0-9]+)+$", ""))

    def step(names, row):
        return names, [{"event_id": row["event_id"], "owner": row["owner"],
                        "conv_id": row["conv_id"], "name": names.take(row["requested"])}]

    return sorted_fold(adds, ["owner", "root"], ["event_id"], _Names, step,
                       "event_id bigint, owner string, conv_id bigint, name string")


class _Sessions:
    """Live sessions of one owner: conv_id -> [name, add event id]."""

    def __init__(self):
        self.live: dict = {}
        self.names = _Names()


def _session_step(apply_deletes: bool):
    def step(s: _Sessions, row):
        action, conv, name = row["action"], row["conv_id"], row["name"]
        if action == "add":
            if conv not in s.live:
                req = name if isinstance(name, str) and name != "" else DEFAULT_SESSION_NAME
                s.live[conv] = [s.names.take(req), row["event_id"]]
        elif action == "rename":
            if conv in s.live and isinstance(name, str) and name != "":
                cur = s.live[conv][0]
                if name != cur and name not in s.names.used:
                    s.names.release(cur)
                    s.live[conv][0] = s.names.take(name)
        elif action == "delete" and apply_deletes:
            if conv in s.live:
                s.names.release(s.live.pop(conv)[0])
        return s, []
    return step


def _session_rows(key, s: _Sessions, empty_row: bool):
    owner = key[0]
    ordered = sorted(s.live.items(), key=lambda kv: kv[1][1])
    rows = [{"owner": owner, "position": i + 1, "conv_id": conv, "name": v[0]}
            for i, (conv, v) in enumerate(ordered)]
    if not rows and empty_row:
        rows = [{"owner": owner, "position": 1, "conv_id": None, "name": DEFAULT_SESSION_NAME}]
    return rows


def replay_sessions(events: DataFrame, apply_deletes: bool = True, empty_row: bool = True) -> DataFrame:
    """Final ordered session list per owner after replaying adds, renames, deletes.

    Renames can move a session to any name, so the fold is per owner.
    """
    ev = events.select("event_id", "owner", "conv_id", "action", "name")
    return sorted_fold(ev, ["owner"], ["event_id"], _Sessions, _session_step(apply_deletes),
                       "owner string, position int, conv_id bigint, name string",
                       finish=lambda key, s: _session_rows(key, s, empty_row))


def manage_sessions(events: DataFrame) -> DataFrame:
    return replay_sessions(events, apply_deletes=True, empty_row=True)


def rename_sessions(events: DataFrame) -> DataFrame:
    """Adds and renames only: every added session with its final name and position."""
    return replay_sessions(events, apply_deletes=False, empty_row=False) \
        .select("owner", "conv_id", "position", "name")


def deleted_conversations(events: DataFrame) -> DataFrame:
    return events.where(F.col("action") == "delete").select("conv_id").distinct()


def delete_sessions(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Messages of conversations no delete event names."""
    return distinct_messages(messages).join(deleted_conversations(events), "conv_id", "left_anti")


def list_sessions(sessions: DataFrame) -> DataFrame:
    """Per owner: ``{conv_id, name}`` records by position; 'New Chat' when none live."""
    grouped = sessions.groupBy("owner").agg(
        F.array_sort(F.collect_list(F.struct("position", "conv_id", "name"))).alias("_s"),
        F.count("conv_id").alias("n_sessions"))
    recs = F.transform("_s", lambda r: F.struct(r["conv_id"].alias("conv_id"), r["name"].alias("name")))
    return grouped.select("owner", recs.alias("sessions"), F.col("n_sessions").cast("int"))


def load_transcripts(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Each session row with its ordered messages ([] without any)."""
    t = transcripts(history).select("conv_id", "messages")
    out = sessions.join(t, "conv_id", "left")
    empty = F.array().cast(MESSAGE_STRUCT)
    return out.select("owner", "position", "conv_id", "name",
                      F.coalesce(F.col("messages"), empty).alias("messages"))


# --- memory -------------------------------------------------------------------

def carry_last_title(q: DataFrame, keys=("conv_id",), order: str = "turn") -> DataFrame:
    """``remembered``: the memory before each question.

    The memory only ever takes titles of candidates: the first candidate of
    a conversation always sets it, a later one unless it is a follow-up.
    ``q`` carries ``candidate``, ``followup`` and ``title``.
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.count(F.when(F.col("candidate"), F.lit(1))).over(before), F.lit(0))
    setter = F.col("candidate") & (~F.col("followup") | (prior == 0))
    marked = q.withColumn("_set", F.when(setter, F.col("title")))
    return marked.withColumn("remembered", F.last("_set", ignorenulls=True).over(before)).drop("_set")


def memory_step(state, row):
    """One message of a conversation through the memory fold.

    State: (memory is set, remembered title, last accepted replies).
    User rows report the memory before them and may update it; bot rows
    report whether they repeat one of the last accepted replies.
    """
    is_set, title, replies = state
    out = {"conv_id": row["conv_id"], "turn": row["turn"], "role": row["role"],
           "followup": None, "remembered": None, "is_rec": None, "is_specific": None,
           "suppressed": None}
    if row["role"] == "user":
        out["followup"] = bool(row["followup"])
        out["remembered"] = title
        if row["followup"] and title is not None:
            out["is_rec"], out["is_specific"] = True, False
        else:
            out["is_rec"], out["is_specific"] = bool(row["is_rec"]), bool(row["is_specific"])
        if row["candidate"] and (not row["followup"] or not is_set):
            is_set, title = True, row["title"]
    else:
        content = row["content"]
        hit = content in replies
        out["suppressed"] = hit
        if not hit:
            replies = (replies + (content,))[-REPEAT_MEMORY:]
    return (is_set, title, replies), [out]


MEMORY_SCHEMA = ("conv_id bigint, turn int, role string, followup boolean, remembered string, "
                 "is_rec boolean, is_specific boolean, suppressed boolean")


def memory_init():
    return (False, None, ())


def conversation_memory(rows: DataFrame) -> DataFrame:
    """Memory through every conversation in turn order (one fold per conversation).

    ``rows``: one row per message with role, content and, for user rows,
    candidate, followup, title, is_rec, is_specific.
    """
    def step(state, row):
        return memory_step(state, row)
    return sorted_fold(rows, ["conv_id"], ["turn"], memory_init, step, MEMORY_SCHEMA)


def suppress_repeats(replies: DataFrame) -> DataFrame:
    """Per conversation in turn order: a reply equal to one of the last three
    accepted replies is suppressed and does not enter that memory."""
    def step(state, row):
        hit = row["content"] in state
        if not hit:
            state = (state + (row["content"],))[-REPEAT_MEMORY:]
        return state, [{"conv_id": row["conv_id"], "turn": row["turn"], "suppressed": hit}]
    return sorted_fold(replies.select("conv_id", "turn", "content"), ["conv_id"], ["turn"],
                       tuple, step, "conv_id bigint, turn int, suppressed boolean")


