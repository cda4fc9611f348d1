"""Chat jobs: understand, search, guard, route and answer every question of the log."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.embed import hash_embed
from marquee.functions.text import normalize_text as normalize_col
from marquee.operators import answer as ans
from marquee.operators import citations
from marquee.operators import conversations as conv
from marquee.operators import index as idx
from marquee.operators import intent, search
from marquee.plans.common import KEYS, current_index, described_catalog, materialize
from marquee.sources.tables import load

def empty_ids():
    return F.array().cast("array<string>")


def question_table(messages: DataFrame) -> DataFrame:
    """Questions with intents, title, search text, length guard, block flag, follow-up."""
    q = intent.questions(messages)
    q = intent.understand(q)
    q = ans.guard_length(q)
    q = ans.guard_blocklist(q)
    return intent.detect_followup(q)


def try_index(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The current index, read whole and written once; None if its table is missing or damaged."""
    try:
        return materialize(current_index(spark, data_dir), "index")
    except (AnalysisException, Py4JJavaError) as error:
        if not re.search("PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|CANNOT_READ_FILE|not a Parquet file", str(error)):
            raise
        return None


def search_hits(q: DataFrame, index: DataFrame, approximate: bool = False, **opts) -> dict:
    """Top-k, score filter, de-duplication and caps for the questions in ``q``.

    Each distinct text is searched once, for the most hits that any of its questions wants.
    """
    texts = materialize(q.where("search_text is not null").groupBy("search_text").agg(F.max("k").alias("k")), "search_texts")
    find = search.approx_cosine_topk if approximate else search.cosine_topk
    # Word counts are mostly zeros and kept small, so a tile holds more of them than of other vectors.
    by_text = find(texts.withColumn("qvec", hash_embed("search_text")), index, ["search_text"], k="k", query_vec="qvec",
                   **{"query_block": 262_144} | opts)
    top = (q.select(*KEYS, "search_text", "k").join(by_text, "search_text").where("rank <= k")
           .select(*KEYS, "rank", "id", "score"))
    filtered = search.filter_score(top)
    deduped = search.dedupe_hits(filtered, KEYS)
    capped = search.cap_hits(deduped, q, KEYS)
    return {"top": top, "filtered": filtered, "deduped": deduped, "capped": capped}


def retrieval(q: DataFrame, index: DataFrame | None, fix_hits: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """(per-question retrieval rows, kept hits).  Questions without hits survive.

    ``fix_hits`` writes the kept hits once, for plans that read them twice
    (the search is the costly part and its output is small).  The questions are
    written once too, since each step of the search reads them.
    """
    if index is None:
        out = q.withColumns({"hit_ids": empty_ids(), "n_found": F.lit(0), "index_error": F.lit(True)})
        return out, None
    q = materialize(q, "questions")
    capped = search_hits(q, index)["capped"]
    if fix_hits:
        capped = materialize(capped, "kept_hits")
    ids = capped.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_h"))
    ids = ids.select(*KEYS, F.transform("_h", lambda h: h["id"]).alias("hit_ids"))
    out = q.join(ids, KEYS, "left").withColumns({
        "hit_ids": F.coalesce(F.col("hit_ids"), empty_ids()),
        "index_error": F.lit(False)})
    return out.withColumn("n_found", F.size("hit_ids").cast("int")), capped


# --- single-step queries ------------------------------------------------------

def classify_intent(spark, data_dir):
    """Per question: recommendation and specific-title flags and the candidate count."""
    q = intent.classify_intent(intent.questions(load(spark, data_dir, "chat_messages")))
    return q.select(*KEYS, "is_rec", "is_specific", "k")


def extract_title(spark, data_dir):
    """Per question: the asked-about title of a specific request."""
    return intent.extract_title(intent.questions(load(spark, data_dir, "chat_messages"))) \
        .select(*KEYS, "title")


def rewrite_query(spark, data_dir):
    """Per question: the search text (genre template, title, or the question)."""
    return intent.understand(intent.questions(load(spark, data_dir, "chat_messages"))) \
        .select(*KEYS, "search_text")


def detect_followup(spark, data_dir):
    """Per question: whether it follows up on an earlier title."""
    return intent.detect_followup(intent.questions(load(spark, data_dir, "chat_messages"))) \
        .select(*KEYS, "followup")


def normalize_text(spark, data_dir):
    """Every message lower-cased with all whitespace deleted."""
    msgs = conv.distinct_messages(load(spark, data_dir, "chat_messages")).where(F.col("content").isNotNull())
    return msgs.select(*KEYS, normalize_col("content").alias("norm"))


def guard_length(spark, data_dir):
    """Per question: its length in characters and whether it is too long."""
    return ans.guard_length(intent.questions(load(spark, data_dir, "chat_messages"))) \
        .select(*KEYS, "n_chars", "too_long")


def guard_blocklist(spark, data_dir):
    """Per question: whether it contains a restricted phrase."""
    return ans.guard_blocklist(intent.questions(load(spark, data_dir, "chat_messages"))) \
        .select(*KEYS, "blocked")


def hash_embed_text(spark, data_dir):
    """Per question: its feature-hashed token-count vector."""
    q = intent.questions(load(spark, data_dir, "chat_messages"))
    return q.select(*KEYS, hash_embed("question").alias("vector"))


def _search(spark, data_dir, approximate=False):
    q = materialize(intent.understand(intent.questions(load(spark, data_dir, "chat_messages"))), "questions")
    return q, search_hits(q, materialize(current_index(spark, data_dir), "index"), approximate)


def cosine_topk(spark, data_dir):
    """Per question: the k most similar indexed titles, exact."""
    return _search(spark, data_dir)[1]["top"]


def approx_cosine_topk(spark, data_dir):
    """Per question: the k most similar indexed titles, approximate."""
    return _search(spark, data_dir, approximate=True)[1]["top"]


def filter_score(spark, data_dir):
    """Top-k hits within the cosine-distance threshold."""
    return _search(spark, data_dir)[1]["filtered"]


def dedupe_hits(spark, data_dir):
    """Filtered hits, first per title id."""
    return _search(spark, data_dir)[1]["deduped"]


def cap_hits(spark, data_dir):
    """Deduplicated hits capped by request type, with the kept count."""
    return _search(spark, data_dir)[1]["capped"]


def extract_hit_ids(spark, data_dir):
    """Per question with kept hits: the ordered id records."""
    return search.extract_hit_ids(_search(spark, data_dir)[1]["capped"], KEYS)


def retrieve(spark, data_dir):
    """The whole retrieval step per question; questions without hits stay."""
    q = intent.understand(intent.questions(load(spark, data_dir, "chat_messages")))
    out, _ = retrieval(q, try_index(spark, data_dir))
    return out.select(*KEYS, "is_rec", "is_specific", "k", "title", "search_text", "hit_ids",
                      "n_found", "index_error")


def route_status(spark, data_dir, has_generator=True):
    """Per question: its status before generation and the fixed reply."""
    messages = load(spark, data_dir, "chat_messages")
    if not has_generator:
        return ans.without_model(intent.questions(messages)).select(*KEYS, "status", "reply")
    q = question_table(messages)
    index_ok = try_index(spark, data_dir) is not None
    q = q.withColumn("index_error", F.lit(not index_ok))
    return ans.route_status(q).select(*KEYS, "status", "reply")


def route_status_no_model(spark, data_dir):
    """Per question: the status and reply that it gets while no generator is set up."""
    return route_status(spark, data_dir, has_generator=False)


def render_context(spark, data_dir):
    """Per question with kept hits: the ordered title cards and citation line."""
    _, hits = _search(spark, data_dir)
    capped = materialize(hits["capped"], "kept_hits")
    hit_titles = capped.select(F.col("id").alias("tconst")).distinct()
    typed = idx.typed_metadata(described_catalog(spark, data_dir, hit_titles))
    return ans.render_context(capped, typed, KEYS)


def audit_citations(spark, data_dir):
    """Per reply and cited title: whether the catalog has it, and whether the search had found it."""
    messages = conv.distinct_messages(load(spark, data_dir, "chat_messages"))
    cited = materialize(citations.citations(messages), "citations")
    # Only questions before a reply with citations are searched.
    asked = cited.where("asked is not null").select("conv_id", F.col("asked").alias("turn")).distinct()
    q = intent.understand(intent.questions(messages).join(asked, KEYS, "left_semi"))
    found, _ = retrieval(q, try_index(spark, data_dir))
    return citations.audit_citations(cited, load(spark, data_dir, "title_basics"), found)


# --- memory ---------------------------------------------------------------------

def with_candidates(q: DataFrame) -> DataFrame:
    """Mark questions that can set the memory: specific, titled, found, not too long."""
    has_title = F.col("title").isNotNull() & (F.col("title") != "")
    return q.withColumn("candidate", F.col("is_specific") & has_title & (F.col("n_found") >= 1)
                        & ~F.col("too_long"))


def memory_inputs(spark, data_dir) -> DataFrame:
    q = question_table(load(spark, data_dir, "chat_messages"))
    retrieved, _ = retrieval(q, try_index(spark, data_dir))
    return with_candidates(retrieved)


def carry_last_title(spark, data_dir):
    """Per question: whether it can set the memory and the memory before it."""
    q = memory_inputs(spark, data_dir)
    return conv.carry_last_title(q).select(*KEYS, "candidate", "remembered")


def suppress_repeats(spark, data_dir):
    """Per reply: whether it repeats one of the last three accepted replies."""
    msgs = conv.distinct_messages(load(spark, data_dir, "chat_messages"))
    bots = msgs.where((F.col("role") == "bot") & F.col("content").isNotNull())
    return conv.suppress_repeats(bots)


def memory_rows(msgs: DataFrame, q: DataFrame) -> DataFrame:
    """Messages with text, user rows carrying their memory inputs."""
    rows = conv.distinct_messages(msgs).where(F.col("content").isNotNull())
    inputs = q.select(*KEYS, "candidate", "followup", "title", "is_rec", "is_specific")
    return rows.join(inputs, KEYS, "left")


def conversation_memory(spark, data_dir):
    """Per message: the memory before it and, for replies, repeat suppression."""
    rows = memory_rows(load(spark, data_dir, "chat_messages"), memory_inputs(spark, data_dir))
    return conv.conversation_memory(rows)


# --- answers ----------------------------------------------------------------------

def searched_questions(spark: SparkSession, data_dir: str, q: DataFrame, index: DataFrame | None,
                       typed: DataFrame | None = None) -> DataFrame:
    """Questions with status, reply, hit ids, context, and whether they can set the memory.

    Admitted questions are searched, and so are blocked ones about a title, since
    these set the memory as well; they get no hit ids and no context.
    """
    q = q.withColumn("index_error", F.lit(index is None))
    # One row per question, read by every branch below: written once.
    q = materialize(ans.route_status(q), "routed_questions")
    admitted = F.col("status") == "answered"
    if index is not None:
        about_title = (F.col("status") == "blocked") & F.col("is_specific") & (F.col("title") != "")
        found, capped = retrieval(q.where(admitted | about_title), index, fix_hits=True)
        found = found.select(*KEYS, "hit_ids", "n_found")
        if typed is None:
            # Cards need metadata of hit titles only: type just those.
            hit_titles = capped.select(F.col("id").alias("tconst")).distinct()
            typed = idx.typed_metadata(described_catalog(spark, data_dir, hit_titles))
        context = ans.render_context(capped, typed, KEYS)
    else:
        found = q.select(*KEYS, empty_ids().alias("hit_ids"), F.lit(0).alias("n_found"))
        context = spark.createDataFrame([], "conv_id bigint, turn int, context string")
    q = q.join(found, KEYS, "left").join(context, KEYS, "left")
    q = with_candidates(q.withColumn("n_found", F.coalesce(F.col("n_found"), F.lit(0))))
    return q.withColumns({"hit_ids": F.when(admitted & F.col("hit_ids").isNotNull(), F.col("hit_ids")).otherwise(empty_ids()),
                          "context": F.when(admitted, F.col("context"))})


def with_prompts(q: DataFrame, fact_sheets: dict[str, str] | None = None) -> DataFrame:
    """Add ``followup_title`` and, for admitted questions, the ``prompt``, from what is ``remembered``."""
    followed = F.when(F.col("followup"), F.col("remembered"))
    q = q.withColumn("followup_title", followed).withColumn(
        "eff_specific", F.col("is_specific") & F.col("followup_title").isNull())
    return q.withColumn("prompt", F.when(F.col("status") == "answered", ans.prompt_expr(fact_sheets=fact_sheets)))


def prompt_table(spark: SparkSession, data_dir: str, messages: DataFrame | None = None, index=None,
                 fact_sheets: dict[str, str] | None = None) -> DataFrame:
    """Every question with status, reply, hit ids, context and (when admitted) prompt.

    ``fact_sheets`` gives texts by keyword: a question without hits that holds
    the keyword gets its text in the prompt, in place of the general fallback.
    ``messages`` are those of the chat log if not given.
    """
    q = question_table(load(spark, data_dir, "chat_messages") if messages is None else messages)
    index = index if index is not None else try_index(spark, data_dir)
    return with_prompts(conv.carry_last_title(searched_questions(spark, data_dir, q, index)), fact_sheets)


def assemble_prompt(spark, data_dir, fact_sheets=None):
    """The prompt of every admitted question."""
    p = prompt_table(spark, data_dir, fact_sheets=fact_sheets)
    return p.where(F.col("prompt").isNotNull()).select(*KEYS, "prompt")


def generate_answers(spark, data_dir, generator=None, fact_sheets=None):
    """One generated answer per admitted question."""
    p = prompt_table(spark, data_dir, fact_sheets=fact_sheets).where(F.col("prompt").isNotNull())
    return ans.generate_answers(p, generator, KEYS)


def completed(prompts: DataFrame, generator=None) -> DataFrame:
    """Questions with the ``completion`` of their prompt, null for those that aren't admitted.

    The prompts and completions are written once and read back before they are
    joined, so a retried task never calls the generator for a second,
    different text.
    """
    prompts = materialize(prompts.select(*KEYS, "status", "reply", *ans.GENERATOR_FIELDS), "prompts")
    admitted = prompts.where(F.col("status") == "answered")
    generated = materialize(ans.generate_answers(admitted, generator, KEYS).withColumnRenamed("answer", "completion"),
                            "generated_answers")
    return prompts.join(generated, KEYS, "left")


def answer_questions(spark, data_dir, generator=None, fact_sheets=None):
    """One answer row per question of the chat log."""
    out = completed(prompt_table(spark, data_dir, fact_sheets=fact_sheets), generator)
    return out.select(*KEYS, "status", "hit_ids", F.coalesce("completion", "reply").alias("answer"))


def answer_questions_with_memory(spark, data_dir, generator=ans.listing_generator, fact_sheets=None):
    """One answer row per question of the chat log and of imported conversations, without recent answers again.

    Where both have a message for a turn, that of the chat log counts.  A
    completion equal to one of the last three that its conversation accepted is
    replaced by a fixed reply.
    """
    messages = conv.append_turns(load(spark, data_dir, "chat_messages"), load(spark, data_dir, "chat_imports"))
    done = completed(prompt_table(spark, data_dir, messages, fact_sheets=fact_sheets), generator)
    repeats = conv.suppress_repeats(done.where("completion is not null").withColumn("content", F.col("completion")))
    repeated = F.coalesce(F.col("suppressed"), F.lit(False))
    out = done.join(repeats, KEYS, "left").select(
        *KEYS, F.when(repeated, F.lit("repeated")).otherwise(F.col("status")).alias("status"), "followup_title", "hit_ids",
        "completion", F.when(repeated, F.lit(ans.REPLY_REPEATED)).otherwise(F.coalesce("completion", "reply")).alias("answer"))
    return materialize(out, "answers")
