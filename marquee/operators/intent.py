"""Question understanding: intent flags, asked-about title and search text.

All keyword tests are plain substring tests on the Unicode-lower-cased
question, inside words too ('realistic' contains 'list').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import WS_CLASS, contains_any, unicode_trim

# Keywords marking a recommendation request.
REC_TERMS = ("recommend", "suggestion", "suggest", "list", "similar")
# Keywords marking a request about one specific title.
SPECIFIC_TERMS = ("about", "tell me", "info")
# Markers after which the asked-about title starts, tried in this order.
TITLE_MARKERS = ("about ", "info on ", "tell me about ", "information on ")
# Genres recognised in recommendation requests, in template order.
GENRES = ("action", "comedy", "drama", "horror", "thriller", "sci-fi", "romance",
          "documentary", "animation")
# Keywords marking a follow-up to an earlier title.
FOLLOWUP_TERMS = ("yes", "similar", "like that", "recommend", "more like", "sure", "please")

SPECIFIC_K = 5
DEFAULT_K = 12

# Deleted from an extracted title: whitespace + 'movie', whitespace + 'film', '?', '.'.
_TITLE_NOISE = "(?U)" + WS_CLASS + "(?:movie|film)|[?.]"


def questions(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, turn) user message with text; resends count once."""
    return (messages.where((F.col("role") == "user") & F.col("content").isNotNull())
            .select("conv_id", "turn", F.col("content").alias("question"))
            .dropDuplicates(["conv_id", "turn"]))


def classify_intent(q: DataFrame, question: str = "question") -> DataFrame:
    """Add ``is_rec``, ``is_specific`` and the candidate count ``k``."""
    low = F.lower(F.col(question))
    return q.withColumns({
        "is_rec": contains_any(low, REC_TERMS),
        "is_specific": contains_any(low, SPECIFIC_TERMS),
    }).withColumn("k", F.when(F.col("is_specific"), F.lit(SPECIFIC_K))
                  .otherwise(F.lit(DEFAULT_K)).cast("int"))


def clean_title(text: Column) -> Column:
    """A title as it is taken from a question: trimmed, without question marks, full stops, ' movie' and ' film'."""
    return unicode_trim(F.regexp_replace(unicode_trim(text), _TITLE_NOISE, ""))


def title_expr(question: str = "question", is_specific: str = "is_specific"):
    """The text after the first matching marker, cleaned; null when none applies."""
    low = F.lower(F.col(question))
    raw = None
    for m in TITLE_MARKERS:
        pos = F.instr(low, m)
        after = low.substr(pos + F.lit(len(m)), F.lit(1 << 30))
        raw = F.when(pos > 0, after) if raw is None else raw.when(pos > 0, after)
    return F.when(F.col(is_specific), clean_title(raw))


def extract_title(q: DataFrame, question: str = "question") -> DataFrame:
    if "is_specific" not in q.columns:
        q = classify_intent(q, question)
    return q.withColumn("title", title_expr(question))


def search_text_expr(question: str = "question"):
    low = F.lower(F.col(question))
    found = F.filter(F.array(*[F.lit(g) for g in GENRES]), lambda g: F.instr(low, g) > 0)
    genre_query = F.concat(F.lit("Good "), F.array_join(found, ", "), F.lit(" movies with high ratings"))
    has_title = F.col("title").isNotNull() & (F.col("title") != "")
    return (F.when(F.col("is_rec") & (F.size(found) > 0), genre_query)
            .when(~F.col("is_rec") & F.col("is_specific") & has_title, F.col("title"))
            .otherwise(F.col(question)))


def rewrite_query(q: DataFrame, question: str = "question") -> DataFrame:
    """Add ``search_text``: a genre template, the extracted title, or the question."""
    if "title" not in q.columns:
        q = extract_title(q, question)
    return q.withColumn("search_text", search_text_expr(question))


def understand(q: DataFrame, question: str = "question") -> DataFrame:
    """Intent flags, k, title and search text in one projection."""
    return rewrite_query(extract_title(classify_intent(q, question), question), question)


def detect_followup(q: DataFrame, question: str = "question") -> DataFrame:
    return q.withColumn("followup", contains_any(F.lower(F.col(question)), FOLLOWUP_TERMS))
