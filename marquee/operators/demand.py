"""Which titles users ask for by name, and what the catalog knows about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalize_text, null_if_marker
from marquee.operators import answer as ans
from marquee.operators.enrich import backfill_descriptions
from marquee.operators.intent import clean_title, extract_title


def asked_names(questions: DataFrame) -> DataFrame:
    """Per asked-for name: how many admitted questions name it, and in how many conversations.

    Counts are summed per conversation first, so a name that everybody asks for
    reaches its last task as a few partial counts.
    """
    named = extract_title(questions).withColumn("name", normalize_text("title")).where("name <> ''")
    admitted = ans.guard_blocklist(ans.guard_length(named)).where("not too_long and not blocked")
    return (admitted.groupBy("name", "conv_id").agg(F.count("*").alias("n"))
            .groupBy("name").agg(F.sum("n").alias("questions"), F.count("*").alias("conversations")))


def titles_by_name(basics: DataFrame, names: DataFrame) -> DataFrame:
    """``(name, tconst)`` of the catalog titles that have one of ``names`` as primary or original title."""
    titles = basics.select("tconst", F.explode(F.array(null_if_marker("primaryTitle"), null_if_marker("originalTitle"))).alias("title"))
    called = titles.select("tconst", normalize_text(clean_title(F.lower("title"))).alias("name")).where("name <> ''")
    return called.join(names.select("name"), "name", "left_semi").distinct()


def title_demand(asked: DataFrame, found: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the report, the next lookups) from the asked-for names and the titles found by them.

    The report has one row per name, with the number of ``titles`` of that name
    and of those ``described``.  The lookups are the titles without a
    description, those asked for most often first.  Only responses for found
    titles are parsed.
    """
    known = backfill_descriptions(found, responses.join(found.select("tconst"), "tconst", "left_semi"))
    counts = known.groupBy("name").agg(F.count("*").alias("titles"), F.count("description").alias("described"))
    report = asked.join(counts, "name", "left").na.fill(0, ["titles", "described"])
    lookups = (known.where("description is null").join(asked, "name").groupBy("tconst").agg(F.sum("questions").alias("questions"))
               .orderBy(F.desc("questions"), "tconst"))
    return report, lookups
