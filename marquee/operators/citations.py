"""Checking the titles that the assistant's replies cite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How replies cite a title; the group is its id.
CITATION = r"\(IMDb: (tt[0-9]+)\)"


def citations(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``tconst`` of each title that a reply cites, and ``asked``: the turn of the last question before it.

    ``messages`` has one row per turn.  The last question is carried along each
    conversation in turn order, so replies and questions are never paired, and
    turns may be missing.
    """
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    told = messages.where("content is not null").select("conv_id", "turn", "role", F.when(
        F.col("role") == "bot", F.array_distinct(F.regexp_extract_all("content", F.lit(CITATION), 1))).alias("ids"))
    asked = F.last(F.when(F.col("role") == "user", F.col("turn")), ignorenulls=True).over(earlier)
    return told.withColumn("asked", asked).select("conv_id", "turn", "asked", F.explode("ids").alias("tconst"))


def audit_citations(cited: DataFrame, catalog: DataFrame, found: DataFrame) -> DataFrame:
    """Whether each cited title is ``known`` to the catalog and was ``retrieved`` for its question.

    ``found`` has the ``hit_ids`` of questions by ``conv_id`` and ``turn``.
    """
    known = catalog.select("tconst").distinct().withColumn("known", F.lit(True))
    hits = found.select("conv_id", F.col("turn").alias("asked"), "hit_ids")
    return (cited.join(known, "tconst", "left").join(hits, ["conv_id", "asked"], "left")
            .select("conv_id", "turn", "tconst", F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce(F.array_contains("hit_ids", F.col("tconst")), F.lit(False)).alias("retrieved")))
