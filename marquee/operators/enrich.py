"""Enrichment of the catalog from landed lookup responses, joined by title id.

The lookups themselves happen elsewhere; their raw bodies are landed as
tables.  Joining by key replaces positional concatenation, so a missing or
failed response can never shift fields onto another title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.json_bodies import DETAIL_FIELDS, parse_details, parse_overview, parsed_body


def parse_details_json(responses: DataFrame) -> DataFrame:
    """One row per response with ``ok`` and the ten detail fields."""
    parsed = responses.select("tconst", "fetched_at", parsed_body("body").alias("_v"))
    return parsed.select("tconst", "fetched_at", *[
        col.alias(name) for name, col in parse_details("_v").items()])


def latest_details(responses: DataFrame) -> DataFrame:
    """Per title id, the fields of its latest successful response.

    Null and empty ids never match a title.  ``max_by`` over the fetch time is
    a partial aggregate: each task keeps one candidate per id before the
    shuffle, so heavily retried ids cost no more than others.
    """
    parsed = (parse_details_json(responses)
              .where(F.col("ok") & F.col("tconst").isNotNull() & (F.col("tconst") != "")))
    fields = [name for _, name in DETAIL_FIELDS]
    best = parsed.groupBy("tconst").agg(
        F.max_by(F.struct(*fields), F.struct("fetched_at", *fields)).alias("d"))
    return best.select("tconst", *[F.col(f"d.{f}").alias(f"detail_{f}") for f in fields])


def enrich_details(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Catalog plus ten ``detail_*`` columns (null for titles without a success)."""
    return catalog.join(latest_details(responses), "tconst", "left")


def parse_overview_json(responses: DataFrame) -> DataFrame:
    parsed = responses.select("tconst", "fetched_at", "status", parsed_body("body").alias("_v"))
    return parsed.select("tconst", "fetched_at", "status", parse_overview("_v", "status").alias("overview"))


def earliest_overviews(responses: DataFrame) -> DataFrame:
    """Per title, the earliest-fetched non-empty overview (ties: smallest text)."""
    parsed = parse_overview_json(responses).where(
        F.col("overview").isNotNull() & (F.col("overview") != ""))
    return (parsed.groupBy("tconst")
            .agg(F.min(F.struct("fetched_at", "overview")).alias("o"))
            .select("tconst", F.col("o.fetched_at").alias("fetched_at"),
                    F.col("o.overview").alias("fetched_overview")))


def with_description(catalog: DataFrame, column: str = "description") -> DataFrame:
    """Add a null description column when the catalog has none."""
    if column in catalog.columns:
        return catalog
    return catalog.withColumn(column, F.lit(None).cast("string"))


def backfill_descriptions(catalog: DataFrame, responses: DataFrame,
                          column: str = "description") -> DataFrame:
    """Fill only null descriptions, only with non-empty fetched overviews.

    Filled descriptions never change, so running the job again on its own
    output with the same or more responses only touches rows still null.
    """
    catalog = with_description(catalog, column)
    best = earliest_overviews(responses).select("tconst", "fetched_overview")
    out = catalog.join(best, "tconst", "left")
    return out.withColumn(column, F.coalesce(F.col(column), F.col("fetched_overview"))) \
        .drop("fetched_overview")


def select_missing(catalog: DataFrame, column: str = "description") -> DataFrame:
    """Titles whose description is still null: the next retry's work list."""
    return with_description(catalog, column).where(F.col(column).isNull())
