"""Linking titles of the second source to the main catalog by name and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalize_text

#: Descriptions of the second source that stand for a missing one.
NO_TEXT = ("", "NaN", "NA", "N/A")


def link_sources(catalog: DataFrame, titles: DataFrame) -> DataFrame:
    """``tconst`` and ``source_id`` of movies that match each other and nothing else.

    Two rows match if one of the catalog's names is the source's title, but for
    case and white space, and the years are equal.  No pair of rows is ever made:
    a row matches only one other if the smallest and the largest id of all that
    share its names are the same.  A name that thousands of titles bear thus
    costs one row in the join.
    """
    def named(df: DataFrame, names: list[str], year: str) -> DataFrame:
        keys = F.explode(F.array_distinct(F.array(*(normalize_text(n) for n in names)))).alias("name")
        return (df.where(F.col(year).isNotNull() & ~F.isnan(year)).select("id", F.col(year).cast("double").alias("year"), keys)
                .where("name <> ''"))

    def ends(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("name", "year").agg(F.min("id").alias(f"first_{name}"), F.max("id").alias(f"last_{name}"))

    movies = named(catalog.where("titleType = 'movie'").withColumn("id", F.col("tconst")), ["primaryTitle", "originalTitle"], "startYear")
    sources = named(titles.where("type = 'MOVIE' and id is not null"), ["title"], "release_year")
    both = ends(movies, "movie").join(ends(sources, "source"), ["name", "year"])
    matches = movies.join(both, ["name", "year"]).groupBy(F.col("id").alias("tconst")).agg(
        F.min("first_source").alias("source_id"), F.max("last_source").alias("last_source"),
        F.min(F.col("first_movie") == F.col("last_movie")).alias("only"))
    return matches.where("only and source_id = last_source").select("tconst", "source_id")


def merge_catalogs(catalog: DataFrame, titles: DataFrame) -> DataFrame:
    """The catalog with ``source_id`` and ``description`` of the linked rows, null for all others."""
    text = F.when(~F.col("description").isin(*NO_TEXT), F.col("description")).alias("description")
    known = titles.select(F.col("id").alias("source_id"), text).dropDuplicates(["source_id"])
    return catalog.join(link_sources(catalog, titles).join(known, "source_id"), "tconst", "left")


#: What ``merge_catalogs`` gives, stated over all pairs of rows.  ``{catalog}`` is a query for the wide catalog.
MERGE_CATALOGS_SQL = """
WITH wide AS ({catalog}),
c AS (SELECT tconst, startYear AS year, regexp_replace(lower(primaryTitle), '{space}', '', 'g') AS a,
             regexp_replace(lower(originalTitle), '{space}', '', 'g') AS b FROM wide WHERE titleType = 'movie'),
s AS (SELECT id, release_year AS year, regexp_replace(lower(title), '{space}', '', 'g') AS t, description FROM titles WHERE type = 'MOVIE'),
pairs AS (SELECT tconst, id, description, count(*) OVER (PARTITION BY tconst) AS n, count(*) OVER (PARTITION BY id) AS m
          FROM c JOIN s ON t <> '' AND (t = a OR t = b) AND c.year = s.year AND NOT isnan(s.year))
SELECT w.tconst, id AS source_id, CASE WHEN description NOT IN ('', 'NaN', 'NA', 'N/A') THEN description END AS description
FROM wide w LEFT JOIN (SELECT * FROM pairs WHERE n = 1 AND m = 1) p USING (tconst)"""
