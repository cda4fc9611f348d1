"""Declared schemas of the dump files and landed tables.

The dumps keep every field as text, exactly as a tab-separated dump arrives;
types are applied by the catalog operators, never inferred by a reader.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


TITLE_BASICS = T.StructType(_text(
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres")
    + [T.StructField("line_no", T.LongType(), True)])

TITLE_RATINGS = T.StructType(_text("tconst", "averageRating", "numVotes"))

TITLE_PRINCIPALS = T.StructType(
    _text("tconst") + [T.StructField("ordering", T.IntegerType(), True)]
    + _text("nconst", "category", "job", "characters"))

NAME_BASICS = T.StructType(_text(
    "nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
    "knownForTitles") + [T.StructField("line_no", T.LongType(), True)])

# The second catalog source, a quoted CSV of titles.
TITLES = T.StructType(
    _text("id", "title", "type", "description")
    + [T.StructField("release_year", T.DoubleType(), True),
       T.StructField("runtime", T.DoubleType(), True)]
    + _text("genres"))

DUMPS = {
    "basics": TITLE_BASICS,
    "ratings": TITLE_RATINGS,
    "principals": TITLE_PRINCIPALS,
    "names": NAME_BASICS,
}

# Landed dump tables by table name.
LANDED_DUMPS = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_principals": TITLE_PRINCIPALS,
    "name_basics": NAME_BASICS,
}
