"""Catalog operators: dumps -> one wide, typed row per title.

The dumps arrive as text with ``\\N`` for missing values.  Every operator here
is a plain DataFrame transformation; the planner pushes the category and type
filters into the scans and prunes the columns each step does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (null_if_contains_marker, null_if_marker,
                                    parse_flag, parse_number, unicode_trim)
from marquee.operators.ordinal import first_n
from marquee.operators.skew import salted_left_join

# The five credit categories the catalog keeps, in catalog column order.
ROLES = ("actor", "actress", "director", "producer", "writer")

# Columns removed from the principals dump before the pivot, and the person
# columns removed from the name dump when present.
PRINCIPAL_DROP = ("job", "characters")
PERSON_DROP = ("birthYear", "deathYear", "primaryProfession", "knownForTitles")

BASICS_TEXT = ("titleType", "primaryTitle", "originalTitle", "isAdult",
               "startYear", "endYear", "runtimeMinutes", "genres")


def drop_columns(df: DataFrame, columns=PRINCIPAL_DROP + PERSON_DROP) -> DataFrame:
    """Drop the named columns; names the frame does not have are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def filter_categories(principals: DataFrame, roles=ROLES) -> DataFrame:
    """Keep credits whose category is exactly one of ``roles`` (case matters)."""
    return principals.where(F.col("category").isin(list(roles)))


def filter_title_type(basics: DataFrame, title_type: str = "movie") -> DataFrame:
    return basics.where(F.col("titleType") == title_type)


def filter_min_year(basics: DataFrame, year: float = 2010, column: str = "startYear") -> DataFrame:
    """Keep rows whose year text reads as a decimal number >= ``year``."""
    return basics.where(parse_number(column) >= F.lit(float(year)))


def nullify_marker(df: DataFrame, key: str = "tconst") -> DataFrame:
    """Every text cell (except the key) containing ``\\N`` anywhere becomes null."""
    cols = []
    for name, dtype in df.dtypes:
        if name == key:
            cols.append(F.col(name).cast("string").alias(name))
        elif dtype == "string":
            cols.append(null_if_contains_marker(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def coerce_types(basics: DataFrame) -> DataFrame:
    """isAdult to boolean; start and end year to doubles; bad values to null.

    Other columns, runtimeMinutes included, are left exactly as they are.
    """
    return basics.withColumns({
        "isAdult": parse_flag("isAdult"),
        "startYear": parse_number("startYear"),
        "endYear": parse_number("endYear"),
    })


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """One rating line per title: repeated lines of a title are copies."""
    return (ratings.select("tconst", null_if_marker("averageRating").alias("averageRating"),
                           null_if_marker("numVotes").alias("numVotes"))
            .dropDuplicates(["tconst"]))


def join_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles left-join their (deduplicated) rating line; unrated titles survive."""
    return basics.join(distinct_ratings(ratings), "tconst", "left")


def pivot_roles(principals: DataFrame, roles=ROLES) -> DataFrame:
    """One row per title with a credit in ``roles``; one ','-joined column per role.

    Each column holds the distinct non-null person ids credited in exactly that
    category, ordered by their first credit.  A single grouping by title does
    the work: the (ordering, person) pairs of each role are sorted and
    de-duplicated keeping first occurrences, so no second shuffle is needed.
    """
    credits = (filter_categories(principals, roles)
               .select("tconst", "ordering", "category", null_if_marker("nconst").alias("nconst")))
    aggs = []
    for role in roles:
        pairs = F.collect_list(F.when((F.col("category") == role) & F.col("nconst").isNotNull(),
                                      F.struct("ordering", "nconst")))
        ids = F.array_distinct(F.transform(F.array_sort(pairs), lambda p: p["nconst"]))
        aggs.append(ids.alias(role))
    grouped = credits.groupBy("tconst").agg(*aggs)
    return grouped.select("tconst", *[
        F.when(F.size(role) > 0, F.array_join(role, ",")).alias(role) for role in roles])


def basics_typed(basics: DataFrame) -> DataFrame:
    """Basics with the marker as null, isAdult as boolean and years as doubles."""
    cols = [F.col("tconst")]
    for c in BASICS_TEXT:
        if c == "isAdult":
            cols.append(parse_flag(c).alias(c))
        elif c in ("startYear", "endYear"):
            cols.append(parse_number(null_if_marker(c)).alias(c))
        else:
            cols.append(null_if_marker(c).alias(c))
    if "line_no" in basics.columns:
        cols.append(F.col("line_no"))
    return basics.select(*cols)


WIDE_COLUMNS = ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                "startYear", "endYear", "runtimeMinutes", "genres", "averageRating",
                "numVotes") + ROLES


def build_wide_catalog(basics: DataFrame, ratings: DataFrame, principals: DataFrame,
                       keep_line_no: bool = True) -> DataFrame:
    """One row per basics line: typed basics + rating + per-role credited ids.

    The credits are aggregated before the join (the pivot is far smaller than
    the principals), and credits of titles absent from basics fall out in the
    left join.  Both joins are on ``tconst``; the pivot's output partitioning
    by title is reused for the second join.
    """
    rated = (basics_typed(basics)
             .join(distinct_ratings(ratings), "tconst", "left")
             .withColumn("averageRating", parse_number("averageRating")))
    wide = rated.join(pivot_roles(principals), "tconst", "left")
    cols = list(WIDE_COLUMNS) + (["line_no"] if keep_line_no and "line_no" in wide.columns else [])
    return wide.select(*cols)


def dedupe_lookup(names: DataFrame) -> DataFrame:
    """One name per person id: the name on the id's line with the greatest line_no.

    ``max_by`` is a partial aggregate, so each task reduces its own rows before
    the shuffle; a person with many correction lines costs one row per task.
    """
    return (names.groupBy("nconst")
            .agg(F.max_by("primaryName", "line_no").alias("primaryName"))
            .select("nconst", null_if_marker("primaryName").alias("primaryName")))


def resolve_id_lists(wide: DataFrame, lookup: DataFrame, roles=ROLES,
                     key: str = "tconst", min_hot_rows: int = 100_000,
                     rows_per_bucket: int = 50_000) -> DataFrame:
    """Replace the ','-joined person ids of each role column by person names.

    Ids are split, trimmed and looked up; an unknown id (or one whose name is
    missing) stays as the id.  Order and length are kept; a null role stays
    null.  The lookup is a left join on the person id, salted for persons
    credited on very many titles, then the lists are rebuilt per title.
    """
    exploded = (wide.select(key, F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).alias("ids")) for r in roles])).alias("r"))
        .select(key, "r.role", "r.ids")
        .where(F.col("ids").isNotNull())
        .select(key, "role", F.posexplode(F.split("ids", ",", -1)).alias("pos", "raw"))
        .withColumn("nconst", unicode_trim("raw")))
    named = salted_left_join(exploded, lookup.select("nconst", "primaryName"), "nconst",
                             min_hot_rows=min_hot_rows, rows_per_bucket=rows_per_bucket)
    named = named.withColumn("name", F.coalesce("primaryName", "nconst"))
    lists = (named.groupBy(key)
             .agg(*[F.collect_list(F.when(F.col("role") == r, F.struct("pos", "name"))).alias(r)
                    for r in roles]))
    lists = lists.select(key, *[
        F.when(F.size(r) > 0, F.transform(F.array_sort(r), lambda p: p["name"])).alias(r)
        for r in roles])
    base = wide.drop(*roles)
    return base.join(lists, key, "left").select(*wide.columns)


def name_recent_movies(wide: DataFrame, lookup: DataFrame, scratch: str, min_year: float = 2010,
                       title_type: str = "movie", n: int = 500_000) -> DataFrame:
    """Recent movies of the wide catalog, first ``n`` in dump order, with person names."""
    recent = wide.where((F.col("startYear") >= F.lit(float(min_year)))
                        & (F.col("titleType") == title_type))
    first = first_n(recent, "line_no", scratch, n)
    return resolve_id_lists(first, lookup)


def select_rename(credits: DataFrame) -> DataFrame:
    """Credit columns under their document names: name->actors, role->actor_roles."""
    return credits.select("ord", "id", F.col("name").alias("actors"),
                          F.col("character").alias("characters"),
                          F.col("role").alias("actor_roles"))


def _shown(c: str, dtype: str):
    from marquee.functions.text import short_number
    col = F.col(c)
    if dtype == "boolean":
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    elif dtype in ("double", "float"):
        text = short_number(c)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


# Labels of the structured header, in order, with the catalog column each shows.
HEADER_FIELDS = (("Movie", "originalTitle"), ("A-Rated", "isAdult"), ("Year", "startYear"),
                 ("Duration", "runtimeMinutes"), ("Genre", "genres"), ("Rating", "averageRating"),
                 ("Number of Votes", "numVotes"), ("Actor", "actor"), ("Actress", "actress"),
                 ("Director", "director"), ("Producer", "producer"), ("Writer", "writer"))


def structured_header(wide: DataFrame):
    """'Movie: {originalTitle}, A-Rated: {isAdult}, ...' with nulls shown as ''."""
    types = dict(wide.dtypes)
    parts = []
    for i, (label, c) in enumerate(HEADER_FIELDS):
        parts.append(F.lit(("" if i == 0 else ", ") + label + ": "))
        parts.append(_shown(c, types[c]))
    return F.concat(*parts)


def render_structured_doc(wide: DataFrame) -> DataFrame:
    return wide.select("tconst", structured_header(wide).alias("doc"))
