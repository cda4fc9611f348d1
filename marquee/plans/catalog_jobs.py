"""Catalog jobs: dumps -> wide catalog, named movie catalog, typed projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import split_or_unknown
from marquee.operators import catalog as cat
from marquee.operators import index as idx
from marquee.operators import linking, ordinal
from marquee.plans.common import materialize, wide_catalog
from marquee.session import scratch_path
from marquee.sources.tables import load, load_dump


def build_wide_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide catalog: one row per basics line."""
    return materialize(wide_catalog(spark, data_dir).select(*cat.WIDE_COLUMNS), "wide_catalog")


def pivot_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: the distinct credited person ids of each catalog role, in credit order."""
    return cat.pivot_roles(load_dump(spark, data_dir, "title_principals"))


def dedupe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-name lookup: the name on each id's last line in the dump."""
    return cat.dedupe_lookup(load_dump(spark, data_dir, "name_basics"))


def resolve_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide catalog's role columns with person ids replaced by names."""
    wide = wide_catalog(spark, data_dir).select("tconst", *cat.ROLES)
    lookup = cat.dedupe_lookup(load_dump(spark, data_dir, "name_basics"))
    return cat.resolve_id_lists(wide, lookup)


def name_recent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return recent movies with person names, first 500,000 by dump order."""
    wide = wide_catalog(spark, data_dir)
    lookup = cat.dedupe_lookup(load_dump(spark, data_dir, "name_basics"))
    named = cat.name_recent_movies(wide, lookup, scratch_path(spark, "recent_order"))
    return materialize(named.select(*cat.WIDE_COLUMNS), "named_movies")


def join_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basics left-joined to their (deduplicated) rating line."""
    basics = load_dump(spark, data_dir, "title_basics").select("tconst", "primaryTitle")
    return cat.join_ratings(basics, load_dump(spark, data_dir, "title_ratings")) \
        .select("tconst", "primaryTitle", "averageRating", "numVotes")


def join_wide_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated titles left-joined to the per-role credit pivot."""
    basics = load_dump(spark, data_dir, "title_basics").select("tconst")
    rated = cat.join_ratings(basics, load_dump(spark, data_dir, "title_ratings"))
    wide = rated.join(cat.pivot_roles(load_dump(spark, data_dir, "title_principals")), "tconst", "left")
    return wide.select("tconst", "averageRating", *cat.ROLES)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basics with isAdult as boolean and years as numbers."""
    basics = load_dump(spark, data_dir, "title_basics")
    return cat.coerce_types(basics).select("tconst", "isAdult", "startYear", "endYear",
                                           F.col("runtimeMinutes"))


def nullify_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basics with every text cell containing the dump marker as null."""
    return cat.nullify_marker(load_dump(spark, data_dir, "title_basics").drop("line_no"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The principals dump without its job, characters and person columns."""
    return cat.drop_columns(load_dump(spark, data_dir, "title_principals"))


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal credits in the five catalog roles."""
    return cat.filter_categories(load_dump(spark, data_dir, "title_principals"))


def filter_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose start year reads as a number of at least 2010."""
    return cat.filter_min_year(load_dump(spark, data_dir, "title_basics")).select("tconst", "startYear", "line_no")


def filter_title_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of type movie."""
    return cat.filter_title_type(load_dump(spark, data_dir, "title_basics")) \
        .select("tconst", "titleType", "primaryTitle")


def first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500,000 titles in dump order."""
    basics = load_dump(spark, data_dir, "title_basics").select("tconst", "line_no")
    return ordinal.first_n(basics, "line_no", scratch_path(spark, "first_n"), 500_000)


def batch_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles numbered into consecutive upload batches of 1,000 in dump order."""
    basics = load_dump(spark, data_dir, "title_basics").select("tconst", "line_no")
    return ordinal.batch_by_count(basics, "line_no", scratch_path(spark, "batch_by_count"), 1000) \
        .select("tconst", "batch")


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre and role texts of the wide catalog as lists, ['Unknown'] when missing."""
    wide = wide_catalog(spark, data_dir)
    return wide.select("tconst", *[split_or_unknown(c).alias(c) for c in ("genres",) + cat.ROLES])


def string_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven all-text metadata fields of each title for the bulk load."""
    meta = idx.string_metadata(load_dump(spark, data_dir, "title_basics"), load_dump(spark, data_dir, "title_ratings"),
                               load_dump(spark, data_dir, "title_principals"))
    return meta.select("tconst", *idx.STRING_METADATA_FIELDS)


def payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each index record and the total in MiB."""
    meta = idx.string_metadata(load_dump(spark, data_dir, "title_basics"), load_dump(spark, data_dir, "title_ratings"),
                               load_dump(spark, data_dir, "title_principals"))
    return idx.payload_size(meta)


def render_structured_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title rendered as twelve 'Label: value' pairs."""
    return cat.render_structured_doc(wide_catalog(spark, data_dir))


def batch_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload batches of at most 100 records and 2,000,000 bytes, in dump order."""
    meta = idx.string_metadata(load_dump(spark, data_dir, "title_basics"), load_dump(spark, data_dir, "title_ratings"),
                               load_dump(spark, data_dir, "title_principals"))
    sized = meta.select("tconst", "line_no", idx.record_bytes().alias("record_bytes"))
    from marquee.operators.packing import pack_batches
    return pack_batches(sized, "tconst", "line_no", "record_bytes", scratch_path(spark, "batch_by_bytes"))


def merge_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog with the second source's descriptions; return each title's link and description."""
    merged = materialize(linking.merge_catalogs(wide_catalog(spark, data_dir), load(spark, data_dir, "titles")), "merged_catalog")
    return merged.select("tconst", "source_id", "description")
