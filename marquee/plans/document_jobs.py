"""Jobs over the second catalog source (titles + credits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as cat
from marquee.operators import documents as docs
from marquee.plans.common import materialize
from marquee.sources.tables import load


def _titles(spark, d):
    return load(spark, d, "titles")


def _credits(spark, d):
    return load(spark, d, "credits")


def build_title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one complete document per title."""
    return materialize(docs.build_title_documents(_titles(spark, data_dir), _credits(spark, data_dir)),
                       "title_documents")


def rollup_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second-source title: names, characters and roles in credit order."""
    return docs.rollup_credits(_credits(spark, data_dir))


def join_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-source titles left-joined to their credits."""
    return docs.join_credits(_titles(spark, data_dir), _credits(spark, data_dir))


def join_back_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each second-source title with its rolled-up credit lists."""
    out = docs.join_back_rollup(_titles(spark, data_dir), _credits(spark, data_dir))
    return out.select("id", "title", "actors", "characters", "actor_roles")


def blank_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-source text columns with missing-value spellings blanked."""
    return docs.blank_null_tokens(_titles(spark, data_dir)).select("id", "title", "type", "description", "genres")


def fill_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release years and runtimes as integers, -1 when missing."""
    return docs.fill_sentinels(_titles(spark, data_dir)).select("id", "release_year", "runtime")


def clean_list_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre list literals as plain comma text."""
    return docs.clean_genres(_titles(spark, data_dir)).select("id", "genres")


def truncate_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five actors and characters of each rolled-up title."""
    return docs.truncate_lists(docs.rollup_credits(_credits(spark, data_dir))).select("id", "actors", "characters")


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-source titles with title, genres, description and actors present."""
    cleaned = docs.cleaned_documents(_titles(spark, data_dir), _credits(spark, data_dir),
                                     blank_columns=("title", "genres", "description"))
    return docs.filter_complete(cleaned).select("id", "title", "genres", "description", "actors")


def render_page_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searchable page text of every second-source title."""
    return docs.render_page_content(_titles(spark, data_dir), _credits(spark, data_dir))


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit columns under their document names."""
    return cat.select_rename(_credits(spark, data_dir))


def chunk_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-source descriptions split into overlapping chunks under the title."""
    return docs.chunk_descriptions(_titles(spark, data_dir).select("id", "title", "description"))


def chunk_title_documents_of(catalog: DataFrame) -> DataFrame:
    """Chunks of each described catalog title under its structured header."""
    header = cat.structured_header(catalog)
    return docs.chunk_rows(catalog, "tconst", header, "description")


