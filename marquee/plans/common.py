"""Shared inputs of the jobs: every job reads the landed tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as cat
from marquee.operators import enrich, index
from marquee.session import scratch_path
from marquee.sources.tables import load, load_dump, persist_and_reload

KEYS = ["conv_id", "turn"]


def _only(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``df`` restricted to titles in ``ids`` (one ``tconst`` column), if given."""
    return df if ids is None else df.join(ids, "tconst", "left_semi")


def wide_catalog(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """The wide catalog (with ``line_no``) built from the three title dumps.

    ``ids`` (a ``tconst`` column) limits it to those titles; the restriction
    is applied to every dump before the pivot and the joins, so only the
    credits of those titles are aggregated.
    """
    return cat.build_wide_catalog(_only(load_dump(spark, data_dir, "title_basics"), ids),
                                  _only(load_dump(spark, data_dir, "title_ratings"), ids),
                                  _only(load_dump(spark, data_dir, "title_principals"), ids))


def described_catalog(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """The wide catalog with descriptions backfilled from landed overviews."""
    return enrich.backfill_descriptions(wide_catalog(spark, data_dir, ids),
                                        _only(load(spark, data_dir, "overview_responses"), ids))


def current_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current vector index: last valid write per id of the upsert log."""
    return index.upsert_vectors(load(spark, data_dir, "title_vectors"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the session's scratch folder and read it back."""
    return persist_and_reload(df, scratch_path(df.sparkSession, name))
