"""Enrichment jobs: detail fields, description backfill and description chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import enrich
from marquee.plans.common import described_catalog, materialize, wide_catalog
from marquee.plans.document_jobs import chunk_title_documents_of
from marquee.sources.tables import load


def parse_details_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detail response parsed into its success flag and ten fields."""
    return enrich.parse_details_json(load(spark, data_dir, "detail_responses"))


def parse_overview_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description response's first movie overview, when it has one."""
    return enrich.parse_overview_json(load(spark, data_dir, "overview_responses"))


def enrich_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched catalog; return the title id and the ten detail columns."""
    enriched = enrich.enrich_details(wide_catalog(spark, data_dir), load(spark, data_dir, "detail_responses"))
    out = materialize(enriched, "enriched_catalog")
    return out.select("tconst", *[c for c in out.columns if c.startswith("detail_")])


def backfill_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backfilled catalog (all columns); return title id and description."""
    out = materialize(described_catalog(spark, data_dir), "described_catalog")
    return out.select("tconst", "description")


def select_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles still without a description after the backfill."""
    return enrich.select_missing(described_catalog(spark, data_dir)).select("tconst", "primaryTitle")


def chunk_title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the description chunks of the described catalog."""
    return materialize(chunk_title_documents_of(described_catalog(spark, data_dir)), "title_chunks")
