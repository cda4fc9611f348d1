"""Landed Parquet tables: one folder holds one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one landed table; column pruning and filters reach the scan.

    With ``schema`` the table is read with that declared schema instead of
    the one stored in the files.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def load_dump(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed dump table read with its declared all-text schema."""
    from marquee.sources.schemas import LANDED_DUMPS
    return load(spark, data_dir, name, LANDED_DUMPS[name])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet table.  The default refuses to replace an existing path."""
    df.write.mode(mode).parquet(path)


def persist_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table and return a DataFrame reading it back.

    Used wherever a result must be fixed before it is used twice (generated
    answers, ordinal assignments): the reread cuts lineage, so a retried task
    cannot produce a different value than the one already consumed.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
