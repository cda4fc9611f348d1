"""A vector index on disk that grows by loads and keeps texts and metadata beside the vectors.

Each load is a folder of Parquet files with only the rows that it adds, changes or
removes, so its cost follows the change and not the size of the index.  The current
row of a key is that of the latest load that has it.  After some loads the current
rows are written together, and reading starts from there.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.embed import DEFAULT_DIM, Encoder, embed

#: Loads that are read together at most.
MOST_LOADS = 10


class VectorTable:
    """The index under ``path``, whose rows are told apart by the columns ``keys``.

    Columns: the keys, ``text``, ``metadata`` (a struct), ``embedding``, and
    ``text_print`` and ``metadata_print``, which tell whether a row has changed.
    Only one writer may work on a table at a time.  A load that fails leaves a
    folder that no reader looks at.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, keys

    def _folders(self, finished: bool = True) -> list[tuple[int, str]]:
        """Number and name of each load in order."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
        done = [n for n in names if not finished
                or files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{n}/_SUCCESS"))]
        return sorted((int(n.partition("-")[0]), n) for n in done)

    def _recent(self) -> list[tuple[int, str]]:
        """Loads that make up the current rows: the last whole one and those after it."""
        loads = self._folders()
        return loads[max([k for k, (_, name) in enumerate(loads) if name.endswith("-whole")], default=0):]

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        number = max([n for n, _ in self._folders(finished=False)], default=0) + 1
        folder = os.path.join(self.path, f"{number:08d}-{kind}")
        rows.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def current(self) -> DataFrame | None:
        """The row of each key; None before the first load."""
        parts = [self.spark.read.parquet(os.path.join(self.path, name)).withColumn("_load", F.lit(n)) for n, name in self._recent()]
        if not parts:
            return None
        rows, later = parts[0], parts[1:]
        if later:
            changed = reduce(DataFrame.unionByName, later)
            last = changed.groupBy(*self.keys).agg(F.max("_load").alias("_load"))
            rows = rows.join(last, self.keys, "left_anti").unionByName(changed.join(last, [*self.keys, "_load"], "left_semi"))
        return rows.where("change <> 'removed'").drop("change", "_load")

    def sync(self, wanted: DataFrame, encoder: Encoder | None = None, dim: int = DEFAULT_DIM) -> DataFrame:
        """Make the index equal to ``wanted``: one row per key with its ``text``; other columns are metadata.

        Rows without a text are left out.
        Returns the rows that differ, with ``change``: 'added', 'removed', 'text'
        or 'metadata' (same text, another field differs).  Only added rows and
        changed texts are embedded; they are written before they are returned.
        """
        if len(self._recent()) >= MOST_LOADS:
            self._write(self.current().withColumn("change", F.lit("kept")), "whole")
        fields = [c for c in wanted.columns if c not in (*self.keys, "text")]
        metadata = F.struct(*(F.col(c) for c in fields)) if fields else F.struct(F.lit(None).cast("string").alias("none"))
        new = wanted.where("text is not null").select(*self.keys, "text", metadata.alias("metadata")).withColumns(
            {"text_print": F.md5("text"), "metadata_print": F.md5(F.to_json("metadata"))})
        old = self.current()
        if old is None:
            old = new.withColumn("embedding", F.lit(None).cast("array<float>")).limit(0)
        prints = old.select(*self.keys, F.col("text_print").alias("_text"), F.col("metadata_print").alias("_metadata"))
        change = (F.when(F.col("_text").isNull(), "added").when(F.col("text_print").isNull(), "removed")
                  .when(F.col("_text") != F.col("text_print"), "text").when(F.col("_metadata") != F.col("metadata_print"), "metadata"))
        differs = new.join(prints, self.keys, "full_outer").withColumn("change", change).where("change is not null").drop("_text", "_metadata")
        fresh = differs.where("change in ('added', 'text')").withColumn("embedding", embed("text", encoder, dim))
        same = differs.where("change in ('removed', 'metadata')").join(old.select(*self.keys, "embedding"), self.keys)
        return self._write(fresh.unionByName(same), "changes")
