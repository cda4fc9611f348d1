"""Joins that stay balanced when a few keys carry a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_rows: int, rows_per_bucket: int, max_keys: int = 256,
             max_buckets: int = 4096) -> DataFrame:
    """Keys with at least ``min_rows`` rows (at most ``max_keys`` of the heaviest),
    each with ``_nb``: how many buckets its rows are spread over.

    The count is a partial aggregate (one row per key per task before the
    shuffle).  The result has at most ``max_keys`` rows, so it is safe to
    broadcast; keys beyond it are still joined exactly, only unsalted.
    """
    buckets = F.least(F.lit(max_buckets), F.greatest(F.lit(2), F.ceil(F.col("count") / F.lit(rows_per_bucket))))
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= min_rows)
            .orderBy(F.col("count").desc(), F.col(key))
            .limit(max_keys)
            .select(key, buckets.cast("int").alias("_nb")))


def salted_left_join(left: DataFrame, right: DataFrame, key: str, min_hot_rows: int = 100_000,
                     rows_per_bucket: int = 50_000, max_hot_keys: int = 256) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` with hot keys spread over buckets.

    Rows of a hot key on the left get a bucket from a hash of their own
    content (stable across task retries); the key's right rows are
    replicated once per bucket.  A key's bucket count grows with its row
    count, so no task receives more than about ``rows_per_bucket`` rows of
    one key; only hot keys are replicated.
    """
    hot = F.broadcast(hot_keys(left, key, min_hot_rows, rows_per_bucket, max_hot_keys))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.col("_nb"))
    left_s = (left.join(hot, key, "left")
              .withColumn("_salt", F.when(F.col("_nb").isNotNull(), salt).otherwise(F.lit(0)).cast("int"))
              .drop("_nb"))
    right_s = (right.join(hot, key, "left")
               .withColumn("_salt", F.explode(F.when(F.col("_nb").isNotNull(),
                                                     F.sequence(F.lit(0), F.col("_nb") - 1))
                                              .otherwise(F.array(F.lit(0)))))
               .drop("_nb"))
    return left_s.join(right_s, [key, "_salt"], "left").drop("_salt")
