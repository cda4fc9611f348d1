"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, of every id in links ``a``, ``b``.

    Each round hangs the larger neighbours of every id, and then the smaller
    ones, on the smallest id around it, until only stars are left.  The rounds
    grow with the logarithm of the longest chain.  Every round is written to the
    shared folder, so a lost executor costs only the current one.
    """
    def around(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(around(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        # now each a has only smaller neighbours
        smaller = larger.join(around(larger), "a")
        edges = materialize(smaller.select("a", F.col("least").alias("b"))
                            .unionByName(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .distinct(), "links")
