"""Titles for each user, by the vectors of the titles that they asked about."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.search import rank_candidates, tiled_topk


def shown_titles(found: DataFrame, sessions: DataFrame) -> DataFrame:
    """``(owner, id, liked)``: every title that a user's questions found, once.

    ``liked`` titles were found by a question about a specific title.  Hits are
    reduced to one row per conversation and title before they meet the owners.
    """
    hits = found.select("conv_id", "is_specific", F.explode("hit_ids").alias("id"))
    per_conversation = hits.groupBy("conv_id", "id").agg(F.max("is_specific").alias("liked"))
    return per_conversation.join(sessions, "conv_id").groupBy("owner", "id").agg(F.max("liked").alias("liked"))


def _sum_by_owner(owners: pd.Series, vectors: np.ndarray) -> pd.DataFrame:
    at, names = pd.factorize(owners)
    total = np.zeros((len(names), vectors.shape[1]))
    np.add.at(total, at, vectors)
    return pd.DataFrame({"owner": names, "profile": list(total)})


def owner_profiles(shown: DataFrame, index: DataFrame) -> DataFrame:
    """``(owner, profile)``: the sum of the liked titles' vectors, each scaled to length 1.

    Vectors are summed within each batch before the shuffle, so a user with very
    many titles reaches the last task as a few partial sums.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["embedding"]).astype(np.float64)
                yield _sum_by_owner(batch["owner"], vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    schema = "owner string, profile array<double>"
    liked = shown.where("liked").join(index, "id").select("owner", "embedding")
    return liked.mapInPandas(partial, schema).groupBy("owner").applyInPandas(
        lambda own: _sum_by_owner(own["owner"], np.stack(own["profile"])), schema)


def recommend_titles(shown: DataFrame, index: DataFrame, k: int = 4, min_score: float = 0.1, **tiles) -> DataFrame:
    """``(owner, rank, id, score)``: the ``k`` titles closest to each user's profile that they haven't been shown.

    Titles of a lower cosine similarity than ``min_score`` are left out, and a
    user without liked titles gets no rows.
    """
    near = tiled_topk(owner_profiles(shown, index), index, k, ["owner"], query_vec="profile", skip=shown.select("owner", "id"), **tiles)
    ranked = rank_candidates(near.where(F.col("score") >= min_score), ["owner"], k)
    return ranked.select("owner", F.col("rank").cast("int"), "id", "score")
