"""Sketch-based estimates over the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.sketches import (
    find_frequent_items,
    deterministic_approx_distinct,
)
from reelsmith.plans.ratings.counts import is_half_star


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return each film's exact row count (``n_rows``) and approximate distinct user count (``approx_users``)."""
    return (
        ratings.dropna(subset=["user_id", "movie_id"])
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            deterministic_approx_distinct(F.col("user_id")).alias("approx_users"),
        )
    )


def find_frequent_values(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the users, films and half-star values that account for at least ``min_share`` of the ratings."""
    columns = {
        "user_id": F.col("user_id"),
        "movie_id": F.col("movie_id"),
        "rating": F.when(is_half_star(), F.col("rating")),
    }
    return find_frequent_items(ratings, columns, min_share)
