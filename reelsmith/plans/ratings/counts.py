"""Aggregate ratings to one row per film, or per user and film.

Ratings are skewed: one film can account for a large share of all rows. Each job here does a map-side partial
aggregation first, and other jobs join to these results instead of to the raw ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions.dates import epoch_day, from_epoch_seconds, is_since_epoch
from reelsmith.operators.columns import prefix_columns
from reelsmith.operators.grouping import pivot_counts, pivot_label
from reelsmith.operators.joins import left_enrich

HALF_STARS = tuple(half_stars / 2 for half_stars in range(1, 11))
COUNT_COLUMNS = tuple(f"rating_{pivot_label(value)}" for value in HALF_STARS)


def is_half_star() -> Column:
    return F.col("rating").isin(*HALF_STARS)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and film ids and a rating on the half-star scale."""
    return ratings.filter(
        F.isnotnull("user_id") & F.isnotnull("movie_id") & is_half_star()
    )


def with_rating_times(ratings: DataFrame) -> DataFrame:
    """Replace ``epoch_s`` with ``rated_at``, a UTC timestamp without time zone."""
    return ratings.withColumn("rated_at", from_epoch_seconds(F.col("epoch_s"))).drop(
        "epoch_s"
    )


def compute_rating_counts(ratings: DataFrame) -> DataFrame:
    """Count each film's ratings with a non-null user, in one column per half-star value and one for all others."""
    counts = pivot_counts(
        ratings, "movie_id", "rating", "user_id", HALF_STARS, other="other"
    )
    return prefix_columns(counts, "rating_", exclude=["movie_id"])


def merge_counts(counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Sum two outputs of :func:`compute_rating_counts` per film."""
    sums = [F.sum(name).alias(name) for name in counts.columns if name != "movie_id"]
    return counts.unionByName(new_counts).groupBy("movie_id").agg(*sums)


def join_rating_counts(
    films: DataFrame, counts: DataFrame, key: str = "kaggle_id"
) -> DataFrame:
    """Left join the half-star columns of :func:`compute_rating_counts` to the films, with zeros for unrated films."""
    return left_enrich(
        films, counts.select("movie_id", *COUNT_COLUMNS), key, "movie_id", fill=0
    )


def build_movies_with_ratings(
    films: DataFrame, ratings: DataFrame, key: str = "kaggle_id"
) -> DataFrame:
    """Return each film with its rating counts per half-star value."""
    return join_rating_counts(films, compute_rating_counts(ratings), key)


def compute_rating_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per film. Unlike means, these are additive across films."""
    totals = [F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")]
    return filter_valid_ratings(ratings).groupBy("movie_id").agg(*totals)


def pooled_rating_aggregates() -> list[Column]:
    """Return aggregates that roll up :func:`compute_rating_totals` into ``n_ratings`` and ``mean_rating``."""
    n_ratings = F.zeroifnull(F.sum("n_ratings"))
    return [
        n_ratings.alias("n_ratings"),
        F.try_divide(F.sum("rating_sum"), n_ratings).alias("mean_rating"),
    ]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and film, breaking ties by highest rating."""
    return (
        ratings.dropna(subset=["user_id", "movie_id", "rating"])
        .groupBy("user_id", "movie_id")
        .agg(
            F.max(F.struct("epoch_s", "rating")).alias("latest"),
            F.count("*").alias("n_rows"),
        )
        .select("user_id", "movie_id", "latest.rating", "latest.epoch_s", "n_rows")
    )


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Aggregate each film's ratings by UTC month, with running totals. Window size is bounded by the month count."""
    monthly_totals = (
        filter_valid_ratings(ratings)
        .filter(is_since_epoch(F.col("epoch_s")))
        .groupBy(
            "movie_id",
            F.trunc(epoch_day(F.col("epoch_s")), "month").alias("month_start"),
        )
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )
    running_window = (
        Window.partitionBy("movie_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_count = F.sum("n_ratings").over(running_window)
    return monthly_totals.select(
        "movie_id",
        "month_start",
        "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"),
        running_count.alias("n_so_far"),
        (F.sum("rating_sum").over(running_window) / running_count).alias("mean_so_far"),
    )
