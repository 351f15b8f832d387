"""Film and rating aggregates by genre, year and director. Ratings are always aggregated per film before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.grouping import dedup_keep_first, top_per_group
from reelsmith.operators.joins import left_enrich, lookup
from reelsmith.plans.catalog.lists import extract_entry_names
from reelsmith.plans.catalog.updates import deduplicate_catalog
from reelsmith.plans.films.reconcile import reconcile_pairs
from reelsmith.plans.insights.credits import extract_credited_names
from reelsmith.plans.ratings.counts import (
    pooled_rating_aggregates,
    compute_rating_totals,
)


def genre_year_ratings(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate film counts and ratings by genre and release year. Rows with a null year are genre subtotals."""
    films = (
        deduplicate_catalog(catalog)
        .filter(F.isnotnull("release_date"))
        .select(
            "id",
            F.year("release_date").alias("release_year"),
            extract_entry_names(F.col("genres")).alias("genres"),
        )
    )
    return (
        left_enrich(films, compute_rating_totals(ratings), "id", "movie_id")
        .withColumn("genre", F.explode("genres"))
        .groupingSets([["genre", "release_year"], ["genre"]], "genre", "release_year")
        .agg(F.count("*").alias("n_films"), *pooled_rating_aggregates())
    )


def rank_most_rated_by_year(
    films: DataFrame, ratings: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` films by rating count for each release year."""
    film_years = (
        films.select(
            F.year("release_date").alias("release_year"), "imdb_id", "kaggle_id"
        )
        .dropna()
        .distinct()
    )
    rated_films = lookup(
        film_years,
        compute_rating_totals(ratings).withColumnRenamed("movie_id", "kaggle_id"),
        "kaggle_id",
    )
    top_films = top_per_group(
        rated_films,
        ["release_year"],
        [F.desc("n_ratings"), "kaggle_id", "imdb_id"],
        n,
        "rank_no",
    )
    mean_rating = (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating")
    return top_films.select(
        "release_year", "rank_no", "imdb_id", "kaggle_id", "n_ratings", mean_rating
    )


def director_scorecard(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate film count, budget, revenue and ratings by director, after deduplicating films on ``imdb_id``."""
    films = dedup_keep_first(
        reconcile_pairs(pairs, extra=["catalog_pos"]), ["imdb_id"], ["catalog_pos"]
    )
    return (
        left_enrich(films, compute_rating_totals(ratings), "kaggle_id", "movie_id")
        .withColumn("director", F.explode(extract_credited_names(F.col("director"))))
        .groupBy("director")
        .agg(
            F.count("*").alias("n_films"),
            F.sum("budget").alias("total_budget"),
            F.sum("revenue").alias("total_revenue"),
            *pooled_rating_aggregates(),
        )
    )
