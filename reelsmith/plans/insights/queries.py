"""Analytics queries that run against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.plans.films.queries import reconcile_films
from reelsmith.plans.films.reconcile import clean_and_join_sources
from reelsmith.plans.infoboxes.queries import clean_infoboxes
from reelsmith.plans.insights import credits, leaderboards
from reelsmith.sources.tables import read_table, read_tables


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film, role and credited person."""
    return credits.film_credits(clean_infoboxes(spark, data_dir))


def credit_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each person and film in the credits graph."""
    return credits.compute_network_rank(film_credits(spark, data_dir))


def genre_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts and ratings by genre and release year, with a subtotal for each genre."""
    return leaderboards.genre_year_ratings(
        *read_tables(spark, data_dir, "film_catalog", "ratings")
    )


def top_films_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by rating count for each release year."""
    return leaderboards.rank_most_rated_by_year(
        reconcile_films(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, budget, revenue and audience ratings by director."""
    infoboxes, catalog, ratings = read_tables(
        spark, data_dir, "infoboxes", "film_catalog", "ratings"
    )
    return leaderboards.director_scorecard(
        clean_and_join_sources(infoboxes, catalog), ratings
    )
