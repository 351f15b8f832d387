"""Predefined queries that run the source review on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.plans.films.reconcile import clean_and_join_sources
from reelsmith.plans.infoboxes.cleaning import extract_infobox_fields
from reelsmith.plans.review import profiles
from reelsmith.plans.review.report import write_review_report
from reelsmith.sources.tables import MAIN_SOURCES, read_table, read_tables
from reelsmith.workspace import create_scratch_folder


def source_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every profile and comparison of the three sources, and return the row count of each section."""
    return write_review_report(
        *read_tables(spark, data_dir, *MAIN_SOURCES),
        create_scratch_folder(spark, "review"),
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the film job."""
    infoboxes, catalog, ratings = read_tables(spark, data_dir, *MAIN_SOURCES)
    rating_counts = profiles.count_by_rating(ratings)
    return profiles.count_rows_by_stage(
        extract_infobox_fields(infoboxes),
        catalog,
        clean_and_join_sources(infoboxes, catalog),
        rating_counts,
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and null count of every catalog and ratings column."""
    return profiles.profile_csv_schemas(
        *read_tables(spark, data_dir, "film_catalog", "ratings")
    )


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the catalog's ``adult``, ``video`` and ``original_language`` columns."""
    infoboxes, catalog = read_tables(spark, data_dir, "infoboxes", "film_catalog")
    return profiles.count_flags_and_languages(
        catalog, clean_and_join_sources(infoboxes, catalog)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the ratings and the numeric catalog columns."""
    catalog, ratings = read_tables(spark, data_dir, "film_catalog", "ratings")
    return profiles.describe_numeric_columns(catalog, profiles.count_by_rating(ratings))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all ratings with ten equal-width bins."""
    return profiles.compute_rating_histogram(
        profiles.count_by_rating(read_table(spark, data_dir, "ratings"))
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the numeric ratings and catalog columns, with a bounded rank error."""
    return profiles.estimate_quartiles(
        *read_tables(spark, data_dir, "film_catalog", "ratings")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for all three sources, to identify constant, categorical and key columns."""
    infoboxes, catalog, ratings = read_tables(spark, data_dir, *MAIN_SOURCES)
    return profiles.estimate_cardinalities(infoboxes, catalog, ratings)
