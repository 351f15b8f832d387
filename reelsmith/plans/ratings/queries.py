"""Predefined queries that run the ratings jobs on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.operators.grouping import group_count
from reelsmith.plans.ratings import counts, estimates, files
from reelsmith.sources.deliveries import unpack_delivery, unpack_files
from reelsmith.sources.tables import read_table
from reelsmith.sources.targets import create_scratch_target, write_table
from reelsmith.workspace import create_scratch_folder


def convert_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with epoch seconds converted to timestamps."""
    return counts.with_rating_times(read_table(spark, data_dir, "ratings"))


def rating_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ratings to one row per rated film, with a count column per rating value."""
    return counts.compute_rating_counts(read_table(spark, data_dir, "ratings"))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by film and rating value. Each value outside the half-star scale gets its own count."""
    return group_count(
        read_table(spark, data_dir, "ratings"),
        ["movie_id", "rating"],
        "user_id",
        "n_ratings",
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and film."""
    return counts.latest_ratings(read_table(spark, data_dir, "ratings"))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by film and month, with running totals."""
    return counts.compute_monthly_trend(read_table(spark, data_dir, "ratings"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each film."""
    return estimates.estimate_distinct_raters(read_table(spark, data_dir, "ratings"))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users, films and rating values in the ratings."""
    return estimates.find_frequent_values(read_table(spark, data_dir, "ratings"))


def append_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings table, append the delivered files to it, and return the resulting table."""
    target = create_scratch_target(spark)
    ratings = read_table(spark, data_dir, "ratings")
    write_table(ratings, target, files.RATINGS_TABLE)
    files.append_ratings(
        spark, unpack_delivery(spark, data_dir, "rating_files"), target
    )
    return target.read(files.RATINGS_TABLE, ratings.schema)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered rating files and return an audit of the rows loaded per file."""
    folder = unpack_delivery(spark, data_dir, "rating_files")
    return files.append_with_audit(
        spark,
        folder,
        read_table(spark, data_dir, "rating_files"),
        create_scratch_target(spark),
    )


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the delivered rating files and return the rejected lines with their errors."""
    folder = unpack_delivery(spark, data_dir, "rating_files")
    return files.append_with_validation(
        spark, folder, create_scratch_target(spark)
    ).drop("file_name")


def merge_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial counts, then merge the rating files incrementally in two batches."""
    incremental_counts = files.IncrementalRatingCounts(
        spark, create_scratch_folder(spark, "counts")
    )
    incremental_counts.start(read_table(spark, data_dir, "ratings"))
    files_df = read_table(spark, data_dir, "rating_files")
    is_first_batch = F.col("file_no") <= files_df.agg(F.avg("file_no")).first()[0]
    landing_dir = create_scratch_folder(spark, "inbox")
    for batch_df in (files_df.filter(is_first_batch), files_df.filter(~is_first_batch)):
        unpack_files(batch_df, landing_dir, "csv")
        incremental_counts.merge(landing_dir)
    return incremental_counts.read()
