"""Entry points for the streaming jobs. Each replays a source table with one restart and returns the result."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.functions.dates import epoch_day
from reelsmith.operators.profiling import value_or_null
from reelsmith.plans.films.queries import reconcile_films
from reelsmith.plans.ratings.files import RATINGS_TABLE
from reelsmith.sources.tables import read_table
from reelsmith.sources.targets import create_scratch_target
from reelsmith.streaming.feeds import replay
from reelsmith.streaming.films import CatalogStateSink, CleanInfoboxesSink
from reelsmith.streaming.ratings import (
    DailyRatingsSink,
    FilmRatingCountsSink,
    RatingsLoader,
)
from reelsmith.streaming.sinks import IncrementalTableSink
from reelsmith.workspace import create_scratch_folder


def _replay_table(
    df: DataFrame, sink_cls: Callable[[SparkSession, str], IncrementalTableSink]
) -> DataFrame:
    sink_factory = partial(
        sink_cls, df.sparkSession, create_scratch_folder(df.sparkSession, "stream")
    )
    replay(df, sink_factory)
    return sink_factory().read()


def stream_append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings into a target table and summarize the loaded rows by year."""
    ratings_df = read_table(spark, data_dir, "ratings")
    target = create_scratch_target(spark)
    replay(ratings_df, lambda: RatingsLoader(target))
    is_complete = F.least(
        *[F.isnotnull(value_or_null(field)) for field in ratings_df.schema]
    )
    return (
        target.read(RATINGS_TABLE, ratings_df.schema)
        .groupBy(F.year(epoch_day(F.col("epoch_s"))).alias("rating_year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_complete).alias("n_complete"),
            F.min("epoch_s").alias("min_epoch_s"),
            F.max("epoch_s").alias("max_epoch_s"),
        )
    )


def stream_film_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ratings and return each film's count per rating value."""
    films_df = reconcile_films(spark, data_dir)
    return _replay_table(
        read_table(spark, data_dir, "ratings"),
        partial(FilmRatingCountsSink, films=films_df),
    )


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ratings and return the daily count and mean, dropping duplicates and including all late rows."""
    return _replay_table(read_table(spark, data_dir, "ratings"), DailyRatingsSink).drop(
        "rating_sum"
    )


def stream_clean_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream infobox records and return one typed row per film."""
    return _replay_table(read_table(spark, data_dir, "infoboxes"), CleanInfoboxesSink)


def stream_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream catalog updates and return each film's latest state, handling duplicate, late and corrupt updates."""
    return _replay_table(
        read_table(spark, data_dir, "catalog_updates"), CatalogStateSink
    )
