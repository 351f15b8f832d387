"""Streaming sinks for ratings."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.functions.dates import epoch_day, is_since_epoch
from reelsmith.operators.shaping import create_single_row_df
from reelsmith.plans.ratings.counts import (
    COUNT_COLUMNS,
    build_movies_with_ratings,
    filter_valid_ratings,
)
from reelsmith.plans.ratings.files import RATINGS_TABLE
from reelsmith.sources.snapshots import BUCKET_BYTES, BucketUpdate
from reelsmith.sources.targets import Target, append_once
from reelsmith.streaming.sinks import IncrementalTableSink, format_batch_name
from reelsmith.workspace import ScratchScope

BATCH_LOG_TABLE = "loaded_batches"
COUNTED_TABLE = "counted_ratings"

# Bounds the broadcast size. Hours about 30 years apart share a slot, which only adds candidates to the exact dedup.
_SLOTS_PER_HOUR = 2**18


class RatingsLoader:
    """Appends every row to ``ratings`` exactly once, and logs each batch's size and duration to ``loaded_batches``.

    Batches are identified by ``stream_name`` and batch number, so each checkpoint location needs a unique name.
    """

    def __init__(self, target: Target, stream_name: str = "stream"):
        self._target = target
        self._feed = stream_name

    def __call__(self, batch_df: DataFrame, batch_no: int) -> None:
        start_time = time.monotonic()
        part = f"{self._feed}-{format_batch_name(batch_no)}"
        report = append_once(batch_df, self._target, RATINGS_TABLE, part)
        log_entry_df = create_single_row_df(
            batch_df.sparkSession,
            batch_no=F.lit(batch_no).cast("bigint"),
            rows_loaded=F.lit(report.rows_loaded if report else batch_df.count()).cast(
                "bigint"
            ),
            elapsed_s=F.lit(time.monotonic() - start_time),
        )
        append_once(log_entry_df, self._target, BATCH_LOG_TABLE, part)


class FilmRatingCountsSink(IncrementalTableSink):
    """Maintains each film's count per half-star rating value. ``films`` is read only for the first batch."""

    KEYS = {"rows": "kaggle_id"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        films: DataFrame,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, folder, bucket_bytes)
        self._films = films.select("imdb_id", "kaggle_id").distinct()

    def merge(
        self, batch_df: DataFrame, batch_no: int
    ) -> dict[str, DataFrame | BucketUpdate]:
        if not batch_no:
            return {"rows": build_movies_with_ratings(self._films, batch_df)}
        buckets = self.store.touched(
            "rows", batch_df.select(F.col("movie_id").alias("kaggle_id"))
        )
        previous_df = buckets.rows.select(
            *self._films.columns, F.struct(*COUNT_COLUMNS).alias("before")
        )
        totals = [
            (F.col("before")[name] + F.col(name)).alias(name) for name in COUNT_COLUMNS
        ]
        return {
            "rows": buckets.holding(
                build_movies_with_ratings(previous_df, batch_df).select(
                    *self._films.columns, *totals
                )
            )
        }


class DailyRatingsSink(IncrementalTableSink):
    """Maintains the count and mean of distinct valid ratings per UTC day, including arbitrarily late data.

    Each batch writes its new ratings as an immutable part of ``counted_ratings``. ``seen`` indexes each part's
    timestamp range per hour, so a batch is deduplicated only against earlier ratings in hours where the ranges overlap.
    """

    KEYS = {"rows": "rating_day", "seen": "hour"}

    def merge(self, batch_df: DataFrame, batch_no: int) -> dict[str, BucketUpdate]:
        valid_df = filter_valid_ratings(batch_df).filter(
            is_since_epoch(F.col("epoch_s"))
        )
        part = format_batch_name(batch_no)
        with ScratchScope(batch_df.sparkSession) as scratch:
            flagged_df = valid_df.withColumn("is_new", F.lit(True))
            if batch_no:
                flagged_df = flagged_df.unionByName(
                    self._counted_beside(valid_df, scratch).withColumn(
                        "is_new", F.lit(False)
                    )
                )
            deduped_df = flagged_df.groupBy(*valid_df.columns).agg(
                F.every("is_new").alias("is_new")
            )
            append_once(
                deduped_df.filter("is_new").drop("is_new"),
                self.side_tables,
                COUNTED_TABLE,
                part,
            )
        new_df = self.side_tables.read_parts(COUNTED_TABLE, [part], valid_df.schema)
        ranges_df = _get_hourly_ranges(new_df).withColumn("part", F.lit(part))
        seen_buckets = self.store.touched("seen", ranges_df)
        increments_df = new_df.select(
            epoch_day(F.col("epoch_s")).alias("rating_day"),
            F.lit(1).alias("n_ratings"),
            F.col("rating").alias("rating_sum"),
        )
        buckets = self.store.touched("rows", increments_df)
        daily_df = (
            increments_df.unionByName(buckets.rows.select(*increments_df.columns))
            .groupBy("rating_day")
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                F.sum("rating_sum").alias("rating_sum"),
            )
            .withColumn("mean_rating", F.col("rating_sum") / F.col("n_ratings"))
        )
        return {
            "rows": buckets.holding(daily_df),
            "seen": seen_buckets.holding(seen_buckets.rows.unionByName(ranges_df)),
        }

    def _counted_beside(
        self, ratings_df: DataFrame, scratch: ScratchScope
    ) -> DataFrame:
        """Return previously counted ratings from the hours in which ``ratings_df`` could contain duplicates."""
        ranges_df = scratch.table(
            _get_hourly_ranges(ratings_df).toDF("hour", "from_s", "to_s")
        )
        joined_df = self.store.touched("seen", ranges_df).rows.join(ranges_df, "hour")
        ranges_overlap = (F.col("from_s") <= F.col("last_s")) & (
            F.col("first_s") <= F.col("to_s")
        )
        overlaps_df = scratch.table(
            joined_df.filter(ranges_overlap).select("hour", "part")
        )
        parts = [part for (part,) in overlaps_df.select("part").distinct().collect()]
        counted_df = self.side_tables.read_parts(
            COUNTED_TABLE, parts, ratings_df.schema
        )
        slots_df = overlaps_df.select(
            (F.col("hour") % _SLOTS_PER_HOUR).alias("slot")
        ).distinct()
        return counted_df.join(
            F.broadcast(slots_df),
            _epoch_hour() % _SLOTS_PER_HOUR == F.col("slot"),
            "left_semi",
        )


def _epoch_hour() -> Column:
    return F.expr("epoch_s div 3600")


def _get_hourly_ranges(ratings_df: DataFrame) -> DataFrame:
    bounds = [F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s")]
    return ratings_df.groupBy(_epoch_hour().alias("hour")).agg(*bounds)
