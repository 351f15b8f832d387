"""Streaming sinks for infoboxes and catalog updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.casts import parse_flag
from reelsmith.operators.casting import cast_lenient
from reelsmith.operators.grouping import dedup_keep_first
from reelsmith.plans.catalog.cleaning import CATALOG_TYPES
from reelsmith.plans.catalog.updates import (
    QUARANTINE_TABLE,
    is_valid_update,
    update_ordering_key,
)
from reelsmith.plans.infoboxes.cleaning import clean_infoboxes
from reelsmith.sources.snapshots import BucketUpdate
from reelsmith.sources.targets import append_once
from reelsmith.streaming.sinks import IncrementalTableSink, format_batch_name
from reelsmith.workspace import checkpoint

STATE_COLUMNS = (
    "update_no",
    "changed_at",
    "imdb_id",
    "title",
    "budget",
    "revenue",
    "popularity",
    "is_adult",
)


class CleanInfoboxesSink(IncrementalTableSink):
    """Maintains one typed row per film, keeping the record with the lowest ``pos`` across all batches."""

    KEYS = {"rows": "imdb_id"}

    def merge(self, batch_df: DataFrame, batch_no: int) -> dict[str, BucketUpdate]:
        cleaned_df = checkpoint(clean_infoboxes(batch_df))
        buckets = self.store.touched("rows", cleaned_df)
        return {
            "rows": buckets.holding(
                dedup_keep_first(
                    buckets.rows.unionByName(cleaned_df), ["imdb_id"], ["pos"]
                )
            )
        }


class CatalogStateSink(IncrementalTableSink):
    """Maintains each film's latest state and distinct update count. Invalid updates are quarantined."""

    KEYS = {"rows": "kaggle_id", "seen": "update_no div 65536"}

    def merge(self, batch_df: DataFrame, batch_no: int) -> dict[str, BucketUpdate]:
        new_df, seen_buckets = self.unseen(batch_df, ["update_no"])
        append_once(
            new_df.filter(~is_valid_update()),
            self.side_tables,
            QUARANTINE_TABLE,
            format_batch_name(batch_no),
        )

        updates_df = (
            cast_lenient(new_df.filter(is_valid_update()), CATALOG_TYPES)
            .withColumn("is_adult", parse_flag(F.col("adult")))
            .select(
                F.col("id").alias("kaggle_id"),
                *STATE_COLUMNS,
                F.lit(1).alias("n_updates"),
            )
        )
        buckets = self.store.touched("rows", updates_df)
        merged_df = (
            buckets.rows.unionByName(updates_df)
            .groupBy("kaggle_id")
            .agg(
                F.max_by(F.struct(*STATE_COLUMNS), update_ordering_key()).alias(
                    "newest"
                ),
                F.sum("n_updates").alias("n_updates"),
            )
            .select("kaggle_id", "newest.*", "n_updates")
        )
        return {"rows": buckets.holding(merged_df), "seen": seen_buckets}
