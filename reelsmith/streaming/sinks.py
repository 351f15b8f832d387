"""Base class for streaming sinks that incrementally maintain a table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from reelsmith.sources.snapshots import BUCKET_BYTES, BucketUpdate, SnapshotStore
from reelsmith.sources.targets import FolderTarget
from reelsmith.workspace import checkpoint


def format_batch_name(batch_no: int) -> str:
    return f"batch-{batch_no:010d}"


class IncrementalTableSink(ABC):
    """A sink that merges each micro-batch into a stored table exactly once.

    Batch n produces version n + 1, so the table version shows whether a redelivered batch has already been
    committed. Late rows must never be dropped, which rules out a watermark. State is therefore kept in tables
    under ``folder`` instead of the executors' state store. Each batch reads and rewrites only the buckets of
    those tables that its keys hash to.
    """

    # Bucket key expression for each stored table: ``rows``, plus ``seen`` if the sink must detect duplicates.
    KEYS: ClassVar[dict[str, str]]

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self.store = SnapshotStore(
            spark, f"{folder}/current", self.KEYS, bucket_bytes=bucket_bytes
        )
        self.side_tables = FolderTarget(spark, folder)

    def __call__(self, batch_df: DataFrame, batch_no: int) -> None:
        version = self.store.version()
        if version not in (batch_no, batch_no + 1):
            raise RuntimeError(
                f"batch {batch_no} does not follow version {version}: the progress is another table's"
            )
        if version == batch_no:
            self.store.publish(version + 1, **self.merge(batch_df, batch_no))

    def read(self) -> DataFrame:
        return self.store.read("rows")

    @abstractmethod
    def merge(
        self, batch_df: DataFrame, batch_no: int
    ) -> dict[str, DataFrame | BucketUpdate]:
        """Merge the batch with the stored state and return the updates to publish, keyed by table name."""

    def unseen(self, df: DataFrame, keys: list[str]) -> tuple[DataFrame, BucketUpdate]:
        """Deduplicate ``df`` on ``keys`` across batches. Return the new rows and the updated ``seen`` buckets."""
        seen_buckets = self.store.touched("seen", df.select(*keys))
        new_df = checkpoint(
            df.dropDuplicates(keys).join(seen_buckets.rows, keys, "left_anti")
        )
        return new_df, seen_buckets.holding(
            seen_buckets.rows.unionByName(new_df.select(*keys))
        )
