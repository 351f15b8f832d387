"""Ingest ratings from CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.functions.dates import is_since_epoch
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import ordered_window
from reelsmith.operators.shaping import create_single_row_df
from reelsmith.plans.ratings.counts import (
    merge_counts,
    is_half_star,
    compute_rating_counts,
)
from reelsmith.sources.csv_files import read_plain_csv, split_plain_csv
from reelsmith.sources.deliveries import FILE_ID_COLUMNS
from reelsmith.sources.lines import read_lines
from reelsmith.sources.snapshots import SnapshotStore
from reelsmith.sources.tables import RATING_TYPES
from reelsmith.sources.targets import LoadReport, Target, append_once, write_table
from reelsmith.workspace import materialize

RATINGS_TABLE = "ratings"
AUDIT_TABLE = "load_audit"
QUARANTINE_TABLE = "quarantined_ratings"


def read_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one rating per data line, with nulls for unparseable values. No other validation is applied."""
    return read_plain_csv(spark, folder, RATING_TYPES).select(*RATING_TYPES)


def append_ratings(spark: SparkSession, folder: str, target: Target) -> LoadReport:
    """Append the folder's ratings to the target without reading or rewriting existing rows."""
    return write_table(
        read_rating_files(spark, folder), target, RATINGS_TABLE, mode="append"
    )


def append_with_audit(
    spark: SparkSession, folder: str, manifest: DataFrame, target: Target
) -> DataFrame:
    """Append numbered rating files, then write and return an audit row for each file in the ``manifest``.

    The load is written as one part of the table, named by the audit's ``load_id``, so its files are committed
    together and share one ``elapsed_s``. The per-file counts must sum to the number of rows written to the target.
    """
    load_id = uuid.uuid4().hex
    ratings = read_plain_csv(spark, folder, RATING_TYPES)
    report = append_once(ratings.select(*RATING_TYPES), target, RATINGS_TABLE, load_id)
    counts = materialize(
        ratings.groupBy("file_no").agg(F.count("*").alias("rows_loaded"))
    )
    if (
        n_read := counts.agg(F.sum("rows_loaded")).first()[0] or 0
    ) != report.rows_loaded:
        raise RuntimeError(
            f"load {load_id} stored {report.rows_loaded} rows, but its files hold {n_read}"
        )

    file_counts = manifest.select(*FILE_ID_COLUMNS).join(counts, "file_no", "left")
    rows_loaded = F.zeroifnull("rows_loaded")
    audit = ordered_window(
        file_counts, ["file_no"], running_sums={"rows_after": rows_loaded}
    ).select(
        F.lit(load_id).alias("load_id"),
        *FILE_ID_COLUMNS,
        rows_loaded.alias("rows_loaded"),
        (F.col("rows_after") - rows_loaded).alias("rows_before"),
        "rows_after",
        F.lit(report.elapsed_s).alias("elapsed_s"),
    )
    write_table(audit, target, AUDIT_TABLE, mode="append")
    return (
        target.read(AUDIT_TABLE, audit.schema)
        .filter(F.col("load_id") == load_id)
        .drop("load_id")
    )


def _get_rejection_reason() -> Column:
    return (
        F.when(F.col("line_text") == F.col("first_line"), "header")
        .when(F.size("fields") != len(RATING_TYPES), "field_count")
        .when(F.array_contains("fields", ""), "empty_field")
        .when(F.greatest(*map(F.isnull, RATING_TYPES)), "unreadable")
        .when(~is_half_star(), "off_scale")
        .when(~is_since_epoch(F.col("epoch_s")), "bad_time")
    )


def append_with_validation(
    spark: SparkSession, folder: str, target: Target
) -> DataFrame:
    """Append valid lines to the ratings and invalid lines to a quarantine table. Returns the quarantined rows."""
    data_lines = read_lines(spark, folder, with_first_line=True).filter(
        F.col("line_no") > 1
    )
    parsed_lines = split_plain_csv(data_lines, RATING_TYPES).withColumn(
        "fault", _get_rejection_reason()
    )
    error_details = F.when(
        F.isnotnull("fault"),
        F.struct(*FILE_ID_COLUMNS, "line_no", "line_text", "fault"),
    )
    validated = materialize(
        parsed_lines.select(*RATING_TYPES, error_details.alias("finding"))
    )
    quarantined = validated.filter(F.isnotnull("finding")).select("finding.*")
    write_table(
        validated.filter(F.isnull("finding")).drop("finding"),
        target,
        RATINGS_TABLE,
        mode="append",
    )
    write_table(quarantined, target, QUARANTINE_TABLE, mode="append")
    return quarantined


class IncrementalRatingCounts:
    """Per-film rating counts, updated incrementally from new files without rescanning earlier ratings.

    The counts and the list of merged files are published atomically, so a file is never counted twice. A file is
    identified by its number, or by its name if it has no number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._store = SnapshotStore(
            spark, folder, {"counts": "movie_id", "merged_files": "file"}
        )

    def start(self, ratings: DataFrame) -> None:
        empty_file_list = create_single_row_df(self._spark, file=F.lit("")).limit(0)
        self._store.publish(
            1, counts=compute_rating_counts(ratings), merged_files=empty_file_list
        )

    def read(self) -> DataFrame:
        return self._store.read("counts")

    def merge(self, folder: str) -> bool:
        """Merge counts from the folder's unprocessed files. Returns whether there were any new ratings."""
        version = self._store.version()
        merged_files = self._store.read("merged_files")
        file_key = F.coalesce(
            F.col("file_no").cast("string"), F.concat(F.lit("name:"), "file_name")
        )
        incoming_ratings = read_plain_csv(self._spark, folder, RATING_TYPES).select(
            file_key.alias("file"), *RATING_TYPES
        )
        new_ratings = materialize(
            lookup(incoming_ratings.drop("epoch_s"), merged_files, "file", "left_anti")
        )
        if new_ratings.isEmpty():
            return False
        new_files = new_ratings.select("file").distinct()
        counts = self._store.touched("counts", new_ratings)
        files = self._store.touched("merged_files", new_files)
        self._store.publish(
            version + 1,
            counts=counts.holding(
                merge_counts(counts.rows, compute_rating_counts(new_ratings))
            ),
            merged_files=files.holding(files.rows.unionByName(new_files)),
        )
        return True
