"""Entry points that run the catalog jobs on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators.casting import cast_guarded, cast_report
from reelsmith.operators.profiling import drop_sparse_columns
from reelsmith.operators.shaping import union_with_label
from reelsmith.plans.catalog import cleaning, lists, repair, updates
from reelsmith.sources.csv_files import read_csv_table
from reelsmith.sources.deliveries import unpack_delivery
from reelsmith.sources.tables import CATALOG_COLUMNS, read_table
from reelsmith.sources.targets import create_scratch_target, write_table
from reelsmith.workspace import run_concurrently, create_scratch_folder


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-adult films with typed columns. Raises if a value in a required column cannot be cast."""
    return cleaning.clean_catalog(read_table(spark, data_dir, "film_catalog"))


def clean_catalog_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned catalog without the columns that are at least 90% null."""
    return drop_sparse_columns(clean_catalog(spark, data_dir))


def read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the delivered catalog CSV files as strings, in source order."""
    csv_dir = unpack_delivery(spark, data_dir, "catalog_files")
    return read_csv_table(spark, csv_dir, CATALOG_COLUMNS).drop("file_name")


def adult_flag_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrupt catalog rows, identified by an invalid adult flag."""
    return cleaning.filter_corrupt_rows(read_table(spark, data_dir, "film_catalog"))


def guarded_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog and its updates, casting only fully castable columns, and return a per-column cast report."""
    target = create_scratch_target(spark)
    table_names = ("film_catalog", "catalog_updates")
    column_types = cleaning.CATALOG_TYPES
    dfs = {
        name: cleaning.filter_non_adult_rows(read_table(spark, data_dir, name))
        for name in table_names
    }
    run_concurrently(
        spark,
        lambda name: write_table(
            cast_guarded(dfs[name], column_types).table, target, name
        ),
        table_names,
    )
    return union_with_label(
        "table_name", {name: cast_report(df, column_types) for name, df in dfs.items()}
    )


def repair_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble and return the catalog rows that were split by a line break."""
    return repair.merge_split_rows(read_table(spark, data_dir, "film_catalog"))


def catalog_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each genre, company, country and language of each non-adult film."""
    return lists.explode_list_items(
        cleaning.filter_non_adult_rows(read_table(spark, data_dir, "film_catalog"))
    )


def quarantine_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid updates, quarantine the rest, and return the outcome of each update."""
    return updates.quarantine_updates(
        read_table(spark, data_dir, "catalog_updates"), create_scratch_target(spark)
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each film, built from the catalog updates."""
    target = create_scratch_target(spark)
    history_df = updates.build_change_history(
        read_table(spark, data_dir, "catalog_updates")
    )
    write_table(history_df, target, "catalog_history")
    return target.read("catalog_history", history_df.schema)


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog and upsert the updates into it. The updates are applied twice to simulate a retry."""
    table = updates.open_catalog_table(spark, create_scratch_folder(spark, "catalog"))
    table.start(
        updates.deduplicate_catalog(read_table(spark, data_dir, "film_catalog"))
    )
    updates_df = read_table(spark, data_dir, "catalog_updates")
    table.apply(updates_df)
    table.apply(updates_df)
    return table.read()
