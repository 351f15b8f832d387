"""Ingest infoboxes delivered as JSON array files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.functions.cells import cell_list, flatten_text
from reelsmith.operators.records import parse_records
from reelsmith.sources.json_files import JsonDelivery, read_json_delivery
from reelsmith.sources.targets import Target, write_table

log = logging.getLogger(__name__)

UNREADABLE_FILES_TABLE = "unreadable_files"


def read_infobox_delivery(spark: SparkSession, folder: str) -> JsonDelivery:
    """Read a folder of infobox files. Warn about malformed files immediately, in case the load later fails."""
    delivery = read_json_delivery(spark, folder)
    n_unreadable, example_file = delivery.unreadable.agg(
        F.count("*"), F.min("file_name")
    ).first()
    if n_unreadable:
        log.warning(
            "%d files in %s are no complete JSON array, such as %s",
            n_unreadable,
            folder,
            example_file,
        )
    return delivery


def report_unreadable_files(delivery: JsonDelivery, target: Target) -> None:
    """Append the malformed files to the ``unreadable_files`` table."""
    write_table(
        delivery.unreadable.hint("rebalance"),
        target,
        UNREADABLE_FILES_TABLE,
        mode="append",
    )


def describe_records(records_df: DataFrame) -> DataFrame:
    """Return each delivered record with its title, all its keys, its null-valued keys and its list-valued keys."""

    def filter_keys(predicate):
        return F.sort_array(
            F.map_keys(F.map_filter("record", lambda _, cell: predicate(cell)))
        )

    return parse_records(records_df).select(
        "file_no",
        "ordinal",
        F.sort_array(F.map_keys("record")).alias("all_keys"),
        filter_keys(F.is_variant_null).alias("null_keys"),
        filter_keys(lambda cell: F.isnotnull(cell_list(cell))).alias("list_keys"),
        flatten_text(F.col("record")["title"]).alias("title"),
        "record_json",
    )
