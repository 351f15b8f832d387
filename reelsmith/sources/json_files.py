"""Readers for files of JSON records with no fixed schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.functions.json_text import array_elements
from reelsmith.sources.deliveries import (
    FILE_ID_COLUMNS,
    file_id_columns,
    list_scanned_files,
)
from reelsmith.sources.lines import read_lines
from reelsmith.workspace import materialize

RECORD_ORDER_COLUMNS = (*FILE_ID_COLUMNS, "ordinal")


class JsonDelivery(NamedTuple):
    """The parsed ``records``, plus the number and name of each file that is not a complete JSON array."""

    records: DataFrame
    unreadable: DataFrame


def read_json_records(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """Read one row per record: ``file_no``, ``file_name``, zero-based ``ordinal`` in the file, ``record_json``.

    Each file contains one JSON array and is read by a single task. A file that is not one complete array yields
    no rows; use :func:`read_json_delivery` to list those files. With ``lines``, files are read as JSON Lines
    instead, ``ordinal`` is the line index, and the files may be of any size.
    """
    if lines:
        non_blank_lines = read_lines(spark, path).filter(F.trim("line_text") != "")
        return non_blank_lines.select(
            *FILE_ID_COLUMNS,
            (F.col("line_no") - 1).alias("ordinal"),
            F.col("line_text").alias("record_json"),
        )
    return _select_records(_parse_json_arrays(spark.read.text(path, wholetext=True)))


def read_json_delivery(spark: SparkSession, path: str) -> JsonDelivery:
    """Eagerly parse each file once, returning the records and the unreadable files, including empty ones."""
    scan_df = spark.read.text(path, wholetext=True)
    parsed_df = materialize(_parse_json_arrays(scan_df))
    readable_files = parsed_df.filter(
        F.col("is_array") & (F.zeroifnull("ordinal") == 0)
    ).select("file_name")
    unreadable_files = list_scanned_files(scan_df).join(
        readable_files, "file_name", "left_anti"
    )
    return JsonDelivery(
        _select_records(parsed_df), unreadable_files.select(*FILE_ID_COLUMNS)
    )


def _parse_json_arrays(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per element, with an ``is_array`` flag. Files with no elements keep one row."""
    arrays_df = files_df.select(
        *file_id_columns(), array_elements(F.col("value")).alias("elements")
    )
    elements = F.posexplode_outer("elements").alias("ordinal", "record_json")
    return arrays_df.withColumn("is_array", F.isnotnull("elements")).select(
        *FILE_ID_COLUMNS, "is_array", elements
    )


def _select_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("ordinal")).select(
        *FILE_ID_COLUMNS, F.col("ordinal").cast("bigint"), "record_json"
    )
