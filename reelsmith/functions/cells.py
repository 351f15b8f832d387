"""Helpers for semi-structured JSON records and their values (cells).

A record is a ``map<string,variant>``. Unlike a struct, the map has case-sensitive keys and distinguishes a
missing key from a JSON null. The variant distinguishes a list from a string that only looks like one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions.expressions import let
from reelsmith.functions.json_text import map_from_arrays_keep_last, parse_object

RECORD_TYPE = "map<string,variant>"


def parse_record(text: Column) -> Column:
    """Parse a JSON object, keeping the last value of a duplicate key. Any other input gives an empty map."""
    record = let(parse_object(text, RECORD_TYPE), _deduplicate_keys)
    return F.coalesce(record, F.create_map().cast(RECORD_TYPE))


def _deduplicate_keys(record: Column) -> Column:
    keys = F.map_keys(record)
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(record)
    return F.when(
        has_duplicates, map_from_arrays_keep_last(keys, F.map_values(record))
    ).otherwise(record)


def has_value(cell: Column) -> Column:
    """Return whether the cell is neither missing nor JSON null."""
    return F.isnotnull(cell) & ~F.is_variant_null(cell)


def is_string(cell: Column) -> Column:
    return F.equal_null(F.schema_of_variant(cell), F.lit("STRING"))


def cell_kind(cell: Column) -> Column:
    """Classify a cell as 'list', 'string', 'number' or 'other'. Missing and JSON null cells give null."""
    schema = F.schema_of_variant(cell)
    return (
        F.when(schema == "STRING", "string")
        .when(schema.startswith("ARRAY"), "list")
        .when(schema.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(schema != "VOID", "other")
    )


def cell_string(cell: Column) -> Column:
    """Return the value of a string cell, or null for other types."""
    return F.when(is_string(cell), cell.cast("string"))


def cell_list(cell: Column) -> Column:
    """Return the elements of a list cell, or null for other types."""
    return cell.try_cast("array<variant>")


def cell_items(cell: Column) -> Column:
    """Return a list cell's strings in order, or a string cell as a one-element array. Other types give null."""
    strings = F.filter(cell_list(cell), is_string)
    return F.coalesce(strings, F.when(is_string(cell), F.array(cell))).cast(
        "array<string>"
    )


def flatten_text(cell: Column, sep: str = " ") -> Column:
    """Join a cell's string items with ``sep``."""
    return F.array_join(cell_items(cell), sep)


def render_cell(cell: Column) -> Column:
    """Cast a cell to string: strings are unchanged, JSON null becomes null, and other values become JSON."""
    return cell.cast("string")
