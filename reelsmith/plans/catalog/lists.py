"""Parse the catalog's serialized list columns and explode them into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.entries import get_entry_value, extract_list_entries
from reelsmith.workspace import repartition_if_small

LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
CODE_KEYS = ("id", "iso_3166_1", "iso_639_1")


def extract_entry_names(text: Column) -> Column:
    """Return the distinct non-null names in a serialized list column, preserving order."""
    names = F.transform(
        extract_list_entries(text), lambda entry: get_entry_value(entry, "name")
    )
    return F.array_distinct(F.array_compact(names))


def explode_list_items(
    catalog_df: DataFrame, columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Return one row per ``pos``, ``column_name`` and entry, with ``item_no`` (1-based), ``item_code`` and ``item_name``."""
    entry = F.col("entry")
    return (
        repartition_if_small(catalog_df)
        .unpivot("pos", list(columns), "column_name", "text")
        .select(
            "pos",
            "column_name",
            F.posexplode(extract_list_entries(F.col("text"))).alias("index", "entry"),
        )
        .select(
            "pos",
            "column_name",
            (F.col("index") + 1).alias("item_no"),
            get_entry_value(entry, *CODE_KEYS).alias("item_code"),
            get_entry_value(entry, "name").alias("item_name"),
        )
    )
