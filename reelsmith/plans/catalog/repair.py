"""Repair catalog rows that were split in two by an unquoted line break in the overview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import is_true
from reelsmith.operators.ordering import ordered_window
from reelsmith.plans.catalog.cleaning import VALID_ADULT_FLAGS
from reelsmith.sources.tables import CATALOG_COLUMNS

_SPLIT_COLUMN_INDEX = CATALOG_COLUMNS.index("overview")
_BEFORE_CUT = CATALOG_COLUMNS[:_SPLIT_COLUMN_INDEX]
_AFTER_CUT = CATALOG_COLUMNS[_SPLIT_COLUMN_INDEX + 1 :]
# The tail fragment starts in the first column and holds the rest of the overview, then the remaining fields.
_TAIL_WIDTH = 1 + len(_AFTER_CUT)
_TAIL_FIELDS = CATALOG_COLUMNS[:_TAIL_WIDTH]
_TAIL_PADDING = CATALOG_COLUMNS[_TAIL_WIDTH:]


def _all_null(columns: Sequence[str]) -> Column:
    return F.isnull(F.coalesce(*columns))


def merge_split_rows(catalog_df: DataFrame) -> DataFrame:
    """Return one merged row per split row, with its head fragment's ``pos`` and its tail fragment's ``tail_pos``.

    The head has a valid adult flag and only nulls after the overview. The tail is the next row, with an invalid
    non-null flag and null trailing columns. Intact rows carry only their position through the sort.
    """
    has_valid_flag = F.col("adult").isin(*VALID_ADULT_FLAGS)
    is_head = is_true(has_valid_flag & _all_null(_AFTER_CUT))
    is_tail = is_true(~has_valid_flag & _all_null(_TAIL_PADDING))
    realigned_columns = [
        F.col(source).alias(name)
        for source, name in zip(_TAIL_FIELDS, CATALOG_COLUMNS[_SPLIT_COLUMN_INDEX:])
    ]
    fragments_df = catalog_df.select(
        "pos",
        F.when(is_head, F.struct(*_BEFORE_CUT, "overview")).alias("head"),
        F.when(is_tail, F.struct("pos", *realigned_columns)).alias("tail"),
    )
    overview = F.concat(
        F.coalesce("head.overview", F.lit("")), F.lit("\n"), "rest.overview"
    )
    return (
        ordered_window(fragments_df, ["pos"], following={"rest": F.col("tail")})
        .filter(F.isnotnull("head") & F.isnotnull("rest"))
        .select(
            "pos",
            F.col("rest.pos").alias("tail_pos"),
            *[f"head.{name}" for name in _BEFORE_CUT],
            overview.alias("overview"),
            *[f"rest.{name}" for name in _AFTER_CUT],
        )
    )
