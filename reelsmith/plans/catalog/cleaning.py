"""Filter the raw catalog and cast its string columns to their target types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.casts import parse_flag
from reelsmith.operators.casting import cast_guarded, cast_lenient, require_castable
from reelsmith.operators.filters import find_domain_violations, filter_by_flag

VALID_ADULT_FLAGS = ("True", "False")

# By default, an uncastable value fails the load in a required column and becomes null in an optional one.
REQUIRED_TYPES = {
    "budget": "bigint",
    "id": "bigint",
    "popularity": "double",
    "release_date": "date",
}
OPTIONAL_TYPES = {
    "revenue": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}
CATALOG_TYPES = {**REQUIRED_TYPES, **OPTIONAL_TYPES}


def is_kept() -> Column:
    """Return whether a raw row is a non-adult film. Rows with shifted fields have an invalid flag and are excluded too."""
    return parse_flag(F.col("adult"), "False")


def filter_non_adult_rows(catalog_df: DataFrame) -> DataFrame:
    """Return the non-adult films without the ``adult`` column. Values are not cast."""
    return filter_by_flag(catalog_df, "adult", "False")


def filter_corrupt_rows(catalog_df: DataFrame) -> DataFrame:
    """Return the rows whose adult flag is neither 'True' nor 'False', which usually indicates shifted fields."""
    return find_domain_violations(catalog_df, "adult", VALID_ADULT_FLAGS)


def clean_catalog(catalog_df: DataFrame, on_error: str = "raise") -> DataFrame:
    """Drop adult and corrupt rows, then cast the columns to their target types.

    ``on_error`` controls how uncastable values in the remaining rows are handled:

    - 'raise': eagerly raise ``UncastableValuesError`` for a required column; in other columns, set the value to null.
    - 'null': set the value to null.
    - 'keep_text': leave the entire column as a string.
    """
    if on_error not in ("raise", "null", "keep_text"):
        raise ValueError(
            f"on_error must be 'raise', 'null' or 'keep_text', not {on_error!r}"
        )
    filtered_df = filter_non_adult_rows(catalog_df).withColumn(
        "video", parse_flag(F.col("video"))
    )
    if on_error == "keep_text":
        return cast_guarded(filtered_df, CATALOG_TYPES).table
    if on_error == "raise":
        require_castable(filtered_df, REQUIRED_TYPES)
    return cast_lenient(filtered_df, CATALOG_TYPES)
