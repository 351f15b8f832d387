"""Strict string casts that behave the same regardless of the session's ANSI setting.

Spark's built-in casts also accept '1d', 'NaN' and '1990-7-4 noon'. Here a string is *castable* only if, ignoring
surrounding spaces, it is a plain 64-bit integer, a finite decimal number or a valid yyyy-MM-dd date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions.expressions import finite_or_null

CAST_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
}


def safe_cast(text: Column, dtype: str) -> Column:
    """Cast ``text`` to 'bigint', 'double' or 'date', returning null for uncastable values."""
    value = text.try_cast(dtype)
    return F.when(
        text.rlike(rf"\A *{CAST_PATTERNS[dtype]} *\z"),
        finite_or_null(value) if dtype == "double" else value,
    )


def is_uncastable(text: Column, dtype: str) -> Column:
    """Return whether ``text`` is non-null but cannot be cast to ``dtype``."""
    return F.isnotnull(text) & F.isnull(safe_cast(text, dtype))


def coerce_numeric(text: Column, default: float | None = None) -> Column:
    """Cast ``text`` to double, using ``default`` for null and uncastable values."""
    return F.coalesce(safe_cast(text, "double"), F.lit(default))


def parse_flag(text: Column, true_value: str = "True") -> Column:
    """Return true if ``text`` equals ``true_value`` exactly, and false otherwise, including for null."""
    return F.equal_null(text, F.lit(true_value))
