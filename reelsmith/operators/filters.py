"""Row filters with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import has_value, is_string
from reelsmith.functions.expressions import is_true, quoted
from reelsmith.functions.patterns import matches_pattern

Bounds = Mapping[str, tuple[object, object]]


def filter_nulls(df: DataFrame, column: str, keep: str = "filled") -> DataFrame:
    """Return rows where ``column`` is non-null (``keep='filled'``) or null (``keep='null'``)."""
    predicates = {"filled": F.isnotnull, "null": F.isnull}
    if keep not in predicates:
        raise ValueError(f"keep must be one of {sorted(predicates)}, not {keep!r}")
    return df.filter(predicates[keep](quoted(column)))


def filter_blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null or an empty string. Whitespace does not count as blank."""
    return df.filter(quoted(column).isNull() | (quoted(column) == ""))


def filter_by_flag(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows whose flag equals ``value`` and drop the flag column. Null and corrupt flags are excluded."""
    return df.filter(quoted(column) == value).drop(column)


def find_domain_violations(
    df: DataFrame, column: str, allowed_values: Iterable
) -> DataFrame:
    """Return rows where ``column`` is null or not in ``allowed_values``."""
    return drop_where(df, quoted(column).isin(*allowed_values))


def within_bounds(bounds: Bounds) -> Column:
    """Check that every column is within its exclusive ``(lower, upper)`` bounds. None means unbounded."""
    conditions = [
        quoted(name) > lower for name, (lower, _) in bounds.items() if lower is not None
    ]
    conditions += [
        quoted(name) < upper for name, (_, upper) in bounds.items() if upper is not None
    ]
    return reduce(and_, conditions, F.lit(True))


def filter_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Return rows that satisfy :func:`within_bounds`. A null in a bounded column is out of bounds."""
    return df.filter(within_bounds(bounds))


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true. Rows where it is null are kept."""
    return df.filter(~is_true(predicate))


def matches_none(text: Column, patterns: Iterable[str]) -> Column:
    """Check that no pattern matches anywhere in ``text``, ignoring case. Returns null for null input."""
    return ~reduce(or_, [matches_pattern(text, pattern) for pattern in patterns])


def find_unmatched_rows(
    df: DataFrame, column: str, patterns: Iterable[str]
) -> DataFrame:
    """Return rows where ``column`` is non-null and matches none of the patterns."""
    return df.filter(matches_none(quoted(column), patterns))


def non_string_cells(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the variant ``column`` holds a non-null value that is not a string."""
    return df.filter(has_value(quoted(column)) & ~is_string(quoted(column)))


def find_column_mismatches(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return rows where the two columns differ or either one is null."""
    return drop_where(df, quoted(left) == quoted(right))
