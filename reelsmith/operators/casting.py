"""Cast string columns to target types: leniently, strictly, or only when every value in the column is castable."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.casts import is_uncastable, safe_cast
from reelsmith.functions.expressions import matching_condition_names, quoted
from reelsmith.operators.shaping import aggregate_by_label

log = logging.getLogger(__name__)

# Maps each column name to its target type: 'bigint', 'double' or 'date'.
ColumnTypes = Mapping[str, str]


class UncastableValuesError(ValueError):
    """Raised when columns contain values that cannot be cast to the required type."""

    def __init__(self, columns: list[str], n_rows: int):
        super().__init__(
            f"{n_rows} rows hold unreadable values in: {', '.join(columns)}"
        )
        self.columns = columns
        self.n_rows = n_rows


class GuardedCastResult(NamedTuple):
    """A DataFrame with its fully castable columns cast, and the failure count for each column that was skipped."""

    table: DataFrame
    failures: dict[str, int]


def cast_lenient(df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Cast the columns, replacing uncastable values with null."""
    return df.withColumns(
        {name: safe_cast(quoted(name), dtype) for name, dtype in types.items()}
    )


def uncastable_columns(types: ColumnTypes) -> Column:
    """Return the names of the columns that fail to cast in each row, in alphabetical order."""
    return matching_condition_names(
        {name: is_uncastable(quoted(name), types[name]) for name in sorted(types)}
    )


def _count_cast_failures(
    df: DataFrame, types: ColumnTypes
) -> tuple[int, dict[str, int]]:
    names = sorted(types)
    failure_flags = [is_uncastable(quoted(name), types[name]) for name in names]
    n_rows, *counts = df.agg(
        F.count_if(F.array_max(F.array(*failure_flags))),
        *map(F.count_if, failure_flags),
    ).first()
    return n_rows, {name: n for name, n in zip(names, counts) if n}


def require_castable(df: DataFrame, types: ColumnTypes) -> None:
    """Eagerly validate the columns, raising :class:`UncastableValuesError` if any value cannot be cast.

    A strict cast in the query plan is not enough: Spark skips it for filtered rows and pruned columns.
    """
    n_rows, failures = _count_cast_failures(df, types)
    if failures:
        raise UncastableValuesError(list(failures), n_rows)


def cast_guarded(df: DataFrame, types: ColumnTypes) -> GuardedCastResult:
    """Cast each column only if all its values are castable, and log the columns left as strings."""
    _, failures = _count_cast_failures(df, types)
    for name, n_values in failures.items():
        log.warning(
            "column %s stays text: %d values are not readable as %s",
            name,
            n_values,
            types[name],
        )
    return GuardedCastResult(
        cast_lenient(df, {name: types[name] for name in types if name not in failures}),
        failures,
    )


def cast_report(df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Report ``n_values``, ``n_unreadable``, ``least_unreadable`` and ``result_type`` for each ``column_name``."""

    def build_metrics(column: Column, dtype: str) -> list[Column]:
        invalid_value = F.when(is_uncastable(column, dtype), column)
        return [
            F.count(column).alias("n_values"),
            F.count(invalid_value).alias("n_unreadable"),
            F.min(invalid_value).alias("least_unreadable"),
            F.when(F.count(invalid_value) == 0, dtype)
            .otherwise("string")
            .alias("result_type"),
        ]

    return aggregate_by_label(
        df,
        "column_name",
        {name: build_metrics(quoted(name), dtype) for name, dtype in types.items()},
    )
