"""Data profiling. Each profile runs as a single aggregation, regardless of the number of columns."""

from __future__ import annotations

import re
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from reelsmith.functions.casts import safe_cast
from reelsmith.functions.expressions import is_true, nan_to_null, quoted
from reelsmith.functions.patterns import matches_pattern
from reelsmith.operators.columns import select_columns
from reelsmith.operators.shaping import aggregate_by_label


def row_counts(df: DataFrame, stages: Mapping[str, Column | None]) -> DataFrame:
    """Return ``n_rows`` per ``stage``, counting the rows that meet its condition, or all rows if it is None."""
    counts = {
        name: F.count("*") if condition is None else F.count_if(condition)
        for name, condition in stages.items()
    }
    return aggregate_by_label(
        df, "stage", {name: [count.alias("n_rows")] for name, count in counts.items()}
    )


def value_or_null(field: StructField) -> Column:
    """Return the column for ``field``, with NaN converted to null."""
    value = quoted(field.name)
    return (
        nan_to_null(value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``n_null`` and ``n_rows`` per ``column_name``. NaN counts as null."""
    counts = {
        field.name: [
            F.count_if(F.isnull(value_or_null(field))).alias("n_null"),
            F.count("*").alias("n_rows"),
        ]
        for field in df.schema
    }
    return aggregate_by_label(df, "column_name", counts)


def is_below_null_threshold(
    n_null: Column, n_rows: Column, max_null_fraction: float
) -> Column:
    """Check that the null fraction is strictly below the threshold. Integer arithmetic keeps the boundary exact."""
    threshold = Fraction(max_null_fraction).limit_denominator(10_000)
    return n_null * threshold.denominator < n_rows * threshold.numerator


def drop_sparse_columns(df: DataFrame, max_null_fraction: float = 0.9) -> DataFrame:
    """Keep only the columns whose null fraction is strictly below ``max_null_fraction``."""
    dense = null_profile(df).filter(
        is_below_null_threshold(F.col("n_null"), F.col("n_rows"), max_null_fraction)
    )
    dense_cols = {row.column_name for row in dense.collect()}
    return select_columns(df, [name for name in df.columns if name in dense_cols])


def schema_profile(df: DataFrame) -> DataFrame:
    """Return ``stored_type``, ``inferred_type`` (for strings), ``n_filled`` and ``n_null`` per ``column_name``."""

    def profile_column(field: StructField) -> list[Column]:
        value = value_or_null(field)
        n_non_null = F.count(value)
        inferred_type = stored_type = F.lit(field.dataType.simpleString())
        if isinstance(field.dataType, StringType):
            inferred_type = (
                F.when(n_non_null == 0, stored_type)
                .when(F.count(safe_cast(value, "bigint")) == n_non_null, "bigint")
                .when(F.count(safe_cast(value, "double")) == n_non_null, "double")
                .otherwise(stored_type)
            )
        return [
            stored_type.alias("stored_type"),
            inferred_type.alias("inferred_type"),
            n_non_null.alias("n_filled"),
            (F.count("*") - n_non_null).alias("n_null"),
        ]

    return aggregate_by_label(
        df, "column_name", {field.name: profile_column(field) for field in df.schema}
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Return ``is_constant`` (exactly one distinct value, counting null as one) and ``n_null`` per ``column_name``."""

    def to_orderable(field: StructField) -> Column:
        is_orderable = not re.search(
            r"\b(map<|variant\b)", field.dataType.simpleString()
        )
        return (
            value_or_null(field) if is_orderable else F.to_json(quoted(field.name))
        ).alias(field.name)

    def profile_column(value: Column) -> list[Column]:
        n_rows, n_non_null = F.count("*"), F.count(value)
        all_equal = (n_non_null == n_rows) & is_true(F.min(value) == F.max(value))
        all_null = (n_non_null == 0) & (n_rows > 0)
        return [
            (all_equal | all_null).alias("is_constant"),
            (n_rows - n_non_null).alias("n_null"),
        ]

    orderable_df = df.select(*map(to_orderable, df.schema))
    return aggregate_by_label(
        orderable_df,
        "column_name",
        {name: profile_column(quoted(name)) for name in df.columns},
    )


def pattern_coverage(
    df: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return ``n_values`` and ``n_matched`` per ``column_name`` and ``pattern_name``, ignoring case.

    ``patterns`` maps each string column to the named patterns to match against it.
    """
    counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(name).alias("pattern_name"),
            F.count(quoted(column)).alias("n_values"),
            F.count_if(matches_pattern(quoted(column), pattern)).alias("n_matched"),
        )
        for column, named_patterns in patterns.items()
        for name, pattern in named_patterns.items()
    ]
    return df.select(F.inline(F.array(*counts)))
