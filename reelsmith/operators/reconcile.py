"""Reconcile columns that hold the same attribute in two sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import quoted
from reelsmith.operators.columns import drop_columns
from reelsmith.operators.filters import within_bounds
from reelsmith.operators.shaping import (
    explode_labelled_rows,
    union_with_label,
    aggregate_by_label,
)
from reelsmith.workspace import checkpoint


class ColumnComparison(NamedTuple):
    """A pair of columns to compare. If ``below`` is set, only rows with a non-null ``left`` below it are included."""

    left: str
    right: str
    below: float | None = None


def replace_sentinel(primary: Column, fallback: Column, sentinel: object = 0) -> Column:
    """Return ``fallback``, even if null, where ``primary`` equals ``sentinel``. A null ``primary`` stays null."""
    return F.when(primary == sentinel, fallback).otherwise(primary)


def fill_from_fallback(
    df: DataFrame, primary: str, fallback: str, sentinel: object = 0
) -> DataFrame:
    """Apply :func:`replace_sentinel` to the primary column, then drop the fallback column."""
    filled_df = df.withColumn(
        primary, replace_sentinel(quoted(primary), quoted(fallback), sentinel)
    )
    return drop_columns(filled_df, [fallback])


def numeric_agreement(
    df: DataFrame, measures: Mapping[str, ColumnComparison], tolerance: float = 0.005
) -> DataFrame:
    """Compute agreement metrics between two columns for each ``measure``, treating nulls as 0.

    ``n_pairs`` is broken down into ``n_both_zero``, ``n_left_only``, ``n_right_only``, ``n_equal`` and
    ``n_different``. The Pearson ``correlation`` is null for fewer than two rows or if either column is constant.
    """

    def build_aggregates(comparison: ColumnComparison) -> list[Column]:
        in_bounds = within_bounds({comparison.left: (None, comparison.below)})
        left, right = (
            F.when(in_bounds, F.zeroifnull(quoted(name).cast("double")))
            for name in comparison[:2]
        )
        has_left = left != 0
        has_right = right != 0
        is_close = F.abs(left - right) < tolerance
        both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
        correlation = F.try_divide(
            F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
        )
        return [
            F.count(left).alias("n_pairs"),
            F.count_if(~has_left & ~has_right).alias("n_both_zero"),
            F.count_if(has_left & ~has_right).alias("n_left_only"),
            F.count_if(~has_left & has_right).alias("n_right_only"),
            F.count_if(has_left & has_right & is_close).alias("n_equal"),
            F.count_if(has_left & has_right & ~is_close).alias("n_different"),
            F.when(both_vary, correlation).alias("correlation"),
        ]

    return aggregate_by_label(
        df,
        "measure",
        {name: build_aggregates(comparison) for name, comparison in measures.items()},
    )


def date_agreement(df: DataFrame, left: str, right: str) -> DataFrame:
    """Count ``n_pairs`` and ``n_same_day`` per ``year_gap`` between two date columns. A null date gives a null gap."""
    year_gap = F.year(quoted(left)) - F.year(quoted(right))
    return df.groupBy(year_gap.alias("year_gap")).agg(
        F.count("*").alias("n_pairs"),
        F.count_if(quoted(left) == quoted(right)).alias("n_same_day"),
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key whose rows differ in value or count between two tables, as 'added', 'removed' or 'changed'.

    Keys need not be unique, and comparisons are null-safe. ``changed_columns`` lists the columns whose distinct
    values differ.
    """
    value_columns = [name for name in old_df.columns if name not in keys]
    n_old = F.sum("n_old")
    n_new = F.sum("n_new")
    key = F.struct(*keys).alias("key")
    grouped_rows = union_with_label("side", {"old": old_df, "new": new_df}).groupBy(
        key, F.struct(*value_columns).alias("row")
    )
    row_counts_df = checkpoint(
        grouped_rows.agg(
            *[
                F.count_if(F.col("side") == side).alias(f"n_{side}")
                for side in ("old", "new")
            ]
        )
    )

    json_values = {
        name: [F.to_json(F.array(F.col("row")[name])).alias("value")]
        for name in value_columns
    }
    grouped_values = row_counts_df.select(
        "key", "n_old", "n_new", explode_labelled_rows("column", json_values)
    ).groupBy("key", "column", "value")
    unmatched_df = grouped_values.agg(
        F.least(n_old, n_new).alias("n_on_both_sides")
    ).filter(F.col("n_on_both_sides") == 0)
    column_diffs_df = unmatched_df.groupBy("key").agg(
        F.sort_array(F.collect_set("column")).alias("columns")
    )

    differs = F.bool_or(F.col("n_old") != F.col("n_new")).alias("differs")
    key_diffs_df = (
        row_counts_df.groupBy("key")
        .agg(differs, n_old.alias("n_old"), n_new.alias("n_new"))
        .filter("differs")
    )
    change_type = (
        F.when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .otherwise("changed")
    )
    changed_columns = F.coalesce(
        F.when(change_type == "changed", F.col("columns")), F.array()
    )
    return key_diffs_df.join(column_diffs_df, "key", "left").select(
        "key.*",
        change_type.alias("change"),
        "n_old",
        "n_new",
        changed_columns.alias("changed_columns"),
    )
