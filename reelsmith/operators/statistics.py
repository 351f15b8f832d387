"""Exact statistics of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import finite_or_null, literal_array, quoted
from reelsmith.operators.ordering import ordered_window
from reelsmith.operators.shaping import create_single_row_df, aggregate_by_label
from reelsmith.workspace import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_HISTOGRAM_SCHEMA = "bin_no int, lower_edge double, upper_edge double, n_values bigint"


def unpivot_numeric_values(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Unpivot the columns' finite values into ``column_name`` and ``value``. Results can be unioned across tables.

    ``n`` is each row's frequency: 1 by default, or the value of the ``weight`` column for pre-aggregated input.
    """
    frequency = (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_n")
    numeric_df = df.select(
        frequency,
        *[finite_or_null(quoted(name).cast("double")).alias(name) for name in columns],
    )
    values_df = numeric_df.unpivot(
        "_n", [quoted(name) for name in columns], "column_name", "value"
    )
    return values_df.withColumnRenamed("_n", "n").dropna()


def describe_values(values_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles for each of ``columns``.

    ``values_df`` is the output of :func:`unpivot_numeric_values`. Spark's exact ``percentile`` collects all
    distinct values in a single task, so this counts each distinct value first and locates the quartiles with a
    distributed running sum of those counts.
    """
    value = F.col("value")
    n = F.col("n")
    n_values = F.col("n_values")
    counts_df = checkpoint(
        values_df.groupBy("column_name", "value").agg(F.sum(n).alias("n"))
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum(n).alias("n_values"), (F.sum(value * n) / F.sum(n)).alias("mean_value")
    )
    cumulative_df = ordered_window(
        counts_df, ["value"], ["column_name"], running_sums={"n_so_far": n}
    )

    def quantile(probability: float) -> Column:
        rank = (n_values - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("n_so_far") > index, value))
            for index in (F.floor(rank), F.ceil(rank))
        )
        return lower + (upper - lower) * (rank - F.floor(rank))

    # Both broadcast DataFrames are small, with one row per column name.
    stats_df = (
        cumulative_df.join(F.broadcast(totals_df), "column_name")
        .groupBy(*totals_df.columns)
        .agg(
            F.sqrt(
                F.try_divide(
                    F.sum(n * (value - F.col("mean_value")) ** 2), n_values - 1
                )
            ).alias("std_dev"),
            F.min(value).alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
    column_names_df = create_single_row_df(
        values_df.sparkSession, column_name=F.explode(literal_array(columns))
    )
    return column_names_df.join(F.broadcast(stats_df), "column_name", "left").fillna(
        0, ["n_values"]
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`describe_values` to the given columns of a single DataFrame."""
    return describe_values(unpivot_numeric_values(df, columns), columns)


def compute_histogram(
    df: DataFrame, column: str, bins: int = 10, weight: str | None = None
) -> DataFrame:
    """Count a column's finite values in equal-width bins between its minimum and maximum.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are returned. A constant
    column uses a range of width 1 centred on its value, and a column with no finite values produces no bins.
    """
    values_df = unpivot_numeric_values(df, [column], weight)
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return df.sparkSession.createDataFrame([], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + index * (high - low) / bins for index in range(bins)] + [high]
    n_at_or_above = [
        F.sum(F.when(F.col("value") >= edge, F.col("n")).otherwise(0))
        for edge in edges[:-1]
    ] + [F.lit(0)]
    bin_aggregates = {
        index
        + 1: [
            F.lit(edges[index]).alias("lower_edge"),
            F.lit(edges[index + 1]).alias("upper_edge"),
            (n_at_or_above[index] - n_at_or_above[index + 1]).alias("n_values"),
        ]
        for index in range(bins)
    }
    return aggregate_by_label(values_df, "bin_no", bin_aggregates)
