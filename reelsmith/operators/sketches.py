"""Approximate aggregations using fixed-size mergeable sketches, in a single pass and without shuffling raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import finite_or_null, literal_array, quoted
from reelsmith.operators.profiling import value_or_null
from reelsmith.operators.shaping import aggregate_by_label

# Log2 of the sketch sizes. The standard errors are about 0.8% (HLL) and 1.1% (Theta).
_HLL_BITS = 14
_THETA_BITS = 13


def cardinality_aggregates(value: Column) -> list[Column]:
    """Return aggregates for the exact count (``n_values``) and ``approx_distinct`` count of non-null values."""
    sketch = F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), _HLL_BITS)
    return [
        F.count(value).alias("n_values"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    ]


def compute_column_cardinality(df: DataFrame) -> DataFrame:
    """Compute :func:`cardinality_aggregates` for every ``column_name``, treating NaN as null."""
    return aggregate_by_label(
        df,
        "column_name",
        {
            field.name: cardinality_aggregates(value_or_null(field))
            for field in df.schema
        },
    )


def deterministic_approx_distinct(value: Column) -> Column:
    """Return an approximate distinct count aggregate that is unaffected by row order and duplicates."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, _THETA_BITS))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute ``n_values`` and an ``approx_value`` per ``column_name`` and ``fraction``, over finite values only.

    Each ``approx_value`` occurs in the column, and its rank is within ``rank_error * n_values`` of the exact
    quantile's. A column with no finite values produces no rows.
    """
    probability_array = literal_array(probabilities)
    numeric_df = df.select(
        *[finite_or_null(quoted(name).cast("double")).alias(name) for name in columns]
    )
    aggregates = {
        name: [
            F.count(quoted(name)).alias("n_values"),
            F.percentile_approx(
                quoted(name), probability_array, math.ceil(1 / rank_error)
            ).alias("approx_value"),
        ]
        for name in columns
    }
    return (
        aggregate_by_label(numeric_df, "column_name", aggregates)
        .select(
            "column_name",
            "n_values",
            F.inline(F.arrays_zip(probability_array.alias("fraction"), "approx_value")),
        )
        .select("column_name", "fraction", "n_values", "approx_value")
    )


def find_frequent_items(
    df: DataFrame, columns: Mapping[str, Column], min_support: float = 0.005
) -> DataFrame:
    """Return the heavy hitters of each named column as ``value_text``, ``n_values`` and ``approx_count``.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below half of that.
    The sketch's frequency error is at most ``3.5 / capacity``, and the capacity is sized to leave a margin of
    ``min_support / 4`` on either side of the threshold.
    """
    capacity = F.lit(math.ceil(16 / min_support))
    top_k = F.lit(math.ceil(2 / min_support))
    aggregates = {
        name: [
            F.count(value).alias("n_values"),
            F.call_function("approx_top_k", value, top_k, capacity)
            .cast("array<struct<value_text:string,approx_count:bigint>>")
            .alias("items"),
        ]
        for name, value in columns.items()
    }
    return (
        aggregate_by_label(df, "column_name", aggregates)
        .select("column_name", "n_values", F.inline("items"))
        .filter(
            F.isnotnull("value_text")
            & (F.col("approx_count") >= F.col("n_values") * 0.75 * min_support)
        )
        .select("column_name", "value_text", "n_values", "approx_count")
    )
