"""Mergeable quantile sketches of non-negative values, stored as DataFrames of bucket counts.

Based on Masson, Rim and Lee, "DDSketch" (2019). Buckets grow geometrically, so quantiles are accurate to within
``RELATIVE_ERROR`` and a sketch has a bounded number of rows. Merging sums the counts, so it is lossless and
independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions.expressions import finite_or_null

RELATIVE_ERROR = 0.005
# Values at or below this threshold are counted as 0.
SMALLEST_VALUE = 1e-9

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group as rows of ``bucket`` and ``n``. Zeros get a null bucket, and nulls are dropped."""
    bucket = F.when(
        F.col(value_col) > SMALLEST_VALUE,
        F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    return (
        df.filter(F.isnotnull(finite_or_null(F.col(value_col))))
        .groupBy(*by, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``by`` values, to roll up finer groups or combine a union of batches."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's count ``n`` and one quantile column per name in ``probabilities``.

    Each quantile is the smallest value whose cumulative frequency is at least the given probability.
    """
    window = Window.partitionBy(*by)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = F.zeroifnull(
        F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    quantiles = [
        F.min(F.when(F.col("reached") >= prob, bucket_value)).alias(name)
        for name, prob in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), *quantiles)
    )
