"""Helpers for unpivoting columns into labelled rows and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_labelled_rows(
    label_column: str, rows: Mapping[str, Sequence[Column]]
) -> Column:
    """Return a generator expression with one row per entry of ``rows``: its key in ``label_column``, then its values."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(label).alias(label_column), *values)
                for label, values in rows.items()
            ]
        )
    )


def aggregate_by_label(
    df: DataFrame, label_column: str, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute several sets of aggregates with matching aliases in a single pass, and return one row per set."""
    return df.select(explode_labelled_rows(label_column, aggregates))


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a DataFrame from constant expressions without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *[value.alias(name) for name, value in values.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
