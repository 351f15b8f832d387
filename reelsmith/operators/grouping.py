"""Deduplication, counting and pivoting. Every operator reduces its input map-side before the shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions.cells import cell_items, cell_kind
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import SortOrder, number_rows, ordered_window
from reelsmith.workspace import checkpoint, collect_at_most


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group sends only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row by ``order_by``. Null keys form one group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def group_count(
    df: DataFrame, keys: Sequence[str], count_col: str, name: str = "n_rows"
) -> DataFrame:
    """Count the non-null ``count_col`` values per key. Rows with a null or NaN key are excluded."""
    return (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(count_col).alias(name))
    )


def pivot_label(value: object) -> str:
    """Convert a pivot value to a column name, e.g. 0.5 becomes '0_5'."""
    return re.sub(r"\W", "_", str(value))


def pivot_counts(
    df: DataFrame,
    key: str,
    column: str,
    count_col: str,
    values: Sequence | None = None,
    other: str | None = None,
    max_values: int = 1_000,
) -> DataFrame:
    """Pivot on ``column``, counting the non-null ``count_col`` values per ``key``.

    Rows with a null or NaN key or pivot value are excluded, and empty cells are 0. ``values`` defaults to the
    distinct values in ascending order, raising an error if there are more than ``max_values``. ``other`` names a
    catch-all column for unlisted values. Conditional counts need one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    valid_df = df.dropna(subset=[key, column])
    if values is None:
        values = sorted(collect_at_most(valid_df.select(column).distinct(), max_values))
    conditions = {pivot_label(value): F.col(column) == value for value in values}
    if len(conditions) < len(values):
        raise ValueError(f"some values of {column} would share a column name")
    if other:
        conditions[other] = ~F.col(column).isin(*values)
    if not conditions:
        return valid_df.select(key).distinct()
    return valid_df.groupBy(key).agg(
        *[
            F.count(F.when(cond, F.col(count_col))).alias(name)
            for name, cond in conditions.items()
        ]
    )


def value_counts(
    df: DataFrame, column: str, dropna: bool = True, within: Sequence[str] = ()
) -> DataFrame:
    """Build a frequency table with ``n_rows`` and ``rank_no``, ranked by descending count, then value (nulls last)."""
    filtered_df = df.dropna(subset=[column]) if dropna else df
    counts = filtered_df.groupBy(*within, column).agg(F.count("*").alias("n_rows"))
    return number_rows(
        counts, "rank_no", [F.desc("n_rows"), F.asc_nulls_last(column)], within
    )


def list_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Build a frequency table of a variant column by ``cell_kind`` and ``cell_items``. Ties share a ``rank_no``.

    A list counts as a single value, and a one-element list is distinct from the string it contains. Values that
    are neither lists nor strings count as 'missing'.
    """
    cell = F.col(column)
    kind = (
        F.when(F.isnull("cell_items"), "missing")
        .otherwise(cell_kind(cell))
        .alias("cell_kind")
    )
    counts = checkpoint(
        df.withColumn("cell_items", cell_items(cell))
        .groupBy(kind, "cell_items")
        .agg(F.count("*").alias("n_rows"))
    )
    tie_counts = counts.groupBy("n_rows").agg(F.count("*").alias("n_tied"))
    ranks = ordered_window(
        tie_counts, [F.desc("n_rows")], running_sums={"n_so_far": F.col("n_tied")}
    ).select("n_rows", (F.col("n_so_far") - F.col("n_tied") + 1).alias("rank_no"))
    return lookup(counts, ranks, "n_rows").select(
        "cell_kind", "cell_items", "n_rows", "rank_no"
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], content: str, position: str
) -> DataFrame:
    """Return duplicated non-null keys with their ``n_rows``, ``n_versions``, ``first_pos`` and ``last_pos``.

    ``n_versions`` is the number of distinct ``content`` values, so 1 indicates exact duplicates.
    """
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(content).alias("n_versions"),
            F.min(position).alias("first_pos"),
            F.max(position).alias("last_pos"),
        )
        .filter(F.col("n_rows") > 1)
    )
