"""Order-dependent operators that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.workspace import checkpoint

SortOrder = Sequence[str | Column]


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``."""
    return df.orderBy(*order_by).limit(n)


def tail_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, in ascending order."""
    return df.orderBy(*map(F.desc, order_by)).limit(n).orderBy(*order_by)


def slice_rows(
    df: DataFrame, start: int, stop: int, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows at 0-based positions ``start`` (inclusive) to ``stop`` (exclusive).

    Every task retains its first ``stop`` rows in sort order. For large offsets, filter on :func:`number_rows` instead.
    """
    return df.orderBy(*order_by).offset(start).limit(max(stop - start, 0))


def ordered_window(
    df: DataFrame,
    order_by: SortOrder,
    within: Sequence[str] = (),
    *,
    running_sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute running sums, lags and leads over groups of any size, or over a whole table.

    A standard window processes each group in a single task. Here the rows are range-partitioned, so a group may
    span several partitions. Each partition is windowed independently, then corrected with values carried over from
    a summary of the groups that cross a partition boundary (at most two rows per partition).

    Each mapping maps output column names to the expressions to sum, lag or lead.
    """
    running_sums, previous, following = (
        running_sums or {},
        previous or {},
        following or {},
    )
    keys = [*within, *order_by]
    # Range boundaries are sampled, so checkpoint to fix the partitioning before anything depends on it.
    partitioned = checkpoint(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {
                "_group": F.struct(*within) if within else F.lit(0),
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )

    summaries = partitioned.groupBy("_group", "_range").agg(
        *[F.sum(value).alias(name) for name, value in running_sums.items()],
        *[F.max_by(value, "_place").alias(name) for name, value in previous.items()],
        *[F.min_by(value, "_place").alias(name) for name, value in following.items()],
    )
    summary_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in running_sums],
        *[F.lag(name).over(summary_window).alias(name) for name in previous],
        *[F.lead(name).over(summary_window).alias(name) for name in following],
    )
    adjacent_range = F.coalesce(
        F.lag("_range").over(summary_window), F.lead("_range").over(summary_window)
    )
    boundary_groups = (
        summaries.select(
            "_group",
            "_range",
            carryover.alias("_carried"),
            adjacent_range.alias("_adjacent"),
        )
        .filter(F.isnotnull("_adjacent"))
        .drop("_adjacent")
    )

    local_window = Window.partitionBy("_group", "_range").orderBy("_place")
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = {
        name: F.zeroifnull(F.col("_carried")[name])
        + F.zeroifnull(F.sum(value).over(running_window))
        for name, value in running_sums.items()
    }
    for shift, values in ((F.lag, previous), (F.lead, following)):
        at_boundary = F.isnull(shift("_place").over(local_window))
        for name, value in values.items():
            columns[name] = F.when(at_boundary, F.col("_carried")[name]).otherwise(
                shift(value).over(local_window)
            )
    return partitioned.join(
        F.broadcast(boundary_groups), ["_group", "_range"], "left"
    ).select(*df.columns, *[value.alias(name) for name, value in columns.items()])


def number_rows(
    df: DataFrame, name: str, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table."""
    return ordered_window(df, order_by, within, running_sums={name: F.lit(1)})
