"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions.expressions import quoted
from reelsmith.operators.columns import fill_nulls, rename_columns

_DAYS_PER_PERIOD = 2048
_LAST_DAY = "9999-12-31"


def _clear_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression to hide their partitioning from the query planner.

    Adaptive query execution (AQE) only splits a skewed key if no other operator relies on the join's shuffles. An
    aggregation on the same key just before or after the join would reuse them, leaving the skewed key in one task.
    The joins here therefore hide the partitioning of their aggregated side and of their output. Broadcast joins
    are unaffected.
    """
    return df.withColumns({key: F.greatest(quoted(key), quoted(key)) for key in keys})


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` that has few rows per key."""
    keys = [on] if isinstance(on, str) else list(on)
    return _clear_partitioning(
        df.join(_clear_partitioning(lookup_df, keys), keys, how), keys
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    match_nulls: bool = False,
) -> DataFrame:
    """Inner join on one column, adding ``suffixes`` to any other column names present on both sides.

    Null keys match nothing unless ``match_nulls`` is set, since they usually belong to unrelated rows.
    """
    shared_cols = (set(left.columns) & set(right.columns)) - {on}
    left = _clear_partitioning(
        rename_columns(left, {name: name + suffixes[0] for name in shared_cols}), [on]
    )
    right = rename_columns(
        right, {on: "_key", **{name: name + suffixes[1] for name in shared_cols}}
    )
    join_condition = (
        F.equal_null(quoted(on), "_key") if match_nulls else quoted(on) == F.col("_key")
    )
    return _clear_partitioning(left.join(right, join_condition).drop("_key"), [on])


def left_enrich(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, fill: object = None
) -> DataFrame:
    """Left join the non-key columns of ``right`` onto ``left``, replacing nulls in them with ``fill`` if given."""
    keyed = _clear_partitioning(rename_columns(right, {right_on: "_key"}), ["_key"])
    enriched = _clear_partitioning(
        left.join(keyed, quoted(left_on) == F.col("_key"), "left").drop("_key"),
        [left_on],
    )
    if fill is None:
        return enriched
    return fill_nulls(
        enriched, [name for name in right.columns if name != right_on], fill
    )


def as_of_join(
    df: DataFrame, history: DataFrame, on: str, day: str, valid_from: str
) -> DataFrame:
    """Join each row to the ``history`` record with the same key and the latest ``valid_from`` on or before ``day``.

    ``history`` must have at most one record per key and date. Each record is replicated to every date bin that its
    validity interval overlaps, so a row is only compared with the records in its own bin. Unmatched rows get nulls.
    """

    def date_bin(date):
        return F.floor(F.unix_date(date) / _DAYS_PER_PERIOD)

    next_valid_from = F.lead(valid_from).over(
        Window.partitionBy(on).orderBy(valid_from)
    )
    intervals = (
        history.withColumn(
            "_last_day",
            F.coalesce(F.date_sub(next_valid_from, 1), F.lit(_LAST_DAY).cast("date")),
        )
        .withColumn(
            "_period",
            F.explode(F.sequence(date_bin(valid_from), date_bin("_last_day"))),
        )
        .withColumnRenamed(on, "_key")
    )
    join_condition = (
        (F.col(on) == F.col("_key"))
        & (date_bin(day) == F.col("_period"))
        & F.col(day).between(F.col(valid_from), F.col("_last_day"))
    )
    return df.join(intervals, join_condition, "left").drop(
        "_key", "_period", "_last_day"
    )
