"""Select, rename and derive columns. Unlike Spark's built-in methods, these always raise on a missing column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise KeyError(f"no such columns: {', '.join(missing)}")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in the given order."""
    require_columns(df, columns)
    return df.select(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single projection, so that two columns can swap names."""
    require_columns(df, mapping)
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    require_columns(df, exclude)
    return rename_columns(
        df, {name: prefix + name for name in df.columns if name not in exclude}
    )


def derive_column(
    df: DataFrame, source: str, target: str, expr: Callable[[Column], Column]
) -> DataFrame:
    """Set ``target`` to ``expr(source)`` where ``source`` is not null, and to null elsewhere."""
    return df.withColumn(
        target, F.when(F.isnotnull(quoted(source)), expr(quoted(source)))
    )


def fill_nulls(df: DataFrame, columns: Sequence[str], value: object) -> DataFrame:
    require_columns(df, columns)
    return df.withColumns(
        {name: F.coalesce(quoted(name), F.lit(value)) for name in columns}
    )


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Catalyst's predicate pushdown inlines a projected expression at every reference in the filter, but cannot do
    that with a generator's output. The value is still computed in its own projection, because only then is its
    width included in the size estimates used to choose broadcast joins.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
