"""Shared test helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from importlib import import_module
from importlib.util import find_spec

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from reelsmith.registry import all_queries
from reelsmith.sources.tables import SCHEMAS

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the SQL constant named after a query from its sibling ``sql`` module, or None if there is none."""
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(statement: str, data_dir, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def _sort_key(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0,) if value is None else (2, value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    actual_rows, expected_rows = (
        sorted(arrow_table.to_pylist(), key=_sort_key)
        for arrow_table in (actual.toArrow(), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"(actual, expected) in the row starting {list(row.values())[:3]}: {differences}"
    assert len(actual_rows) == len(expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame. Uses Arrow to avoid starting Python workers in each test."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: list,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = table(spark, f"place int, value {dtype}", list(enumerate(values))).repartition(
        1
    )
    return [
        result
        for _, result in sorted(df.select("place", column_fn(df["value"])).collect())
    ]


def fetch_sql_rows(statement: str, data_dir) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in run_sql(statement, data_dir).columns))
    )
