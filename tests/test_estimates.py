"""Test that the sketch-based queries stay within their error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelsmith.plans.infoboxes.sql import build_infobox_ctes
from reelsmith.plans.ratings import estimates
from reelsmith.plans.ratings.queries import approx_distinct_raters, frequent_values
from reelsmith.plans.ratings.sql import IS_HALF_STAR
from reelsmith.plans.review.queries import approx_column_cardinality, approx_quartiles
from reelsmith.plans.review.sql import NUMERIC_VALUES
from tests.support import run_sql, fetch_sql_rows, collect_sorted_tuples


def test_distinct_raters(spark, data_dir):
    exact_sql = """SELECT movie_id, count(*), count(DISTINCT user_id)
        FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1"""
    actual = collect_sorted_tuples(approx_distinct_raters(spark, data_dir))
    expected = sorted(fetch_sql_rows(exact_sql, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05
    )


def test_large_distinct_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    ratings_df = spark.range(100_000).select(
        F.col("id").alias("user_id"), F.lit(1).alias("movie_id")
    )
    baseline, with_duplicates = (
        estimates.estimate_distinct_raters(df).first()
        for df in (ratings_df, ratings_df.union(ratings_df).repartition(3))
    )
    assert (
        baseline.approx_users
        == with_duplicates.approx_users
        == pytest.approx(100_000, rel=0.04)
    )


def test_column_cardinality(spark, data_dir):
    values_by_column = defaultdict(list)
    for key, text in fetch_sql_rows(
        f"WITH {build_infobox_ctes()} SELECT key, text FROM cells", data_dir
    ):
        values_by_column["infoboxes", key].append(text)
    for name in ("film_catalog", "ratings"):
        values_by_column |= {
            (name, column): values
            for column, values in run_sql(f"FROM {name}", data_dir).to_pydict().items()
        }
    actual = approx_column_cardinality(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(values_by_column)
    for row in actual:
        non_missing_values = [
            value
            for value in values_by_column[row[:2]]
            if json.dumps(value) not in ("null", "NaN")
        ]
        assert row.n_values == len(non_missing_values)
        assert row.approx_distinct == pytest.approx(
            len(set(non_missing_values)), rel=0.05
        )


def test_quartiles(spark, data_dir):
    statement = f"""SELECT column_name, list(value ORDER BY value)
        FROM ({NUMERIC_VALUES} UNION ALL SELECT 'epoch_s', epoch_s FROM ratings) WHERE value IS NOT NULL GROUP BY 1"""
    columns = dict(fetch_sql_rows(statement, data_dir))
    actual = collect_sorted_tuples(approx_quartiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, quantile) for name in sorted(columns) for quantile in (0.25, 0.5, 0.75)
    ]
    for name, quantile, n_values, value in actual:
        min_rank = bisect_left(columns[name], value) + 1
        max_rank = bisect_right(columns[name], value)
        tolerance = 0.001 * n_values + 1
        assert n_values == len(columns[name])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * n_values <= max_rank + tolerance
        )


def test_frequent_values(spark, data_dir):
    columns = run_sql(
        f"SELECT user_id, movie_id, if({IS_HALF_STAR}, rating, NULL) AS rating FROM ratings",
        data_dir,
    )
    actual = frequent_values(spark, data_dir).collect()
    for name, values in columns.to_pydict().items():
        counts = Counter(str(value) for value in values if value is not None)
        n_values = counts.total()
        reported = {row.value_text: row for row in actual if row.column_name == name}
        assert {value for value, n in counts.items() if n >= 0.005 * n_values} <= set(
            reported
        )
        for value, row in reported.items():
            assert row.n_values == n_values
            assert (
                abs(row.approx_count - counts[value])
                <= 0.0025 * row.n_values
                <= counts[value]
            )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    user_id = F.when(bucket < 5, -1).when(bucket < 7, -2).otherwise(F.col("id"))
    ratings_df = spark.range(300_000).select(
        user_id.alias("user_id"),
        F.col("id").alias("movie_id"),
        F.lit(9.0).alias("rating"),
    )
    assert collect_sorted_tuples(estimates.find_frequent_values(ratings_df)) == [
        ("user_id", "-1", 300_000, pytest.approx(1_500, abs=750))
    ]
