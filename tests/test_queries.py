"""Tests that compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.support import QUERIES, assert_same_table, run_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(spark, sample_dir, name):
    assert_same_table(
        QUERIES[name](spark, sample_dir), run_sql(get_reference_sql(name), sample_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables_in_non_utc_time_zone(
    spark, awkward_dir, settings, as_if_large, name
):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    expected = run_sql(get_reference_sql(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if get_reference_sql(name):
        assert_same_table(result, run_sql(get_reference_sql(name), empty_dir))
    else:
        assert all(row.n_values == 0 for row in result.collect())


def test_assert_same_table_detects_differences(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 0.5D), (2, NULL) AS t(a, b)")
    assert_same_table(df, df.orderBy("b"))
    for modified_df in (
        df.limit(1),
        df.fillna(0),
        df.selectExpr("a", "b * 1.000001 AS b"),
        df.toDF("a", "c"),
    ):
        with pytest.raises(AssertionError):
            assert_same_table(df, modified_df)


def test_pruned_catalog_equals_clean_catalog_without_sparse_columns(spark, awkward_dir):
    cleaned = run_sql(get_reference_sql("clean_catalog"), awkward_dir)
    dense_columns = [
        name
        for name in cleaned.column_names
        if cleaned[name].null_count * 10 < cleaned.num_rows * 9
    ]
    assert "title" in dense_columns and "tagline" not in dense_columns
    assert_same_table(
        QUERIES["clean_catalog_pruned"](spark, awkward_dir),
        cleaned.select(dense_columns),
    )
