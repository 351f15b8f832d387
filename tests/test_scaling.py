"""Tests for query plan properties that matter only at scale: pruning, shuffles and data skew."""

import re

import pytest
from pyspark.sql import functions as F

from reelsmith.operators import joins
from reelsmith.operators.grouping import dedup_keep_first
from reelsmith.operators.ordering import number_rows
from reelsmith.plans.films.reconcile import clean_and_join_sources
from reelsmith.plans.infoboxes.cleaning import clean_infoboxes
from reelsmith.plans.ratings.counts import build_movies_with_ratings
from reelsmith.sources.tables import read_table
from reelsmith.workspace import repartition_if_small
from tests import samples
from tests.support import QUERIES, get_final_plan

N_ROWS = 60_000


@pytest.fixture
def small_skew_limits(settings):
    """Lower the adaptive query execution (AQE) thresholds to suit test-sized data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have ``film`` set to 1."""
    film_id = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 1_000)
    return spark.range(N_ROWS, numPartitions=16).select(
        F.col("id").alias("pos"), film_id.alias("film")
    )


def max_rows_per_task(df) -> int:
    """Return the largest number of output rows produced by a single task."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == N_ROWS
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_source_join_splits_skewed_imdb_id_across_tasks(
    spark, skewed, small_skew_limits
):
    infoboxes_df = samples.make_source_df(
        spark,
        "infoboxes",
        samples.infobox_rows(list(map(samples.infobox, range(1_000)))),
    )
    literal_cols = {
        name: F.lit(value).cast("string")
        for name, value in samples.catalog_row(1).items()
    }
    catalog_df = skewed.withColumns(
        {**literal_cols, "imdb_id": F.format_string("tt%07d", "film")}
    )
    assert (
        max_rows_per_task(
            clean_and_join_sources(infoboxes_df, catalog_df).select(
                "catalog_pos", "title_wiki"
            )
        )
        < N_ROWS / 10
    )


def test_rating_counts_join_splits_skewed_film_id_across_tasks(
    spark, skewed, small_skew_limits
):
    ratings_df = samples.make_source_df(
        spark, "ratings", [(1, film_id, 4.0, 0) for film_id in range(1_000)]
    )
    assert (
        max_rows_per_task(build_movies_with_ratings(skewed, ratings_df, key="film"))
        < N_ROWS / 10
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, films_df: joins.lookup(skewed_df, films_df, "film"),
        lambda skewed_df, films_df: joins.left_enrich(
            skewed_df, films_df, "film", "film"
        ),
        lambda skewed_df, films_df: joins.join_with_suffixes(
            films_df, skewed_df, "film", ("_a", "_b")
        ),
    ],
    ids=["lookup", "left_enrich", "join_with_suffixes"],
)
def test_skew_join_applies_between_aggregations_on_join_key(
    skewed, small_skew_limits, join
):
    joined_df = join(skewed, skewed.groupBy("film").count())
    assert "skew=true" in get_final_plan(dedup_keep_first(joined_df, ["film"], ["pos"]))


def test_number_rows_splits_skewed_group_across_tasks(skewed, small_skew_limits):
    assert (
        max_rows_per_task(number_rows(skewed, "n", ["pos"], within=["film"]))
        < N_ROWS / 6
    )


def test_records_are_parsed_once_in_jvm_and_deduplicated_before_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(QUERIES["reconcile_films"](spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_cleaning_does_not_reduce_size_estimate_for_broadcast_joins(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "infoboxes")
    raw_size, cleaned_size = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        for df in (raw_df, clean_infoboxes(raw_df))
    )
    assert cleaned_size > raw_size


def test_pivot_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_final_plan(QUERIES["rating_count_pivot"](spark, sample_dir))
    assert (
        plan.count("Exchange") == 1
        and "partial_count" in plan
        and "epoch_s" not in plan
    )


def test_adult_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(adult,False)" in get_final_plan(
        QUERIES["clean_catalog"](spark, sample_dir)
    )


def test_only_medium_sized_input_is_repartitioned(spark):
    tiny_df, medium_df, huge_df = (
        spark.range(n_rows) for n_rows in (10, 10**6, 10**12)
    )
    assert (
        repartition_if_small(tiny_df) is tiny_df
        and repartition_if_small(huge_df) is huge_df
    )
    assert (repartition_if_small(medium_df) is medium_df) == (
        spark.sparkContext.defaultParallelism == 1
    )
