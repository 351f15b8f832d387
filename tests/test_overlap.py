"""Tests for the shuffle cost and tie-breaking of top-k item similarity."""

from pyspark.sql import functions as F

from reelsmith.operators.overlap import top_k_similar_items
from tests import brute_force
from tests.support import table, collect_sorted_tuples
from tests.traffic import traffic


def test_shuffles_under_two_bytes_per_comparison(spark):
    n_users, films_per_user = 500, 80
    film = F.xxhash64(F.pmod(F.xxhash64("id"), F.lit(3_000))).alias("film")
    df = spark.range(n_users * films_per_user).select(
        film, (F.col("id") % n_users).alias("user")
    )
    with traffic(spark) as metrics:
        assert (
            len(
                top_k_similar_items(
                    df, "film", "user", k=2, block_size=100_000
                ).collect()
            )
            == 6_000
        )
    assert metrics.shuffled_bytes < 2 * n_users * films_per_user**2


def test_ties_are_broken_by_lowest_id_regardless_of_audience_size(spark):
    users_by_film = {9: [1, 2], 1: [1, 2, 3, 4], 2: [1], 3: [2], 4: [1]}
    rows = [(film, user) for film, users in users_by_film.items() for user in users]
    result = top_k_similar_items(
        table(spark, "film bigint, user bigint", rows), "film", "user", k=1
    )
    assert collect_sorted_tuples(result) == brute_force.top_overlaps(rows, k=1)
