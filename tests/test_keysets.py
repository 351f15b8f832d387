"""Tests for semi-join and anti-join filtering with ``KeySet``."""

import pytest

from reelsmith.operators.keysets import KeySet
from tests.support import table, collect_sorted_tuples
from tests.traffic import traffic


@pytest.mark.parametrize("max_words", [1, 1_000])
def test_results_are_exact_regardless_of_filter_saturation(spark, max_words):
    key_set = KeySet(
        table(spark, "id bigint", [(None,), (0,), *zip(range(0, 300, 3))]), max_words
    )
    df = table(spark, "id bigint", [(None,), (3,), (4,), *zip(range(200))])
    assert collect_sorted_tuples(key_set.matching(df)) == sorted(
        zip([3, *range(0, 200, 3)])
    )
    assert collect_sorted_tuples(key_set.others(df)) == [
        (None,),
        *sorted((n,) for n in [4, *range(200)] if n % 3),
    ]


def test_most_unmatched_rows_are_not_shuffled(spark, as_if_large):
    key_set = KeySet(spark.range(0, 20_000, 100))
    with traffic(spark) as metrics:
        assert len(key_set.others(spark.range(20_000)).collect()) == 19_800
    assert metrics.shuffled_rows < 2_000
