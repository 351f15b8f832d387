"""Tests for the shuffle cost and fuzzy join recall of content-based record linkage."""

import random

from reelsmith.operators.similarity import fuzzy_join
from reelsmith.plans.learning import matching
from tests import brute_force
from tests.support import table, collect_sorted_tuples
from tests.test_algorithms import apply_random_edits
from tests.traffic import traffic


def test_long_name_lookup_shuffles_few_rows(spark):
    profiles = spark.range(500).selectExpr(
        "id AS profile", "struct(array(md5(string(id))) AS names) AS facts"
    )
    with traffic(spark) as metrics:
        rows = matching._add_catalog_name_aliases(profiles, profiles).collect()
    assert len(rows) == 500 and all([row.name] == row.facts.names for row in rows)
    assert metrics.shuffled_rows < 70 * 500


def test_fuzzy_join_finds_all_pairs_near_long_string_threshold(spark):
    rng = random.Random(3)
    right = {"".join(rng.choices("abc", k=rng.randint(7, 13))) for _ in range(50)}
    left = {apply_random_edits(text, rng) for text in sorted(right) for _ in range(10)}
    input_dfs = table(spark, "a string", list(zip(left))), table(
        spark, "b string", list(zip(right))
    )
    distances = ((a, b, brute_force.edit_distance(a, b)) for a in left for b in right)
    assert collect_sorted_tuples(
        fuzzy_join(*input_dfs, "a", "b", long_from=10)
    ) == sorted(row for row in distances if row[2] <= 2)
