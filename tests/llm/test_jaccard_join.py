from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsmith.llm import queries, sql
from reelsmith.llm.jaccard_join import JaccardJoin
from reelsmith.llm.prefix_filter import TokenSets
from reelsmith.llm.tiles import find_local_roots
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    min_component_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    get_final_plan,
    run_sql,
    collect_sorted_tuples,
)

NEAR_DUPLICATE_ROWS = [
    (1_000 - n, apply_random_edits(generate_text(n % 3, 50 + 20 * (n % 3)), n, n % 5))
    for n in range(150)
]
OVERLAP_CHAIN_ROWS = [
    (2_000 + n, " ".join(generate_text(9, 200).split()[3 * n : 3 * n + 60]))
    for n in range(40)
]
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            None,
            "",
            " \n",
            "One two",
            "one\tTWO",
            "one two three",
            "Ärger",
            "ärger",
            "a\xa0b",
            "a b",
        ]
    ),
    *[
        (20, generate_text(20)),
        (20, generate_text(20)),
        (21, generate_text(21)),
        (21, generate_text(22)),
        (None, generate_text(21)),
        (None, generate_text(23)),
    ],
    *[
        (30, generate_text(30, 30_000)),
        (31, apply_random_edits(generate_text(30, 30_000), 1, 100)),
        (32, "la " * 5_000),
        (33, "la " * 6),
    ],
]


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(
    rows: list[tuple], width: int, threshold: str
) -> tuple[list[frozenset], list[tuple[int, int]]]:
    sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(threshold)
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    return sets, [
        (a, b)
        for a, b, n in overlaps
        if n and n >= min_similarity * (len(sets[a]) + len(sets[b]) - n)
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=12),
    st.integers(1, 10),
)
def test_prefix_filter_has_no_false_negatives(sets, threshold_tenths):
    sizes = np.array([len(tokens) for tokens in sets])
    all_sets_mask = np.ones(len(sets), bool)
    token_sets = TokenSets(
        np.concatenate([sorted(tokens) for tokens in sets]),
        sizes,
        sizes,
        Fraction(threshold_tenths, 10),
    )
    actual = sorted(
        zip(
            *token_sets.similar(*token_sets.join_prefixes(all_sets_mask, all_sets_mask))
        )
    )
    pairs = [
        (i, j, len(a & b), len(a | b))
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
    ]
    assert actual == [
        (i, j, overlap)
        for i, j, overlap, union in pairs
        if 10 * overlap >= threshold_tenths * union
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_roots_match_connected_components(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert find_local_roots(src, dst, 20).tolist() == min_component_ids(
        list(range(20)), edges
    )


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_part"), [(4, "0.85", 200), (5, "0.8", 7)]
)
def test_components_match_brute_force(spark, width, threshold, sets_per_part):
    rows = [*NEAR_DUPLICATE_ROWS, *OVERLAP_CHAIN_ROWS, *EDGE_CASE_ROWS]
    ids, (sets, edges) = [doc_id for doc_id, _ in rows], brute_force(
        rows, width, threshold
    )
    join = JaccardJoin(
        width, float(threshold), block_bytes=100_000, sets_per_part=sets_per_part
    )
    components_df = join.components(
        with_conflicting_columns(documents(spark, rows), "component_id")
    )
    assert Counter(collect_sorted_tuples(components_df)) == Counter(
        zip(ids, map(len, sets), min_component_ids(ids, edges))
    )


def test_reports_each_similar_pair_of_distinct_sets_once(spark, as_if_large):
    rows = [*NEAR_DUPLICATE_ROWS, *OVERLAP_CHAIN_ROWS]
    sets, edges = brute_force(rows, 3, "0.7")
    canonical_ids = [
        min(
            doc_id
            for (doc_id, _), other_set in zip(rows, sets)
            if other_set == shingle_set
        )
        for shingle_set in sets
    ]
    expected = {
        (
            *sorted((canonical_ids[a], canonical_ids[b])),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in edges
        if sets[a] != sets[b]
    }
    pairs_df, membership_df = JaccardJoin(3, 0.7, sets_per_part=9).links(
        documents(spark, rows)
    )
    assert len(expected) > 1_000 and collect_sorted_tuples(pairs_df) == sorted(expected)
    assert collect_sorted_tuples(membership_df) == sorted(
        (doc_id, canonical_id) for (doc_id, _), canonical_id in zip(rows, canonical_ids)
    )


def test_deduplicate_keeps_lowest_id_and_threshold_is_inclusive(spark):
    def make_range_text(first: int, last: int) -> str:
        return " ".join(map(str, range(first, last + 1)))

    retained_rows = [
        (1, make_range_text(1, 20)),
        (3, make_range_text(101, 120)),
        (4, make_range_text(101, 116)),
        (5, None),
        (6, None),
        (7, "x"),
    ]
    duplicate_rows = [
        (2, make_range_text(1, 17)),
        (7, "x"),
        (None, "X"),
        *((doc_id, "x") for doc_id in range(100, 3_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*duplicate_rows, *retained_rows, (None, "y")])
    )
    deduped_df = JaccardJoin(1, 0.85).deduplicate(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted_tuples(
        deduped_df.select("doc_id", "text")
    ) == [(None, "y"), *retained_rows]


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, as_if_large):
    deduped_df = JaccardJoin().deduplicate(
        documents(spark, [(1, generate_text(1))] * 300 + [(2, generate_text(2))])
    )
    plan = get_final_plan(deduped_df)
    assert (
        plan.index("LeftSemi")
        < plan.index("Exchange hashpartitioning(key")
        < plan.index("partial_first(row")
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2]


def test_empty_input(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS, sample_dir, ["documents"])
    assert_same_table(queries.near_duplicate_groups(spark, sample_dir), expected)
