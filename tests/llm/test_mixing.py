from collections import Counter

import pytest

from reelsmith.llm import queries
from reelsmith.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def test_stream_prefixes_match_target_proportions(spark, as_if_large):
    sources = ["hot"] * 900 + ["mid"] * 300 + [None] * 60
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (n, generate_text(n, 10), "aa", source)
                for n, source in enumerate(sources)
            ],
        )
    )
    weights = {"hot": 1, "mid": 3, None: 1}
    mix = mix_sources(docs, weights, budget=5_005, max_epochs=2)
    stream = sorted(
        mix.documents(with_position=True).collect(), key=lambda row: row.position
    )
    assert mix.documents().dtypes == docs.dtypes
    assert [row.position for row in stream] == list(range(0, 5_000, 10))
    for end in range(5, 501, 5):
        assert Counter(row.source for row in stream[:end]) == {
            source: end // 5 * weight for source, weight in weights.items()
        }
    upsampled_ids = [row.doc_id for row in stream if row.source is None]
    assert (
        len(set(upsampled_ids[:60])) == 60
        and upsampled_ids[:40] != upsampled_ids[60:]
        and upsampled_ids[:60] != sorted(upsampled_ids[:60])
    )
    repartitioned_mix = mix_sources(
        docs.repartition(5, "text"), weights, budget=5_005, max_epochs=2
    )
    assert collect_sorted_tuples(repartitioned_mix.stream) == collect_sorted_tuples(
        mix.stream
    )


def test_edge_case_rows_with_budget_exceeding_available_data(spark):
    rows = [
        (1, None, "aa", "a"),
        (2, " ", "aa", "b"),
        (3, "x y", "aa", "a"),
        (3, "x y", "aa", "a"),
    ]
    rows += [
        (None, "z " * 50_000, None, None),
        (5, "x", "aa", "unweighted"),
        (6, "x", "aa", "zero"),
    ]
    mix = mix_sources(
        documents(spark, rows),
        {"a": 1, "b": 1, None: 2, "zero": 0},
        budget_share=9,
        max_epochs=2,
    )
    assert collect_sorted_tuples(mix.report().drop("source", "n_copies")) == [
        (None, 50_000, 50_000, 100_000.0, 100_000),
        (1, 0, 4, 8.0, 0),
        (2, 0, 0, 0.0, 0),
        (3, 2, 4, 8.0, 4),
        (3, 2, 4, 8.0, 4),
        (5, 1, 1, 0.0, 0),
        (6, 1, 1, 0.0, 0),
    ]


def test_budget_cutoff_can_fall_between_duplicate_rows(spark):
    rows = [
        (None, generate_text(0, 10), ("aa", "bb")[n % 2], "copied") for n in range(200)
    ]
    docs = documents(
        spark, rows + [(n, generate_text(n, 10), "aa", "varied") for n in range(200)]
    )
    mix = mix_sources(
        with_conflicting_columns(docs, "repeat", "origin"),
        {"copied": 1, "varied": 1},
        budget=1_000,
    )
    row_counts = Counter((row.source, row.taken) for row in mix.report().collect())
    assert row_counts == {
        ("copied", 10): 50,
        ("copied", 0): 150,
        ("varied", 10): 50,
        ("varied", 0): 150,
    }
    stream = mix.documents(with_position=True).collect()
    assert Counter(row.source for row in stream) == {"copied": 50, "varied": 50}
    assert sorted(row.position for row in stream) == list(range(0, 1_000, 10))


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", "aa", source) for source in ("b", None, "B", "😀", "￮", "b")]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "B": 5,
        "b": 2,
        "￮": 1,
        "😀": 5,
        None: 2,
    }


def test_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).report().collect() == []


def test_sample_documents(spark, sample_dir):
    size_by_id = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.source_mix(spark, sample_dir).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {
        source: (5, 2, 1)[index % 3]
        for index, source in enumerate(sorted(source_sizes))
    }
    budget = 1.5 * source_sizes.total()
    max_doc_size = max(size_by_id.values())
    targets = compute_capped_targets(source_sizes, weights, budget, 2)
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(size_by_id.items())
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    assert all(row.source_size == source_sizes[row.source] for row in rows)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert all(
        abs(sampled_sizes[source] - targets[source]) < max_doc_size
        for source in source_sizes
    )
    assert budget - max_doc_size < sampled_sizes.total() <= budget
