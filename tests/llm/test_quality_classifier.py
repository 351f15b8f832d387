import random

import numpy as np
import pyarrow as pa
import pytest

from reelsmith.llm.quality_classifier import (
    _compute_loss_and_gradients,
    _extract_packed_features,
    fit_ordinal_model,
)
from reelsmith.llm.tables import read_corpus_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import table, collect_sorted_tuples

RATINGS_SCHEMA = "doc_id bigint, grade double"


def generate_corrupted_text(seed: int, grade: int) -> str:
    """Generate synthetic text for a grade from 1 to 5, where lower grades have more corrupted words."""
    rng = random.Random(seed)
    words = generate_text(seed, 150).split()
    return " ".join(
        word.upper() + "!!" if rng.random() < (5 - grade) / 6 else word
        for word in words
    )


def test_gradient_matches_finite_differences():
    features = _extract_packed_features(
        pa.array([generate_corrupted_text(n, n % 3 + 1) for n in range(9)] + [""]), 16
    )
    grades = pa.array([n % 3 + 1.0 for n in range(10)])
    batch = pa.record_batch(
        [grades, *features.flatten()], ["label", "columns", "values"]
    )

    def compute_loss_and_grad(params: np.ndarray) -> np.ndarray:
        (result,) = _compute_loss_and_gradients(
            [batch], np.array([1.0, 2.0, 3.0]), params[16:], params[:16]
        )
        return np.frombuffer(result["sums"][0].as_py())

    params = np.append(np.random.default_rng(0).normal(0, 0.3, 16), [-1, 1])
    numerical_grad = [
        (
            compute_loss_and_grad(params + step)[0]
            - compute_loss_and_grad(params - step)[0]
        )
        / 2e-6
        for step in np.eye(18) * 1e-6
    ]
    assert compute_loss_and_grad(params)[1:] == pytest.approx(numerical_grad, abs=1e-5)


def test_predicts_five_grades_on_held_out_and_edge_case_documents(spark):
    rows = [(n, generate_corrupted_text(n, n % 5 + 1)) for n in range(600)]
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (None, generate_corrupted_text(1, 5)),
        (-3, generate_text(1, 100_000)),
        (-4, "x"),
        (-4, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows), "kept")
    ratings = table(
        spark,
        RATINGS_SCHEMA,
        [(n, n % 5 + 1.0) for n in range(400)] + [(None, 1.0), (7, None), (10**6, 2.0)],
    )
    model = fit_ordinal_model(docs, ratings)
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )

    scored = model.score(docs, min_grade=4).collect()
    by_id = {row.doc_id: row for row in scored}
    assert (
        np.mean([abs(by_id[n].expected_grade - (n % 5 + 1)) for n in range(400, 600)])
        < 0.3
    )
    assert np.mean([by_id[n].kept == (n % 5 + 1 >= 4) for n in range(400, 600)]) > 0.95
    assert len(scored) == 606 and all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in scored
    )
    assert (
        by_id[-1].expected_grade == by_id[-2].expected_grade
        and by_id[None].kept
        and by_id[None].label == "mine"
    )


def test_fewer_than_two_grades_and_empty_input(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    columns = ("expected_grade", "tail_probability", "kept")
    untrained_model, single_grade_model = (
        fit_ordinal_model(docs, table(spark, RATINGS_SCHEMA, rows))
        for rows in ([], [(1, 3.0)])
    )
    assert (
        collect_sorted_tuples(untrained_model.score(docs, 1).select(*columns))
        == [(None, None, True)] * 2
    )
    assert (
        collect_sorted_tuples(single_grade_model.score(docs, 4).select(*columns))
        == [(3.0, 0.0, False)] * 2
    )
    assert single_grade_model.score(documents(spark, []), 1).collect() == []


def test_accuracy_on_held_out_sample_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_ordinal_model(docs, labels.filter("doc_id % 3 > 0"), "quality")
    held_out_rows = (
        model.score(docs, 1).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    )
    assert np.mean([row.kept for row in held_out_rows if row.quality]) > 0.98
    assert np.mean([row.kept for row in held_out_rows if not row.quality]) < 0.15
