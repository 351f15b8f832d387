"""Tests for toxicity features and scoring. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelsmith.llm import queries
from reelsmith.llm.toxicity import fit_toxicity_model, score_toxicity
from reelsmith.llm.toxicity_features import (
    CERTAIN,
    FEATURES,
    POSSIBLE,
    Lexicon,
    extract_dense_features,
    distinct_terms,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def features(*texts: str) -> list[dict]:
    lexicon = Lexicon(["idiot", "grum-"], np.array([[CERTAIN], [POSSIBLE]]))
    rows = extract_dense_features(
        pa.array(texts), pa.array([0] * len(texts)), lexicon
    ).to_pylist()
    return [dict(zip(FEATURES, row, strict=True)) for row in rows]


def test_features_detect_obfuscated_terms():
    (actual,) = features("YOU 1d10t, i.d.i.o.t and idiooooot! Grumpy in 1999")
    assert actual == pytest.approx(
        {
            **{
                "certain_density": 3 / 8,
                "certain_hits": 3,
                "likely_density": 3 / 8,
                "likely_hits": 3,
            },
            **{
                "strong_density": 3 / 8,
                "strong_hits": 3,
                "possible_density": 4 / 8,
                "possible_hits": 4,
            },
            **{
                "second_person_rate": 1 / 8,
                "aimed_hit_rate": 3 / 8,
                "second_person_proximity": 1 / 2,
            },
            **{
                "capital_rate": 4 / 43,
                "shouted_word_rate": 1 / 8,
                "punctuation_rate": 6 / 43,
            },
            **{
                "exclamation_rate": 1 / 8,
                "obfuscation_rate": 3 / 8,
                "obfuscated_hit_rate": 3 / 8,
            },
        }
    )


def test_features_do_not_leak_across_documents():
    _, second, empty = features("thank you", "idiot", "")
    assert (
        second["second_person_proximity"] == 0
        and not any(empty.values())
        and features("") == [empty]
    )
    terms, empty_text_terms = distinct_terms(
        pa.array(["Grump, grump grumpy ... a", ""])
    ).to_pylist()
    assert {entry["term"]: entry["n_words"] for entry in terms + empty_text_terms} == {
        **{"a": 1, "grump": 1, "grumpy": 1},
        **{"grum-": 2, "grump-": 2, "grumpy-": 1},
    }


def test_learns_unknown_insult_and_scores_edge_case_rows(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {f'blargh{n % 7 * 'x'}' * (n % 5 == 0)} {generate_text(-n, 20)}",
        )
        for n in range(500)
    ]
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (None, generate_text(1) + " bl4rgh"),
        (-3, generate_text(1, 100_000)),
        (-4, "x"),
        (-4, "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_case_rows), "score", "rawPrediction"
    )
    edge_case_labels = [(None, 1), (1, None), (0, 0), (10**6, 1)]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels,
    )
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels, n_trees=4)).collect()
    scored_by_id = {row.doc_id: row for row in scored}
    assert [n for n in range(400, 500) if scored_by_id[n].predicted] == list(
        range(400, 500, 5)
    )
    assert len(scored) == 506 and all(
        0 <= row.score <= 1 and row.features == "mine" for row in scored
    )
    assert [scored_by_id[n].predicted for n in (-1, -2, -3, -4, None)] == [
        0,
        0,
        0,
        0,
        1,
    ]


def test_single_class_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    empty_df = documents(spark, [])
    all_toxic_model = fit_toxicity_model(docs, table(spark, LABELS_SCHEMA, [(1, 1)]))
    no_labels_model = fit_toxicity_model(empty_df, table(spark, LABELS_SCHEMA, []))
    assert (
        collect_sorted_tuples(
            score_toxicity(docs, all_toxic_model).select("score", "predicted")
        )
        == [(1.0, 1)] * 2
    )
    assert (
        collect_sorted_tuples(
            score_toxicity(docs, no_labels_model).select("score", "predicted")
        )
        == [(0.0, 0)] * 2
    )
    assert score_toxicity(empty_df, no_labels_model).collect() == []


def test_held_out_metrics_meet_thresholds(spark, sample_dir):
    scored_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    labelled_rows = [
        (label["toxic"], scored_by_id[label["doc_id"]])
        for label in read_sample_rows(sample_dir, "labels")
    ]
    held_out = [(toxic, row) for toxic, row in labelled_rows if row.held_out]
    assert np.mean([row.predicted for toxic, row in held_out if toxic]) >= 0.8
    assert np.mean([row.predicted for toxic, row in held_out if not toxic]) <= 0.03
    assert np.mean([(row.score - toxic) ** 2 for toxic, row in held_out]) < 0.04
