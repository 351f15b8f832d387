import zlib
from collections import Counter

import numpy as np
import pytest

from reelsmith.llm import queries
from reelsmith.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

# The language "two" is written in two scripts (Latin and Cyrillic).
STYLE_LABELS = [("aa", "two"), ("cc", "two"), ("bb", "one")]
EXAMPLES = [
    (n, generate_text(n, 100, style), lang)
    for n, (style, lang) in enumerate(STYLE_LABELS * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (900, generate_text(1, 100, "bb"), None),
        (901, None, "none"),
        (902, "123", "digits"),
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, EXAMPLES + ignored_rows)),
        examples_per_language=40,
    )


def predict_languages(spark, model, texts: list) -> list[tuple]:
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "Score", "rejected"
    )
    rows = sorted(identify_languages(docs, model).collect(), key=lambda row: row.doc_id)
    assert all(0 <= row.score <= 1 and row.row == "mine" for row in rows)
    return [(row.lang_pred, row.rejected) for row in rows]


def test_fits_separate_centroids_for_each_script(spark, model):
    assert Counter(model.languages) == {"one": 3, "two": 3}
    assert all(
        model.classify(generate_text(999, 300, style), 0.6)[1] > 0.9
        for style in ("aa", "cc")
    )
    texts = [
        generate_text(999, n_words, style)
        for n_words in (3, 50_000)
        for style in ("aa", "bb", "cc")
    ]
    assert (
        predict_languages(spark, model, texts * 2)
        == [("two", False), ("one", False), ("two", False)] * 4
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    unknown_language_texts = [
        "αυτό είναι ένα κείμενο",
        "the quick brown fox would jump over every lazy dog",
    ]
    assert [
        rejected
        for _, rejected in predict_languages(spark, model, unknown_language_texts)
    ] == [True, True]
    assert (
        predict_languages(spark, model, [None, "", " 12 ?! Ⅷ"]) == [("und", True)] * 3
    )


def test_alphanumeric_identifier_does_not_affect_short_text_prediction(model):
    # This is a dummy value, not a real key.
    dummy_key = "QXJ7WVZ4GXQJ63CWDXVQ"
    text = generate_text(7, 4)
    assert model.classify(f"{dummy_key} {text}", 0.6) == model.classify(text, 0.6)
    assert model.classify("2020дани", 0.6) == model.classify("дани", 0.6)
    language, _, rejected = model.classify(dummy_key, 0.6)
    assert language in model.languages and rejected


def test_prediction_uses_full_text(spark, model):
    assert predict_languages(
        spark, model, [f"{'ka ' * 3_000}{generate_text(1, 20_000, 'bb')}"]
    ) == [("one", False)]


def test_model_is_independent_of_ids_and_partitioning(spark, model):
    shuffled_df = documents(
        spark, [(None, text, lang) for _, text, lang in reversed(EXAMPLES)]
    ).repartition(2, "text")
    assert np.array_equal(
        fit_language_model(shuffled_df, examples_per_language=40).centroids,
        model.centroids,
    )


def test_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_predictions_df = identify_languages(
        documents(spark, [(1, "text")]), fit_language_model(documents(spark, []))
    )
    assert collect_sorted_tuples(
        untrained_predictions_df.select("lang_pred", "score", "rejected")
    ) == [("und", 0.0, True)]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert (
        len(rows) == len(lang_by_id) and np.mean([row.rejected for row in rows]) < 0.01
    )
