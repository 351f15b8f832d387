from collections import Counter

import corpus_pipeline
from reelsmith.llm import bpe
from reelsmith.workspace import materialize
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SHARED_PASSAGE = generate_text(500, 60)
CLEAN_ROWS = [
    (n, generate_text(n, 120, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["aa", "bb"] * 30)
]
REJECTED_ROWS = [
    (100, None),
    (101, ""),
    (102, "12 34"),
    (103, "αυτό είναι ένα κείμενο", None),
]
DUPLICATE_ROWS = [
    (110, CLEAN_ROWS[0][1]),
    (111, apply_random_edits(CLEAN_ROWS[2][1], 1, 1)),
    CLEAN_ROWS[4],
]
SHARED_PASSAGE_ROWS = [
    (120, f"{generate_text(120)}|{SHARED_PASSAGE}"),
    (121, f"{generate_text(121)}#{SHARED_PASSAGE}"),
    (122, CLEAN_ROWS[6][1][:200]),
]
EDGE_CASE_ROWS = [
    (None, generate_text(130), None, None),
    (131, generate_text(131, 30_000)),
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(
            spark,
            CLEAN_ROWS
            + REJECTED_ROWS
            + DUPLICATE_ROWS
            + SHARED_PASSAGE_ROWS
            + EDGE_CASE_ROWS,
        ),
        "score",
        "rejected",
        "position",
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    raw, lang_filtered, doc_deduped, passage_deduped, mixed, encoded = (
        output.collect() for output in outputs
    )

    def count_ids(rows: list) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert sorted(count_ids(raw) - count_ids(lang_filtered)) == [100, 101, 102, 103]
    assert sorted(count_ids(lang_filtered) - count_ids(doc_deduped)) == [4, 110, 111]
    text_by_id = {row.doc_id: row.text for row in passage_deduped}
    assert text_by_id == {
        row[0]: row[1]
        for row in [
            *CLEAN_ROWS,
            *EDGE_CASE_ROWS,
            SHARED_PASSAGE_ROWS[0],
            (121, f"{generate_text(121)}#"),
        ]
    }
    assert all(
        row.n_chars == len(row.text) and row.score == row.position == "mine"
        for row in mixed
    )
    n_deduped_words, n_mixed_words = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (passage_deduped, mixed)
    )
    assert (
        max(count_ids(mixed).values()) == 2
        and n_deduped_words < n_mixed_words <= 1.5 * n_deduped_words
    )
    tokens = bpe.load_vocabulary().tokens
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.round_trips for row in encoded
    )
    assert all(
        b"".join(map(tokens.get, row.token_ids)).decode() == text_by_id[row.doc_id]
        for row in encoded
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
