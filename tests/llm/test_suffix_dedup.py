import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelsmith.llm import queries
from reelsmith.llm.blocks import DocumentBlocks
from reelsmith.llm.suffix_dedup import find_repeated_spans, remove_repeated_spans
from reelsmith.llm.suffix_sort import refine_buckets
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(texts):
        for offset in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[offset : offset + window_size], rank)
    results = []
    for (doc_id, _), (rank, data) in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if min_rank_by_window[data[offset : offset + window_size]] < rank:
                duplicate_mask[offset : offset + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def run_suffix_dedup(docs, *args) -> Counter:
    rows = find_repeated_spans(docs, *args).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in rows
    )


@settings(deadline=None)
@given(st.text("ab", min_size=8, max_size=120), st.integers(1, 4), st.integers(8, 50))
def test_suffixes_are_sorted_and_bucketed_by_common_prefix(base_text, repeats, depth):
    data = base_text.encode() * repeats
    suffixes, pointers = refine_buckets(
        np.frombuffer(data, np.uint8), np.arange(len(data) - 7), depth
    )
    full_window_offsets = [offset for offset in suffixes if offset + depth <= len(data)]
    windows = [data[offset : offset + depth] for offset in full_window_offsets]
    assert sorted(suffixes) == list(range(len(data) - 7)) and windows == sorted(windows)
    assert (
        len(set(zip(windows, pointers[full_window_offsets])))
        == len(set(windows))
        == len(set(pointers[full_window_offsets]))
    )


@pytest.mark.parametrize("block_bytes", [8_000, 10_000_000])
def test_edge_case_rows_match_brute_force(spark, block_bytes):
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 20_000)
    rows = [
        *enumerate([None, "", " ", "short", "short", base_text, base_text]),
        *[
            (10, base_text[:49]),
            (11, base_text[100:150]),
            (12, base_text[:50] + base_text[-50:]),
        ],
        *[(20, "a" * 70_000), (21, "b" + "a" * 50), (22, "ab" * 300), (23, "ba" * 300)],
        *[
            (30, long_text),
            (31, apply_random_edits(long_text, 3, 40)),
            (-5, long_text[40_000:40_200]),
            (32, generate_text(4) * 3),
        ],
        *[
            (40, generate_text(5)),
            (40, generate_text(5)),
            (40, generate_text(5) + "!"),
            (None, generate_text(5)),
            (None, generate_text(6)),
            (None, generate_text(6)),
        ],
        *[
            (50, generate_text(7)[:40]),
            (51, generate_text(7)[40:80]),
            (52, generate_text(7)),
        ],
        *[
            (60, generate_text(8, 80, "cc")),
            (61, generate_text(8, 30, "cc")),
            (62, "\0" * 60),
            (63, "\0" * 99),
        ],
    ]
    assert run_suffix_dedup(
        with_conflicting_columns(documents(spark, rows), "spans"), 50, block_bytes
    ) == Counter(brute_force(rows, 50))


@pytest.mark.parametrize("size", [8, 13, 300])
def test_custom_window_sizes_on_repetitive_text(spark, size):
    rng = random.Random(size)
    parts = ["".join(rng.choices("abc", k=rng.randint(1, size))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 15))))
        for doc_id in range(80)
    ]
    assert run_suffix_dedup(documents(spark, rows), size, 300 * size) == Counter(
        brute_force(rows, size)
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(0, 12)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 5)} {passage} {generate_text(-doc_id, 3, 'bb')}",
        )
        for doc_id in range(1, 3_000)
    ]
    assert run_suffix_dedup(documents(spark, rows), 50, 100_000) == Counter(
        brute_force(rows, 50)
    )


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    rows = [
        (1, generate_text(1, 20)),
        *[(2, generate_text(1, 30))] * 900,
        (3, generate_text(1, 40)),
    ]
    blocks = DocumentBlocks.of(documents(spark, rows), F.col("lang"), 30_000)
    assert (
        max(row["count"] for row in blocks.rows.groupBy("block").count().collect())
        < 200
    )
    assert run_suffix_dedup(
        with_conflicting_columns(documents(spark, rows)), 50, 30_000
    ) == Counter(brute_force(rows, 50))


def test_span_removal_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(1)
    docs = with_conflicting_columns(
        documents(
            spark, [(1, f"ä{passage}é"), (2, f"Ĥ{passage}è"), (3, None), (4, passage)]
        )
    )
    docs = docs.withColumns(
        {
            "at": F.lit(0).cast("timestamp"),
            "nested": F.array(F.struct(F.lit(1.5).alias("x"))),
        }
    )
    deduped_df = remove_repeated_spans(docs)
    assert (
        deduped_df.dtypes == docs.dtypes
        and deduped_df.drop("text").exceptAll(docs.drop("text")).isEmpty()
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: f"ä{passage}é",
        2: "Ĥè",
        3: None,
        4: "",
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert run_suffix_dedup(documents(spark, rows)) == Counter(brute_force(rows, 50))


def test_sample_documents_match_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(rows, brute_force(rows, 50))
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, str(data_root / "sf0.001"))
    ) == sorted(expected)
