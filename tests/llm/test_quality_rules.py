import random
import re
from collections import Counter

import numpy as np
import pytest

from reelsmith.llm import queries
from reelsmith.llm.quality_rules import (
    filter_by_quality,
    evaluate_quality,
    learn_cutoffs,
)
from reelsmith.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_final_plan, table, collect_sorted_tuples


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def generate_text_with_symbols(seed: int) -> str:
    return " ".join(
        word + "#" * (index % 3 == 0)
        for index, word in enumerate(generate_text(seed).split())
    )


def test_merged_sketches_match_single_sketch_and_satisfy_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2_700).tolist()
    values_df = table(
        spark,
        "half int, value double",
        [(0, None), *((n % 2, value) for n, value in enumerate(values))],
    )
    merged_df = merge_sketches(build_sketches(values_df, ["half"], "value"), [])
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        build_sketches(values_df, [], "value")
    )
    n, *estimates = estimate_quantiles(
        merged_df, [], {"a": 0.05, "b": 0.5, "c": 0.99}
    ).first()
    exact = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert n == 3_000 and estimates == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_base_counts_for_edge_case_rows(spark):
    rng = random.Random(0)
    eight_words = "a b c d e f g h "
    texts = [
        None,
        "",
        " \n\t",
        eight_words,
        "a " * 8,
        "a " * 9,
        eight_words * 2,
        "x\n\nx\nx\r\n \n \nx ",
        "😀\xa0é\x0bb\x1cc <&>",
    ]
    texts += [
        generate_text(1, 60_000) + " " + generate_text(1, 500),
        f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
        generate_text(4, 20),
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "#"], k=rng.randrange(300)))
        for _ in range(60)
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(5), None, None),
        (7, generate_text(6), None, "x"),
        (7, generate_text(6), None, "x"),
    ]
    results = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    ).collect()
    assert Counter(tuple(row)[:7] for row in results) == Counter(
        expected_base_counts(*row[:2]) for row in rows
    )
    assert all(row.kept is False for row in results if row.base_failed)
    assert (
        None not in {row.kept for row in results}
        and len({row.kept for row in results if row.source == "x"}) == 1
    )


def test_cutoffs_are_per_source_with_language_fallback_for_small_groups(
    spark, as_if_large
):
    rows = [(n, generate_text(n), "aa", None) for n in range(300)]
    rows += [
        (n, generate_text_with_symbols(n), ("aa", None)[n % 2], "code")
        for n in range(300, 420)
    ]
    rows += [
        (900, generate_text_with_symbols(1), "aa", None),
        (901, generate_text_with_symbols(1), "aa", "rare"),
    ]
    rows += [(902, generate_text_with_symbols(1), None, "rare")]
    rows += [
        (903, generate_text(1).upper(), None, "code"),
        (904, "too short", "aa", "code"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "symbols")
    failed_rules_by_id = {
        row.doc_id: row.failed_rules
        for row in evaluate_quality(docs).where("NOT kept").collect()
    }
    assert failed_rules_by_id == {
        900: ["symbols"],
        901: ["symbols"],
        903: ["capitals"],
        904: [],
    }
    filtered_df = filter_by_quality(docs, learn_cutoffs(docs))
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs.where(~docs.doc_id.isin(*failed_rules_by_id))
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(filtered_df))


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    expected = [
        expected_base_counts(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert sorted(tuple(row)[:7] for row in results_by_id.values()) == sorted(expected)
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in read_sample_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labeled_results
                if is_good and not row.base_failed
            ]
        )
        > 0.98
    )
    assert np.mean([row.kept for is_good, row in labeled_results if not is_good]) < 0.1
