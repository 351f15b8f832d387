"""Quality rules with adaptive cutoffs per language and source, implemented entirely as Spark expressions.

Each signal's distribution is sketched per language and source. A document fails a rule if its signal lies far
outside its group's interquartile range (IQR), so no rows are dropped from a group without outliers. A group with
too few documents falls back to its language's merged sketch, and a small language to the corpus-wide sketch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import let, matching_condition_names
from reelsmith.llm.columns import WORD_PATTERN, text_or_empty, unpack_row
from reelsmith.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from reelsmith.operators.joins import lookup
from reelsmith.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class QualityRule:
    """An outlier rule on the ratio ``count / per`` that rejects low values, high values or both.

    ``least_spread`` is the minimum IQR, which applies to groups with very little variance.
    """

    count: str
    per: str
    least_spread: float
    fails_low: bool = False
    fails_high: bool = True

    @property
    def signal(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = {
    "word_length": QualityRule(
        "word_chars", "n_words", least_spread=0.75, fails_low=True
    ),
    "symbols": QualityRule("n_symbols", "n_words", least_spread=0.03),
    "letters": QualityRule(
        "n_letters", "word_chars", least_spread=0.08, fails_low=True, fails_high=False
    ),
    "capitals": QualityRule("n_capitals", "word_chars", least_spread=0.06),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", least_spread=0.15),
    "repeated_words": QualityRule("n_repeat_words", "n_words", least_spread=0.09),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, ``failed_rules``, ``lang`` and ``source``.

    A text fails the base check if it has fewer than 20 words or over 30% of its words are in repeated 8-word windows.
    Cutoffs are computed from the remaining documents and lie ``iqr_multiplier`` IQRs beyond the quartiles. A value
    equal to a cutoff passes. Null text has no words, and a null language or source forms its own group. Duplicate
    rows are all counted and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    stats_df = materialize(
        docs.select(
            "doc_id", _group(), compute_text_stats(text_or_empty()).alias("counts")
        )
    )
    count_cols = stats_df.schema["counts"].dataType.names
    stats_df = stats_df.select("doc_id", "group", "counts.*")
    evaluated_df = _apply_quality_rules(
        stats_df,
        _compute_cutoffs(stats_df, rules, iqr_multiplier, min_group_size),
        rules,
    )
    return evaluated_df.select(
        "doc_id",
        *count_cols[:5],
        "base_failed",
        "kept",
        "failed_rules",
        *count_cols[5:],
        "group.*",
    )


def learn_cutoffs(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return the :func:`evaluate_quality` cutoffs: one row per ``group``, with a ``low``/``high`` struct per rule."""
    stats_df = materialize(
        docs.select(_group(), compute_text_stats(text_or_empty()).alias("counts"))
    )
    return _compute_cutoffs(
        stats_df.select("group", "counts.*"), rules, iqr_multiplier, min_group_size
    )


def filter_by_quality(
    docs: DataFrame, cutoffs: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Return the passing rows unchanged. Groups missing from ``cutoffs`` get only the base check."""
    stats_df = docs.select(
        F.struct("*").alias("row"),
        _group(),
        F.inline(F.array(compute_text_stats(text_or_empty()))),
    )
    return unpack_row(_apply_quality_rules(stats_df, cutoffs, rules).filter("kept"), {})


def compute_text_stats(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Lines without a word are ignored."""

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in stats.items()]
        )

    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words, lambda words: let(all_lines, lambda lines: build_stats(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate window. The sort is skipped for texts without duplicate windows."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, index - 1)["window"],
                F.get(sorted_entries, index + 1)["window"],
            )

        duplicate_starts = F.filter(sorted_entries, is_duplicate)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        duplicate_starts,
                        lambda start: F.sequence(start, start + last_offset),
                    )
                )
            )
        )

    def count_from_windows(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(entries), count_covered_words)
        )

    last_offset = REPEAT_WINDOW - 1
    windows = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *[F.get(words, start + n) for n in range(REPEAT_WINDOW)]
        ),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(windows, count_from_windows)
    ).otherwise(0)


def _group() -> Column:
    """Wrap the language and source in a struct to form a null-safe join key."""
    return F.struct("lang", "source").alias("group")


def _fails_base_check() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _compute_cutoffs(
    stats_df: DataFrame,
    rules: Mapping[str, QualityRule],
    iqr_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    signals_df = stats_df.filter(~_fails_base_check()).withColumns(
        {name: rule.signal for name, rule in rules.items()}
    )
    sketches = build_sketches(
        signals_df.unpivot("group", list(rules), "rule", "value"),
        ["group", "rule"],
        "value",
    )
    sketches = materialize(sketches).withColumn("language", F.struct("group.lang"))

    def compute_quartiles(level: str, *by: str) -> DataFrame:
        quantiles_df = estimate_quantiles(
            merge_sketches(sketches, [*by, "rule"]),
            [*by, "rule"],
            {"q1": 0.25, "q3": 0.75},
        )
        has_enough_rows = F.col("n") >= (min_group_size if by else 0)
        return quantiles_df.select(
            *by, "rule", F.when(has_enough_rows, F.struct("q1", "q3")).alias(level)
        )

    quartiles_df = lookup(
        compute_quartiles("own", "group", "language"),
        compute_quartiles("wider", "language"),
        ["language", "rule"],
    )
    quartiles_df = lookup(quartiles_df, compute_quartiles("widest"), "rule")
    q1, q3 = (F.coalesce("own", "wider", "widest")[name] for name in ("q1", "q3"))

    def compute_bounds(rule: QualityRule) -> Column:
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = F.when(F.lit(rule.fails_low), q1 - margin)
        high = F.when(F.lit(rule.fails_high), q3 + margin)
        return F.struct(low.alias("low"), high.alias("high"))

    cutoff_cols = [
        F.max(F.when(F.col("rule") == name, compute_bounds(rule))).alias(name)
        for name, rule in rules.items()
    ]
    return materialize(quartiles_df.groupBy("group").agg(*cutoff_cols))


def _apply_quality_rules(
    stats_df: DataFrame, cutoffs: DataFrame, rules: Mapping[str, QualityRule]
) -> DataFrame:
    violations = {
        name: (rule.signal < F.col(name)["low"]) | (rule.signal > F.col(name)["high"])
        for name, rule in rules.items()
    }
    evaluated_df = lookup(stats_df, cutoffs, "group", "left")
    evaluated_df = evaluated_df.withColumns(
        {
            "base_failed": _fails_base_check(),
            "failed_rules": matching_condition_names(violations),
        }
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
