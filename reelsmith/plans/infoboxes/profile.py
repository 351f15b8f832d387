"""Infobox data profiling, used to develop and maintain the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import (
    cell_items,
    cell_kind,
    cell_list,
    flatten_text,
    has_value,
)
from reelsmith.functions.dates import FULL_DATE_PATTERNS, date_in
from reelsmith.functions.money import (
    GROUPED_DOLLARS,
    SCALED_DOLLARS,
    collapse_range,
    dollars_in,
    strip_citations,
)
from reelsmith.operators import filters, profiling, records
from reelsmith.operators.columns import evaluate_once
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import number_rows
from reelsmith.operators.shaping import explode_labelled_rows, union_with_label
from reelsmith.plans.infoboxes import rules
from reelsmith.plans.infoboxes.cleaning import get_raw_cell, rejection
from reelsmith.workspace import checkpoint, materialize

# Strict draft and final versions of the money patterns, and two patterns for a running time in minutes.
MONEY_PATTERNS = {
    "draft_scaled": r"\$\d+\.?\d*\s*[mb]illion",
    "draft_grouped": r"\$\d{1,3}(?:,\d{3})+",
    "scaled": SCALED_DOLLARS,
    "grouped": GROUPED_DOLLARS,
}
MINUTES_PATTERNS = {"minutes_only": r"\A\d*\s*minutes\z", "minutes_first": r"\A\d*\s*m"}
FIELD_PATTERNS = {
    "Box office": MONEY_PATTERNS,
    "Budget": MONEY_PATTERNS,
    "Running time": MINUTES_PATTERNS,
}

# Check name -> (field, pattern names). Each check reports the field's values that match none of those patterns.
PATTERN_CHECKS = {
    "box_office_draft": ("Box office", ["draft_scaled", "draft_grouped"]),
    "box_office": ("Box office", ["scaled", "grouped"]),
    "budget": ("Budget", ["scaled", "grouped"]),
    "running_time_draft": ("Running time", ["minutes_only"]),
    "running_time": ("Running time", ["minutes_first"]),
}


def count_keys_by_stage(parsed_df: DataFrame) -> DataFrame:
    """Count and number the 'raw' keys of all extracted and parsed records and the 'harmonised' keys of the films."""
    synonyms = {**rules.SYNONYMS, rules.ALT_TITLES: rules.ALT_TITLE_KEYS}
    raw_keys = F.map_keys("record")
    harmonised_keys = F.array_distinct(
        F.transform(raw_keys, lambda key: records.resolve_field_name(key, synonyms))
    )
    stages = {
        "raw": [raw_keys.alias("keys")],
        "harmonised": [F.when(rejection().isNull(), harmonised_keys).alias("keys")],
    }
    stage_keys_df = parsed_df.select(explode_labelled_rows("stage", stages))
    counts_df = records.key_catalog(stage_keys_df, F.col("keys"), ["stage"])
    return number_rows(counts_df, "sort_no", ["key_name"], within=["stage"])


def find_non_string_cells(films_df: DataFrame) -> DataFrame:
    """Return the non-string cells of the parsed fields, with their type, flattened text and, for lists, size."""
    fields = {
        field: [get_raw_cell(column).alias("cell")]
        for column, field in rules.PARSED_FIELDS.items()
    }
    cell = F.col("cell")
    return filters.non_string_cells(
        films_df.select("pos", explode_labelled_rows("field_name", fields)), "cell"
    ).select(
        "pos",
        "field_name",
        cell_kind(cell).alias("cell_kind"),
        F.array_size(cell_list(cell)).cast("bigint").alias("n_items"),
        flatten_text(cell).alias("flat_text"),
    )


def _select_pattern_inputs(films_df: DataFrame) -> DataFrame:
    return films_df.select(
        "pos",
        flatten_text(get_raw_cell("box_office")).alias("Box office"),
        collapse_range(flatten_text(get_raw_cell("budget"))).alias("Budget"),
        flatten_text(get_raw_cell("running_time")).alias("Running time"),
    )


def compute_pattern_coverage(films_df: DataFrame) -> DataFrame:
    """Count the money and running-time values that each pattern matches."""
    coverage_df = profiling.pattern_coverage(
        _select_pattern_inputs(films_df), FIELD_PATTERNS
    )
    return coverage_df.withColumnRenamed("column_name", "field_name")


def find_pattern_mismatches(films_df: DataFrame) -> DataFrame:
    """Return the ``tested_text`` of each record that fails a check, to show where the patterns need extending."""

    def build_mismatch_columns(field: str, pattern_names: list[str]) -> list[Column]:
        patterns = [FIELD_PATTERNS[field][name] for name in pattern_names]
        return [
            F.when(filters.matches_none(F.col(field), patterns), F.col(field)).alias(
                "tested_text"
            )
        ]

    checks = {
        name: build_mismatch_columns(*check) for name, check in PATTERN_CHECKS.items()
    }
    return (
        _select_pattern_inputs(films_df)
        .select("pos", explode_labelled_rows("check_name", checks))
        .dropna()
    )


def audit_budget_cleanup(films_df: DataFrame) -> DataFrame:
    """Return the budgets that fail to parse, or whose amount is 'rescued', 'changed' or 'lost' by a cleaning step."""

    def classify_effect(before: Column, after: Column) -> Column:
        return (
            F.when(F.isnull(before) & F.isnotnull(after), "rescued")
            .when(F.isnotnull(before) & F.isnull(after), "lost")
            .when((before != after) & (F.abs(before - after) > 0.005), "changed")
            .otherwise("none")
        )

    stages = ("raw_text", "collapsed_text", "cleaned_text")
    raw_amount, collapsed_amount, cleaned_amount = (
        F.col("amounts")[stage] for stage in stages
    )
    audit_df = (
        films_df.select("pos", flatten_text(get_raw_cell("budget")).alias("raw_text"))
        .dropna()
        .withColumn("collapsed_text", collapse_range(F.col("raw_text")))
        .withColumn("cleaned_text", strip_citations(F.col("collapsed_text")))
        .transform(
            evaluate_once,
            "amounts",
            F.struct(*[dollars_in(F.col(stage)).alias(stage) for stage in stages]),
        )
        .select(
            "pos",
            *stages,
            filters.matches_none(
                F.col("collapsed_text"), [SCALED_DOLLARS, GROUPED_DOLLARS]
            ).alias("missed"),
            classify_effect(raw_amount, collapsed_amount).alias("range_effect"),
            classify_effect(collapsed_amount, cleaned_amount).alias("footnote_effect"),
            cleaned_amount.alias("budget"),
        )
    )
    return audit_df.filter(
        F.isnull("budget")
        | (F.col("range_effect") != "none")
        | (F.col("footnote_effect") != "none")
    )


def find_imprecise_dates(films_df: DataFrame) -> DataFrame:
    """Return the films whose release text matches no full-date pattern, with the date that is parsed instead."""
    texts_df = films_df.select(
        "pos", "imdb_id", flatten_text(get_raw_cell("release_date")).alias("raw_text")
    )
    case_sensitive_patterns = [f"(?-i){pattern}" for pattern in FULL_DATE_PATTERNS]
    unmatched_df = filters.find_unmatched_rows(
        texts_df, "raw_text", case_sensitive_patterns
    )
    return unmatched_df.withColumn("release_date", date_in(F.col("raw_text")))


def _append_total_key(keys: Column) -> Column:
    """Append a null sentinel key to every record, so one aggregation counts both keys and records."""
    return F.array_append(keys, F.lit(None).cast("string"))


def _get_total_count(counts_df: DataFrame, column: str) -> Column:
    return counts_df.filter(F.isnull("key_name")).select(column).scalar()


def find_records_with_rare_keys(
    parsed_df: DataFrame, rarity_factor: int = 10
) -> DataFrame:
    """Return each full record once per rare key: a key populated in at most 1 in ``rarity_factor`` records."""
    populated_cells = F.map_filter("record", lambda _, cell: has_value(cell))
    counts_df = checkpoint(
        records.key_catalog(parsed_df, _append_total_key(F.map_keys(populated_cells)))
    )
    rare_keys_df = materialize(
        counts_df.filter(
            rarity_factor * F.col("n_records")
            <= _get_total_count(counts_df, "n_records")
        )
    )
    with_title_df = parsed_df.withColumn(
        "title", flatten_text(F.col("record")["title"])
    )
    cells_df = with_title_df.select(
        "pos",
        "title",
        "record_json",
        F.explode(populated_cells).alias("key_name", "cell"),
    )
    return lookup(cells_df, rare_keys_df, "key_name").select(
        "key_name",
        "pos",
        "n_records",
        cell_items(F.col("cell")).alias("cell_items"),
        "title",
        "record_json",
    )


def detect_key_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare key frequencies between two deliveries of parsed records, and flag keys as 'added' or 'gone'."""
    combined_df = union_with_label(
        "delivery", {"old": old_df.select("record"), "new": new_df.select("record")}
    )
    counts_df = checkpoint(
        combined_df.select(
            "delivery",
            F.explode(_append_total_key(F.map_keys("record"))).alias("key_name"),
        )
        .groupBy("key_name")
        .agg(
            *[
                F.count_if(F.col("delivery") == name).alias(f"n_{name}")
                for name in ("old", "new")
            ]
        )
    )
    return counts_df.filter(F.isnotnull("key_name")).withColumns(
        {
            "old_share": F.try_divide("n_old", _get_total_count(counts_df, "n_old")),
            "new_share": F.try_divide("n_new", _get_total_count(counts_df, "n_new")),
            "drift": F.when(F.col("n_old") == 0, "added")
            .when(F.col("n_new") == 0, "gone")
            .otherwise("both"),
        }
    )
