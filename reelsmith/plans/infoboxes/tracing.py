"""Apply each cleaning rule in isolation to every record and expose its intermediate values.

Use these tables to debug how a film's cleaned values were derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import cell_items, flatten_text
from reelsmith.functions.dates import extract_date_text, parse_mixed_date
from reelsmith.functions.durations import extract_duration_parts, total_minutes
from reelsmith.functions.money import dollars_in, extract_money, parse_money
from reelsmith.operators.columns import derive_column
from reelsmith.operators.records import fold_keys_to_map, trace_synonym_resolution
from reelsmith.plans.infoboxes import rules
from reelsmith.plans.infoboxes.cleaning import (
    build_alt_title_list,
    budget_text,
    extract_duration_text,
    get_raw_cell,
)


def alt_titles(records_df: DataFrame) -> DataFrame:
    """Return each record's ``alt_titles`` and its remaining ``other_keys``."""
    return fold_keys_to_map(records_df, rules.ALT_TITLE_KEYS, into="folded").select(
        "pos",
        build_alt_title_list(F.col("folded")).alias(rules.ALT_TITLES),
        F.sort_array(F.map_keys("record")).alias("other_keys"),
    )


def trace_field_sources(records_df: DataFrame) -> DataFrame:
    """For each record and field, return the highest-priority key, its ``cell_items`` and the keys it overrides."""
    return trace_synonym_resolution(records_df, rules.SYNONYMS, ["pos"]).select(
        "pos",
        "field_name",
        "source_key",
        cell_items(F.col("cell")).alias("cell_items"),
        "lost_keys",
    )


def _select_raw_text(extracted_df: DataFrame, column: str) -> DataFrame:
    return extracted_df.select(
        "pos", flatten_text(get_raw_cell(column)).alias("raw_text")
    )


def box_office(extracted_df: DataFrame) -> DataFrame:
    """Return the box-office ``raw_text``, the amount ``token`` extracted from it and the parsed value."""
    tokens_df = derive_column(
        _select_raw_text(extracted_df, "box_office"), "raw_text", "token", extract_money
    )
    return derive_column(tokens_df, "token", "box_office", parse_money)


def budget(extracted_df: DataFrame) -> DataFrame:
    """Return the budget ``raw_text``, the ``cleaned_text`` without ranges or citations, and the parsed amount."""
    cleaned_df = derive_column(
        _select_raw_text(extracted_df, "budget"),
        "raw_text",
        "cleaned_text",
        budget_text,
    )
    return derive_column(cleaned_df, "cleaned_text", "budget", dollars_in)


def release_date(extracted_df: DataFrame) -> DataFrame:
    """Return the release-date ``raw_text``, the date ``token`` extracted from it and the parsed date."""
    tokens_df = derive_column(
        _select_raw_text(extracted_df, "release_date"),
        "raw_text",
        "token",
        extract_date_text,
    )
    return derive_column(tokens_df, "token", "release_date", parse_mixed_date)


def running_time(extracted_df: DataFrame) -> DataFrame:
    """Return the running-time ``raw_text``, the hours and minutes extracted from it and the total in minutes."""
    cell = get_raw_cell("running_time")
    return (
        extracted_df.select(
            "pos",
            flatten_text(cell).alias("raw_text"),
            extract_duration_text(cell).alias("text"),
        )
        .withColumn("parts", extract_duration_parts(F.col("text")))
        .select(
            "pos",
            "raw_text",
            "parts.*",
            total_minutes(F.col("parts")).alias("running_time"),
        )
    )
