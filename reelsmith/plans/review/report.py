"""Batch job that writes the full source review report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.records import parse_records
from reelsmith.operators.shaping import union_with_label
from reelsmith.plans.catalog.cleaning import clean_catalog, filter_corrupt_rows
from reelsmith.plans.films import comparison
from reelsmith.plans.films.reconcile import join_sources
from reelsmith.plans.infoboxes import profile, pruning, rules
from reelsmith.plans.infoboxes.cleaning import (
    deduplicate_film_records,
    extract_infobox_fields,
    build_typed_films,
)
from reelsmith.plans.review import profiles
from reelsmith.sources.targets import FolderTarget
from reelsmith.workspace import checkpoint, materialize, run_concurrently


def _get_section_builders(
    infoboxes: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each section. Records are parsed, deduplicated and joined once for all sections."""
    parsed_df = checkpoint(
        parse_records(extract_infobox_fields(infoboxes)).drop("record_json")
    )
    infobox_fields = parsed_df.drop("record")
    profiled_cell_columns = [f"{column}_cell" for column in rules.PARSED_FIELDS]
    wide_joined_df = join_sources(
        build_typed_films(infobox_fields), clean_catalog(catalog, on_error="null")
    )
    unused_cell_columns = {
        name for name, dtype in wide_joined_df.dtypes if "variant" in dtype
    } - set(comparison.RAW_CELL_COLUMNS)
    shared_input_builders = (
        lambda: checkpoint(
            deduplicate_film_records(infobox_fields).select(
                "pos", *profiled_cell_columns
            )
        ),
        lambda: materialize(wide_joined_df.drop(*unused_cell_columns)),
        lambda: profiles.count_by_rating(ratings),
    )
    deduplicated_df, joined_df, rating_counts = run_concurrently(
        infoboxes.sparkSession, lambda build: build(), shared_input_builders
    )
    return {
        "key_catalog": lambda: profile.count_keys_by_stage(parsed_df),
        "stage_row_counts": lambda: profiles.count_rows_by_stage(
            infobox_fields, catalog, joined_df, rating_counts
        ),
        "infobox_null_profile": lambda: pruning.profile_field_nulls(
            pruning.harmonise_records(parsed_df)
        ),
        "non_string_cells": lambda: profile.find_non_string_cells(deduplicated_df),
        "pattern_coverage": lambda: profile.compute_pattern_coverage(deduplicated_df),
        "unmatched_values": lambda: profile.find_pattern_mismatches(deduplicated_df),
        "schema_profile": lambda: profiles.profile_csv_schemas(catalog, ratings),
        "catalog_value_counts": lambda: profiles.count_flags_and_languages(
            catalog, joined_df
        ),
        "adult_flag_violations": lambda: filter_corrupt_rows(catalog),
        "describe_numeric": lambda: profiles.describe_numeric_columns(
            catalog, rating_counts
        ),
        "rating_histogram": lambda: profiles.compute_rating_histogram(rating_counts),
        "title_mismatches": lambda: comparison.title_mismatches(joined_df),
        "blank_titles": lambda: comparison.blank_titles(joined_df),
        "numeric_agreement": lambda: comparison.numeric_agreement(joined_df),
        "date_agreement": lambda: comparison.date_agreement(joined_df),
        "bad_date_matches": lambda: comparison.filter_false_matches(joined_df),
        "missing_infobox_dates": lambda: comparison.missing_infobox_dates(joined_df),
        "language_list_counts": lambda: comparison.count_languages(joined_df),
        "constant_columns": lambda: comparison.constant_columns(joined_df),
    }


def write_review_report(
    infoboxes: DataFrame, catalog: DataFrame, ratings: DataFrame, output_dir: str
) -> DataFrame:
    """Write each section of the review as a table in ``output_dir``, and return the ``n_rows`` written for each.

    Invalid values are reported as findings and never fail the job.
    """
    spark = infoboxes.sparkSession
    target = FolderTarget(spark, output_dir)
    section_builders = _get_section_builders(infoboxes, catalog, ratings)

    def write_section(name: str) -> DataFrame:
        section_df = section_builders[name]()
        target.create(name, section_df)
        return target.read(name, section_df.schema).agg(F.count("*").alias("n_rows"))

    return union_with_label(
        "section_name",
        dict(
            zip(
                section_builders,
                run_concurrently(spark, write_section, section_builders),
            )
        ),
    )
