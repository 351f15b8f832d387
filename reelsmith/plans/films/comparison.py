"""Compare the joined sources field by field. The results determine which source takes precedence for each column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import flatten_text
from reelsmith.functions.titles import normalise_name
from reelsmith.operators import filters, profiling, reconcile
from reelsmith.operators.grouping import list_value_counts
from reelsmith.operators.shaping import explode_labelled_rows
from reelsmith.plans.catalog.lists import extract_entry_names
from reelsmith.plans.films.reconcile import (
    FALLBACK_COLUMNS,
    FALSE_MATCH_DATE_RANGES,
    reconcile_pairs,
    filter_true_matches,
)
from reelsmith.plans.infoboxes.cleaning import get_raw_cell

# Unparsed infobox cells required by some comparisons.
RAW_CELL_COLUMNS = ("release_date_cell", "languages_cell")

_TITLE_COLUMNS = ("title_wiki", "title_kaggle")
_DATE_COLUMNS = ("release_date_wiki", "release_date_kaggle")


def select_comparison_columns(pairs: DataFrame) -> DataFrame:
    """Select the fields that both sources provide, with each infobox column before its catalog counterpart."""
    return pairs.select(
        *("catalog_pos", "infobox_pos", "imdb_id", "kaggle_id"),
        *_TITLE_COLUMNS,
        *("budget_wiki", "budget_kaggle"),
        *_DATE_COLUMNS,
        *("running_time", "runtime"),
        *("box_office", "revenue"),
        *("languages", "original_language"),
        *("companies", "production_companies"),
    )


def filter_false_matches(pairs: DataFrame) -> DataFrame:
    """Return the pairs that reconciliation drops because their release dates indicate different films."""
    return filters.filter_bounds(pairs, FALSE_MATCH_DATE_RANGES).select(
        "catalog_pos", "infobox_pos", "imdb_id", *_TITLE_COLUMNS, *_DATE_COLUMNS
    )


def title_mismatches(pairs: DataFrame) -> DataFrame:
    """Return the pairs whose titles are missing or not exactly equal."""
    return filters.find_column_mismatches(pairs, *_TITLE_COLUMNS).select(
        "catalog_pos", "imdb_id", *_TITLE_COLUMNS
    )


def blank_titles(pairs: DataFrame) -> DataFrame:
    """Return the pairs with a blank catalog title. These end up untitled, since the catalog takes precedence."""
    return filters.filter_blank_rows(pairs, "title_kaggle").select(
        "catalog_pos", "imdb_id", "kaggle_id", *_TITLE_COLUMNS
    )


def missing_infobox_dates(pairs: DataFrame) -> DataFrame:
    """Return the pairs that skip the date check because the infobox date is null, with the unparsed ``raw_text``."""
    raw_text = flatten_text(get_raw_cell("release_date")).alias("raw_text")
    undated = filters.filter_nulls(pairs, "release_date_wiki", keep="null")
    return undated.select(
        "catalog_pos", "imdb_id", "title_kaggle", raw_text, "release_date_kaggle"
    )


def numeric_agreement(pairs: DataFrame) -> DataFrame:
    """Measure agreement on runtime, budget and revenue. Revenue is also compared below one billion to exclude outliers."""
    measures = {
        name: reconcile.ColumnComparison(infobox_col, catalog_col)
        for name, (catalog_col, infobox_col) in FALLBACK_COLUMNS.items()
    }
    measures["revenue_under_billion"] = measures["revenue"]._replace(below=1e9)
    agreement = reconcile.numeric_agreement(pairs, measures)
    return agreement.withColumnsRenamed(
        {"n_left_only": "n_infobox_only", "n_right_only": "n_catalog_only"}
    )


def date_agreement(pairs: DataFrame) -> DataFrame:
    """Count pairs by release year difference (infobox minus catalog)."""
    return reconcile.date_agreement(pairs, *_DATE_COLUMNS)


def compare_companies(pairs: DataFrame) -> DataFrame:
    """Each true match's production companies in both sources, and how far the two lists agree.

    Names compare by their letters and digits, ignoring case. ``agreement`` is 'same', 'overlapping' or
    'different', or where a list is empty, 'infobox_only', 'catalog_only' or 'neither'.
    """

    def normalise_company_names(column_name: str) -> Column:
        normalised = F.transform(column_name, normalise_name)
        return F.array_distinct(F.filter(normalised, lambda name: name.rlike(r"\p{L}")))

    company_lists = filter_true_matches(pairs).select(
        "catalog_pos",
        "imdb_id",
        F.coalesce("companies", F.array()).alias("infobox_companies"),
        F.coalesce(extract_entry_names(F.col("production_companies")), F.array()).alias(
            "catalog_companies"
        ),
    )
    normalised_lists = company_lists.withColumns(
        {
            "left": normalise_company_names("infobox_companies"),
            "right": normalise_company_names("catalog_companies"),
        }
    )
    n_left = F.size("left")
    n_right = F.size("right")
    n_shared = F.size(F.array_intersect("left", "right"))
    agreement = (
        F.when(n_left + n_right == 0, "neither")
        .when(n_right == 0, "infobox_only")
        .when(n_left == 0, "catalog_only")
        .when(n_shared == F.greatest(n_left, n_right), "same")
        .when(n_shared > 0, "overlapping")
        .otherwise("different")
    )
    return normalised_lists.select(
        *company_lists.columns, n_shared.alias("n_shared"), agreement.alias("agreement")
    )


def count_languages(pairs: DataFrame) -> DataFrame:
    """Count films by their raw infobox language cell."""
    return list_value_counts(
        filter_true_matches(pairs), "languages_cell"
    ).withColumnRenamed("n_rows", "n_films")


def constant_columns(pairs: DataFrame) -> DataFrame:
    """Report whether each film table column, and the catalog's ``video`` flag, is constant."""
    return profiling.constant_columns(reconcile_pairs(pairs, extra=["video"]))


def audit_fallback_fills(pairs: DataFrame) -> DataFrame:
    """Return both source values, the final value and its ``origin`` for each film's runtime, budget and revenue."""
    measures = {
        name: [
            F.col(primary).cast("double").alias("catalog_value"),
            F.col(fallback).alias("infobox_value"),
        ]
        for name, (primary, fallback) in FALLBACK_COLUMNS.items()
    }
    catalog_value = F.col("catalog_value")
    infobox_value = F.col("infobox_value")
    origin = (
        F.when(catalog_value.isNull(), "catalog_null")
        .when(catalog_value != 0, "catalog")
        .when(infobox_value.isNull(), "unfilled")
        .otherwise("infobox")
    )
    unpivoted = filter_true_matches(pairs).select(
        "catalog_pos", "imdb_id", explode_labelled_rows("measure", measures)
    )
    final_value = reconcile.replace_sentinel(catalog_value, infobox_value).alias(
        "final_value"
    )
    return unpivoted.select(
        "catalog_pos",
        "measure",
        "imdb_id",
        catalog_value,
        infobox_value,
        final_value,
        origin.alias("origin"),
    )
