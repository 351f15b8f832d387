"""Clean raw infobox records into one typed row per film.

The steps are ``extract_infobox_fields``, ``filter_film_records``, ``add_typed_columns`` and ``first_per_film``.
Each preserves its input columns for downstream checks; Catalyst prunes any that a job does not use.
The two wide projections are the same for every job, so their expressions are cached.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import cell_items, cell_string, flatten_text, has_value
from reelsmith.functions.dates import date_in
from reelsmith.functions.durations import parse_duration
from reelsmith.functions.money import collapse_range, dollars_in, strip_citations
from reelsmith.functions.patterns import extract_id
from reelsmith.operators.columns import select_columns
from reelsmith.operators.grouping import dedup_keep_first
from reelsmith.operators.joins import lookup
from reelsmith.operators.records import KeyExtractor, get_keys_by_priority
from reelsmith.plans.infoboxes import rules
from reelsmith.workspace import checkpoint, repartition_if_small

CLEAN_COLUMNS = (
    "imdb_id",
    *rules.TEXT_FIELDS,
    rules.ALT_TITLES,
    *rules.PARSED_FIELDS,
    *rules.LIST_FIELDS,
)

_FIELD_KEYS = {
    column: get_keys_by_priority(field, rules.SYNONYMS)
    for column, field in rules.FIELDS.items()
}
_KEY_EXTRACTOR = KeyExtractor(
    [
        *(key for keys in _FIELD_KEYS.values() for key in keys),
        *rules.ALT_TITLE_KEYS,
        rules.SERIES_KEY,
    ]
)


def title_id(link_cell: Column) -> Column:
    """Extract the IMDb ID from a link cell, which must be a plain string."""
    return extract_id(cell_string(link_cell), rules.IMDB_ID_PATTERN)


@cache
def _build_extracted_columns() -> dict[str, Column]:
    return {
        "imdb_id": title_id(_KEY_EXTRACTOR.first_present([rules.LINK_KEY])),
        "has_director": _KEY_EXTRACTOR.has_any(rules.DIRECTOR_KEYS),
        "has_link": _KEY_EXTRACTOR.has_any([rules.LINK_KEY]),
        "is_series": _KEY_EXTRACTOR.has_any([rules.SERIES_KEY]),
        "alt_title_cells": _KEY_EXTRACTOR.fold(rules.ALT_TITLE_KEYS),
        **{
            f"{column}_cell": _KEY_EXTRACTOR.first_present(keys)
            for column, keys in _FIELD_KEYS.items()
        },
    }


def extract_infobox_fields(infoboxes_df: DataFrame) -> DataFrame:
    """Parse ``record_json`` and add ``imdb_id``, the flags used for filtering and each field's raw cell."""
    columns = _build_extracted_columns()
    return select_columns(
        _KEY_EXTRACTOR.parse(repartition_if_small(infoboxes_df)).withColumns(columns),
        [*infoboxes_df.columns, *columns],
    )


def rejection() -> Column:
    """Return an extracted record's rejection reason: 'no_director', 'no_link' or 'series'. Null for a film."""
    return (
        F.when(~F.col("has_director"), "no_director")
        .when(~F.col("has_link"), "no_link")
        .when(F.col("is_series"), "series")
    )


def filter_film_records(
    extracted_df: DataFrame, require_link: bool = True
) -> DataFrame:
    """Return the extracted records that describe a film, including duplicates."""
    films_df = extracted_df.filter(F.col("has_director") & ~F.col("is_series"))
    return films_df.filter("has_link") if require_link else films_df


def get_raw_cell(column: str) -> Column:
    """Return an extracted record's unparsed cell for ``column``, after synonym resolution."""
    return F.col(f"{column}_cell")


def first_per_film(films: DataFrame, order_by: Sequence[str] = ("pos",)) -> DataFrame:
    """Deduplicate on ``imdb_id``, keeping the first record. All null IDs are treated as one group."""
    return dedup_keep_first(films, ["imdb_id"], order_by)


def deduplicate_film_records(extracted_df: DataFrame) -> DataFrame:
    """Return one extracted record per film, without adding typed columns."""
    return first_per_film(filter_film_records(extracted_df))


def build_alt_title_list(cells: Column) -> Column:
    """Convert a map of alternate-title cells to ``array<struct<label, titles>>``, sorted by label."""
    entries = F.map_entries(F.transform_values(cells, lambda _, cell: cell_items(cell)))
    return F.sort_array(entries).cast(
        "array<struct<label:string,titles:array<string>>>"
    )


def budget_text(text: Column) -> Column:
    """Reduce a range to its upper bound, since budgets are often estimates, then strip citation markers."""
    return strip_citations(collapse_range(text))


def extract_duration_text(cell: Column) -> Column:
    """Return the text to parse for a running time. A cell with a value but no text parses as 0, not null."""
    return F.when(has_value(cell), F.concat_ws(" ", cell_items(cell)))


def build_parsed_fields(box_office_ranges: bool = False) -> dict[str, Column]:
    """Build each free-text field's typed value. ``box_office_ranges`` uses the upper bound of box-office ranges too."""
    box_office = flatten_text(get_raw_cell("box_office"))
    return {
        "box_office": dollars_in(
            collapse_range(box_office) if box_office_ranges else box_office
        ),
        "budget": dollars_in(budget_text(flatten_text(get_raw_cell("budget")))),
        "release_date": date_in(flatten_text(get_raw_cell("release_date"))),
        "running_time": parse_duration(
            extract_duration_text(get_raw_cell("running_time"))
        ),
    }


@cache
def _build_typed_columns(box_office_ranges: bool) -> dict[str, Column]:
    return {
        **{column: flatten_text(get_raw_cell(column)) for column in rules.TEXT_FIELDS},
        rules.ALT_TITLES: build_alt_title_list(F.col("alt_title_cells")),
        **build_parsed_fields(box_office_ranges),
        **{column: cell_items(get_raw_cell(column)) for column in rules.LIST_FIELDS},
    }


def add_typed_columns(
    extracted_df: DataFrame, box_office_ranges: bool = False
) -> DataFrame:
    """Add the clean table's typed columns to extracted records."""
    return extracted_df.withColumns(_build_typed_columns(box_office_ranges))


def build_typed_films(
    extracted_df: DataFrame,
    order_by: Sequence[str] = ("pos",),
    box_office_ranges: bool = False,
) -> DataFrame:
    """Build one typed record per film from extracted records.

    Types are converted before the shuffle. If that happened after it, Spark would estimate that converting variants
    to plain columns shrinks the data about 100x, and might broadcast a table that is far too large.
    """
    return first_per_film(
        add_typed_columns(filter_film_records(extracted_df), box_office_ranges),
        order_by,
    )


def clean_infoboxes(
    infoboxes_df: DataFrame,
    order_by: Sequence[str] = ("pos",),
    box_office_ranges: bool = False,
) -> DataFrame:
    """Return one typed row per film: the first record per IMDb ID by ``order_by``. Duplicates are not merged."""
    return build_typed_films(
        extract_infobox_fields(infoboxes_df), order_by, box_office_ranges
    ).select(*order_by, *CLEAN_COLUMNS)


def classify_records(extracted_df: DataFrame) -> DataFrame:
    """Assign each record a ``verdict``: its rejection reason, 'kept', or 'duplicate' of the record at ``kept_pos``."""
    screened_df = checkpoint(
        extracted_df.select("pos", "imdb_id", rejection().alias("verdict"))
    )
    # Null IDs form one group, so they need a non-null join key. No real ID is an empty string.
    films_df = screened_df.filter(F.isnull("verdict")).withColumn(
        "film", F.coalesce("imdb_id", F.lit(""))
    )
    first_pos_df = films_df.groupBy("film").agg(F.min("pos").alias("kept_pos"))
    verdict = F.when(F.col("pos") == F.col("kept_pos"), "kept").otherwise("duplicate")
    accepted_df = lookup(films_df, first_pos_df, "film").select(
        "pos", "imdb_id", verdict.alias("verdict"), "kept_pos"
    )
    return accepted_df.unionByName(
        screened_df.filter(F.isnotnull("verdict")), allowMissingColumns=True
    )
