"""DuckDB reference SQL for the source review, used by the tests to compute expected results."""

from reelsmith.functions import sql
from reelsmith.plans.catalog import sql as catalog
from reelsmith.plans.films import sql as films
from reelsmith.plans.infoboxes import sql as infoboxes
from reelsmith.plans.review.profiles import CATALOG_NUMERIC_COLUMNS
from reelsmith.sources.tables import CATALOG_COLUMNS, RATING_TYPES

_STAGES = {
    "raw_records": "infoboxes",
    "with_director_and_link": "screened WHERE verdict IN ('series', 'duplicate', 'kept')",
    "without_series": "screened WHERE verdict IN ('duplicate', 'kept')",
    "deduplicated": "kept",
    "raw_catalog": "film_catalog",
    "kept_catalog": "clean_catalog",
    "joined": "pairs",
    "reconciled": "films",
    "ratings": "ratings",
}

STAGE_ROW_COUNTS = films.FILM_CTES + sql.union_all(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows FROM {source}"
    for stage, source in _STAGES.items()
)


def _column_profile(table: str, name: str, dtype: str) -> str:
    non_null_count = (
        f"count({name}) FILTER (NOT isnan({name}))"
        if dtype == "double"
        else f"count({name})"
    )
    inferred_type = f"""CASE WHEN {non_null_count} = 0 THEN 'string'
        WHEN NOT bool_or({sql.is_uncastable(name, "bigint")}) THEN 'bigint'
        WHEN NOT bool_or({sql.is_uncastable(name, "double")}) THEN 'double' ELSE 'string' END"""
    return f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS stored_type,
        {inferred_type if dtype == "string" else "stored_type"} AS inferred_type,
        {non_null_count} AS n_filled, count(*) - {non_null_count} AS n_null FROM {table}"""


SCHEMA_PROFILE = sql.union_all(
    [
        _column_profile("film_catalog", "pos", "bigint"),
        *(_column_profile("film_catalog", name, "string") for name in CATALOG_COLUMNS),
        *(
            _column_profile("ratings", name, dtype)
            for name, dtype in RATING_TYPES.items()
        ),
    ]
)

CATALOG_VALUE_COUNTS = f"""{films.FILM_CTES}
SELECT column_name, value_text, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text NULLS LAST) AS rank_no
FROM (SELECT 'adult' AS column_name, adult AS value_text FROM film_catalog WHERE adult IS NOT NULL
      UNION ALL SELECT 'video', video FROM film_catalog WHERE adult = 'False' AND video IS NOT NULL
      UNION ALL SELECT 'original_language', original_language FROM films)
GROUP BY column_name, value_text"""

NUMERIC_VALUES = sql.union_all(
    [
        "SELECT 'rating' AS column_name, rating AS value FROM ratings WHERE isfinite(rating)",
        *(
            f"SELECT '{name}', {sql.safe_cast(name, 'double')} FROM film_catalog WHERE adult = 'False'"
            for name in CATALOG_NUMERIC_COLUMNS
        ),
    ]
)

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM unnest(['rating', {sql.literals(CATALOG_NUMERIC_COLUMNS)}]) names(column_name) LEFT JOIN ({NUMERIC_VALUES}) USING (column_name)
GROUP BY column_name"""

RATING_HISTOGRAM = """
WITH finite AS (SELECT rating FROM ratings WHERE isfinite(rating)),
span AS (
    SELECT if(min(rating) = max(rating), 0.5, 0) AS margin, min(rating) - margin AS lo, max(rating) + margin AS hi
    FROM finite HAVING count(*) > 0),
bins AS (
    SELECT bin_no::INT AS bin_no, lo + (bin_no - 1) * (hi - lo) / 10 AS lower_edge,
           if(bin_no = 10, hi, lo + bin_no * (hi - lo) / 10) AS upper_edge
    FROM span, range(1, 11) numbers(bin_no))
SELECT bins.*, count(rating) AS n_ratings
FROM bins LEFT JOIN finite ON rating >= lower_edge AND (rating < upper_edge OR bin_no = 10) GROUP BY ALL"""

_SECTIONS = {
    "key_catalog": infoboxes.KEY_CATALOG,
    "stage_row_counts": STAGE_ROW_COUNTS,
    "infobox_null_profile": infoboxes.INFOBOX_NULL_PROFILE,
    "non_string_cells": infoboxes.NON_STRING_CELLS,
    "pattern_coverage": infoboxes.PATTERN_COVERAGE,
    "unmatched_values": infoboxes.UNMATCHED_VALUES,
    "schema_profile": SCHEMA_PROFILE,
    "catalog_value_counts": CATALOG_VALUE_COUNTS,
    "adult_flag_violations": catalog.ADULT_FLAG_VIOLATIONS,
    "describe_numeric": DESCRIBE_NUMERIC,
    "rating_histogram": RATING_HISTOGRAM,
    "title_mismatches": films.TITLE_MISMATCHES,
    "blank_titles": films.BLANK_TITLES,
    "numeric_agreement": films.NUMERIC_AGREEMENT,
    "date_agreement": films.DATE_AGREEMENT,
    "bad_date_matches": films.BAD_DATE_MATCHES,
    "missing_infobox_dates": films.MISSING_INFOBOX_DATES,
    "language_list_counts": films.LANGUAGE_LIST_COUNTS,
    "constant_columns": films.CONSTANT_COLUMNS,
}

SOURCE_REVIEW_REPORT = sql.union_all(
    f"SELECT '{name}' AS section_name, count(*) AS n_rows FROM ({statement})"
    for name, statement in _SECTIONS.items()
)
