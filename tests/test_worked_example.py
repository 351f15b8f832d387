"""Tests that check query output against hand-computed results for a small synthetic film dataset."""

import json
from datetime import date, datetime

import pytest

from reelsmith.sources.tables import CATALOG_COLUMNS
from tests.samples import catalog_row, title_id, update, write_tables
from tests.support import QUERIES, collect_sorted_tuples

ALPHA, BETA, GAMMA, DELTA, EPSILON, SHOW = map(title_id, range(1, 7))
RECORDS = [
    {
        "title": "Alpha",
        "imdb_link": ALPHA,
        "Directed by": "Ann",
        "Budget": "$6[2] million",
        "Box office": "$9 million",
    }
    | {
        "Release date": "July 11, 2001",
        "Length": ["1h", "30m"],
        "Language": ["English"],
    },
    {"title": "Alpha again", "imdb_link": ALPHA, "Director": "Ann"},
    {
        "title": "Beta",
        "imdb_link": BETA,
        "Director": ["Bo", "[1]"],
        "Budget": "£3 million",
        "French": "Bêta",
    }
    | {"Release date": "July 4, 2005"},
    {"title": "Gamma", "imdb_link": GAMMA, "Director": "Ann"},
    {"title": "Delta", "imdb_link": DELTA, "Director": "Cy"},
    {"title": "Epsilan", "Director": "Cy", "Release date": "2001"},
    {"title": "Show", "imdb_link": SHOW, "Director": "Cy", "No. of episodes": 3},
]
CATALOG = {
    10: catalog_row(
        1, title="Alpha", budget="0", genres="[{'id': 7, 'name': 'Drama'}]"
    ),
    20: catalog_row(2, title="Beta", release_date="1950-01-01"),
    30: catalog_row(3, title="", runtime="0"),
    40: catalog_row(4, title="Delta", adult="True"),
    50: catalog_row(5, title="Epsilon"),
    60: catalog_row(6, adult="?", id="x"),
}
RATINGS = [(1, 1, 4.0, 0), (1, 1, 2.0, 40 * 86_400), (2, 1, 3.0, 0), (2, 2, 5.0, 0)]
RATINGS += [(None, 4, 1.0, None), (3, 9, None, 0)]
UPDATES = [
    *(
        update(1, 1, 1, title="A"),
        update(2, 2, 1, title="A"),
        update(3, 3, 1, title="B"),
        update(3, 3, 1, title="B"),
    ),
    *(update(4, 1, 3, adult="True"), update(5, 1, 5, popularity="high")),
]
INCREMENTAL_ROWS = [
    catalog_row(1, title="Alpha II", budget="0"),
    catalog_row(3, adult="True"),
]
INCREMENTAL_FILES = {
    "infobox_files": json.dumps(
        [{"title": "Epsilon", "imdb_link": EPSILON, "Director": "Cy", "Tag": 1}]
    ),
    "catalog_files": "\n".join(
        [
            "header",
            *(
                ",".join(row[c] or "" for c in CATALOG_COLUMNS)
                for row in INCREMENTAL_ROWS
            ),
        ]
    ),
    "rating_files": "header\n7,5,4.5,9\n7,5,4.4,9\n",
}

# Maps each query name to (columns to select, filter condition, expected rows).
EXPECTED = {
    "screen_infoboxes": (
        "pos verdict",
        "verdict <> 'kept'",
        [(1, "duplicate"), (5, "no_link"), (6, "series")],
    ),
    "clean_infoboxes": (
        "title budget running_time",
        "pos < 3",
        [("Alpha", 6e6, 90), ("Beta", None, None)],
    ),
    "clean_infoboxes_pruned": (
        "filled_columns",
        "pos = 3",
        [(["Director", "imdb_id", "imdb_link", "title"],)],
    ),
    "fold_alt_titles": (
        "pos alt_titles",
        "alt_titles IS NOT NULL",
        [(2, [("French", ["Bêta"])])],
    ),
    "merge_synonym_keys": (
        "field_name",
        "field_name <> source_key",
        [("Director",), ("Running time",)],
    ),
    "parse_box_office": ("token box_office", "box_office > 0", [("$9 million", 9e6)]),
    "parse_budget": (
        "cleaned_text budget",
        "raw_text <> ''",
        [("$6million", 6e6), ("£3 million", None)],
    ),
    "parse_release_date": (
        "token release_date",
        "pos = 2",
        [("2005", date(2005, 1, 1))],
    ),
    "parse_running_time": (
        "whole_hours extra_minutes running_time",
        "pos = 0",
        [(1, 30, 90)],
    ),
    "convert_money_to_usd": ("pos mark usd", "true", [(0, "$", 9e6), (2, "£", 6e6)]),
    "budget_cleanup_audit": (
        "pos missed footnote_effect",
        "true",
        [(0, True, "rescued"), (2, True, "none")],
    ),
    "peek_records": (
        "section_name ordinal",
        "pos IN (1, 2)",
        [("head", 1), ("head", 2), ("tail", 2)],
    ),
    "key_catalog": (
        "stage n_records sort_no",
        "key_name = 'Director'",
        [("harmonised", 5, 3), ("raw", 6, 4)],
    ),
    "infobox_null_profile": (
        "column_name null_share",
        "n_null = 2",
        [("Budget", 0.5), ("Release date", 0.5)],
    ),
    "non_string_cells": ("*", "true", [(0, "Running time", "list", 2, "1h 30m")]),
    "unmatched_values": (
        "check_name",
        "pos = 0",
        [("budget",), ("running_time",), ("running_time_draft",)],
    ),
    "imprecise_release_dates": ("pos raw_text", "true", [(2, "July 4, 2005")]),
    "infobox_key_drift": (
        "key_name drift",
        "key_name IN ('Tag', 'French')",
        [("French", "gone"), ("Tag", "added")],
    ),
    "clean_catalog": (
        "id budget runtime",
        "true",
        [(1, 0, 90), (2, 1e6, 90), (3, 1e6, 0), (5, 1e6, 90)],
    ),
    "adult_flag_violations": ("pos adult", "true", [(60, "?")]),
    "guarded_cast_report": (
        "*",
        "n_unreadable > 0",
        [("catalog_updates", "popularity", 5, 1, "high", "string")],
    ),
    "catalog_list_items": ("*", "true", [(10, "genres", 1, "7", "Drama")]),
    "quarantine_catalog_updates": (
        "outcome",
        "update_no > 2",
        [("accepted",), ("adult",), ("unreadable",)],
    ),
    "catalog_history": (
        "title valid_to",
        "kaggle_id = 1",
        [("A", datetime(2020, 3, 3, 2, 30)), ("B", None)],
    ),
    "upsert_catalog": (
        "id title update_no",
        "true",
        [(1, "B", 3), (2, "Beta", None), (5, "Film 5", 5)],
    ),
    "convert_rating_times": (
        "rated_at",
        "rating < 3",
        [(None,), (datetime(1970, 2, 10),)],
    ),
    "rating_count_pivot": (
        "movie_id rating_1_0 rating_4_0",
        "true",
        [(1, 0, 1), (2, 0, 0), (4, 0, 0)],
    ),
    "rating_value_counts": ("*", "movie_id > 1", [(2, 5.0, 1), (4, 1.0, 0)]),
    "latest_ratings": (
        "user_id movie_id rating n_rows",
        "true",
        [(1, 1, 2, 2), (2, 1, 3, 1), (2, 2, 5, 1)],
    ),
    "monthly_rating_trend": (
        "mean_rating n_so_far mean_so_far",
        "movie_id = 1",
        [(2, 3, 3), (3.5, 2, 3.5)],
    ),
    "append_rating_files": (
        "*",
        "user_id > 2",
        [(3, 9, None, 0), (7, 5, 4.4, 9), (7, 5, 4.5, 9)],
    ),
    "validate_rating_files": ("*", "true", [(1, 3, "7,5,4.4,9", "off_scale")]),
    "merge_rating_counts": (
        "movie_id rating_4_5 rating_other",
        "movie_id > 2",
        [(4, 0, 0), (5, 1, 1)],
    ),
    "join_sources": (
        "catalog_pos infobox_pos budget_wiki",
        "true",
        [(10, 0, 6e6), (20, 2, None), (30, 3, None)],
    ),
    "reconcile_films": (
        "kaggle_id runtime budget revenue",
        "true",
        [(1, 90, 6e6, 3e6), (3, None, 1e6, 3e6)],
    ),
    "bad_date_matches": ("catalog_pos infobox_pos", "true", [(20, 2)]),
    "title_mismatches": ("*", "true", [(30, GAMMA, "Gamma", "")]),
    "blank_titles": ("*", "true", [(30, GAMMA, 3, "Gamma", "")]),
    "missing_infobox_dates": ("catalog_pos raw_text", "true", [(30, None)]),
    "numeric_agreement": (
        "n_both_zero n_catalog_only n_equal correlation",
        "measure = 'runtime'",
        [(1, 1, 1, 0.5)],
    ),
    "date_agreement": ("*", "true", [(None, 1, 0), (0, 1, 1), (55, 1, 0)]),
    "language_list_counts": (
        "*",
        "true",
        [("list", ["English"], 1, 1), ("missing", None, 1, 1)],
    ),
    "constant_columns": (
        "*",
        "column_name IN ('revenue', 'runtime')",
        [("revenue", True, 0), ("runtime", False, 1)],
    ),
    "film_null_profile": ("column_name", "n_null = 1", [("genres",), ("runtime",)]),
    "fallback_fill_audit": (
        "measure origin",
        "origin <> 'catalog'",
        [("budget", "infobox"), ("runtime", "unfilled")],
    ),
    "duplicate_key_audit": ("*", "true", [("infobox_imdb_id", ALPHA, 2, 2, 0, 1)]),
    "unmatched_films": (
        "pos title reason",
        "true",
        [(4, "Delta", "partner_dropped"), (50, "Epsilon", "no_partner")],
    ),
    "orphan_ratings": (
        "movie_id n_rows reason",
        "true",
        [
            (2, 1, "not_reconciled"),
            (4, 1, "dropped_from_catalog"),
            (9, 1, "not_in_catalog"),
        ],
    ),
    "match_by_title": ("*", "true", [(5, 50, EPSILON, 1, 1)]),
    "trace_catalog_rows": (
        "catalog_no fate infobox_pos film_no budget",
        "true",
        [
            (0, "final", 0, 0, 6e6),
            (1, "bad_date", 2, None, None),
            (2, "final", 3, 1, 1e6),
        ]
        + [
            (3, "adult", None, None, None),
            (4, "unmatched", None, None, None),
            (5, "corrupt", None, None, None),
        ],
    ),
    "stage_row_counts": (
        "*",
        "true",
        [
            ("deduplicated", 4),
            ("joined", 3),
            ("kept_catalog", 4),
            ("ratings", 6),
            ("raw_catalog", 6),
        ]
        + [
            ("raw_records", 7),
            ("reconciled", 2),
            ("with_director_and_link", 6),
            ("without_series", 5),
        ],
    ),
    "schema_profile": (
        "column_name inferred_type",
        "column_name IN ('budget', 'id', 'runtime')",
        [("budget", "bigint"), ("id", "string"), ("runtime", "double")],
    ),
    "catalog_value_counts": (
        "value_text rank_no",
        "column_name = 'adult'",
        [("?", 2), ("False", 1), ("True", 3)],
    ),
    "describe_numeric": (
        "n_values mean_value std_dev p25",
        "column_name = 'runtime'",
        [(4, 67.5, 45, 67.5)],
    ),
    "rating_histogram": ("bin_no", "n_ratings = 1", [(1,), (3,), (6,), (8,), (10,)]),
    "film_credits": (
        "imdb_id person",
        "true",
        [(ALPHA, "Ann"), (BETA, "Bo"), (GAMMA, "Ann"), (DELTA, "Cy")],
    ),
    "genre_year_ratings": (
        "*",
        "true",
        [("Drama", None, 1, 3, 3.0), ("Drama", 2001, 1, 3, 3.0)],
    ),
    "top_films_by_year": ("*", "true", [(2001, 1, ALPHA, 1, 3, 3.0)]),
    "director_scorecard": ("*", "true", [("Ann", 2, 7e6, 6e6, 3, 3.0)]),
    "film_load_full": (
        "title rating_2_0 rating_5_0",
        "true",
        [("", 0, 0), ("Alpha", 1, 0)],
    ),
    "film_load_validation": (
        "outcome n_bad_rows n_movies",
        "true",
        [("loaded", 0, 2), ("rejected", 1, 0)],
    ),
    "film_build_tolerant": (
        "title popularity popularity_text",
        "update_no = 3",
        [("B", None, "1.5")] * 2,
    ),
    "refresh_movies_table": ("title budget update_no", "true", [("B", 1e6, 3)]),
    "apply_later_delivery": (
        "title rating_4_0 rating_4_5",
        "true",
        [("Alpha II", 1, 0), ("Epsilon", 0, 1)],
    ),
    "diff_film_tables": (
        "kaggle_id change n_old n_new changed_columns",
        "true",
        [
            (1, "changed", 1, 1, ["genres", "title"]),
            (3, "removed", 1, 0, []),
            (5, "added", 0, 1, []),
        ],
    ),
    "load_film_warehouse": (
        "kaggle_id credits genres n_raters mean_rating",
        "true",
        [
            (1, [("director", 1, 1, "Ann")], [(1, "Drama")], 2, 2.5),
            (3, [("director", 1, 1, "Ann")], [], 0, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"),
        infoboxes=list(enumerate(map(json.dumps, RECORDS))),
        film_catalog=[{"pos": pos, **row} for pos, row in CATALOG.items()],
        ratings=RATINGS,
        catalog_updates=UPDATES,
        fx_rates=[("£", date(2000, 1, 1), 2.0)],
        **{name: [(1, "later", text)] for name, text in INCREMENTAL_FILES.items()},
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    columns, condition, expected = EXPECTED[name]
    rows = collect_sorted_tuples(
        QUERIES[name](spark, example_dir).filter(condition).select(*columns.split())
    )
    assert [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ] == expected


def test_key_is_rare_if_non_null_in_at_most_ten_percent_of_records(spark, tmp_path):
    raw_records = [
        '{"title": "A", "Odd": ["x", 1], "odd": 5}',
        '{"title": "B", "Odd": null}',
        *["no record"] * 8,
    ]
    rows = collect_sorted_tuples(
        QUERIES["rare_key_records"](
            spark, write_tables(tmp_path, infoboxes=list(enumerate(raw_records)))
        )
    )
    assert rows == [
        ("Odd", 0, 1, ["x"], "A", raw_records[0]),
        ("odd", 0, 1, None, "A", raw_records[0]),
    ]
