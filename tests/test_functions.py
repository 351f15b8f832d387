"""Example-based and property-based tests for the column functions. All inputs, valid or corrupt, are synthetic."""

import json
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings as hypothesis_settings, strategies as st
from pyspark.sql import functions as F

from reelsmith.functions import (
    casts,
    cells,
    dates,
    durations,
    entries,
    money,
    patterns,
    titles,
)
from tests.support import evaluate_column_function

few_examples = hypothesis_settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def text_lists_strategy(*tokens: str):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=8).map("".join),
        min_size=150,
        max_size=200,
    )


def assert_column_results(spark, column_fn, cases: dict, dtype: str = "string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, list(cases), dtype)))
        == cases
    )


def test_parses_dollar_amounts(spark):
    cases = {
        "$21.5 million": 21_500_000,
        "$1.25 billion": 1_250_000_000,
        "US$ 4 MILLON": 4_000_000,
        "$7\N{NO-BREAK SPACE}million": 7_000_000,
        "$3. million (US) $9 million": 3_000_000,
        "$1,234,567": 1_234_567,
        "$1,234.56": 1234,
        "$1.234": 1.234,
        "$1.234.567": None,
        "$1,200 million": None,
        "$10–12 million": None,
        "$500": None,
        "£3 million": None,
        "$\N{ARABIC-INDIC DIGIT THREE} million": None,
        None: None,
    }
    assert_column_results(spark, money.dollars_in, cases)


def test_collapses_ranges_before_stripping_citations(spark):
    cases = {
        "$10–12 million": "$12 million",
        "$10 million—$12 million": "$$12 million",
        "$5 million (1998-99)": "$99)",
        "$5 million (co-production)": "$5 million (co-production)",
        "$6[2] million": "$6million",
        "$1\n- 2": "$1\n- 2",
        "$1\r- 2": "$ 2",
    }
    assert_column_results(
        spark, lambda text: money.strip_citations(money.collapse_range(text)), cases
    )


def test_currency_symbol_uses_longest_case_sensitive_match(spark):
    cases = {
        "A$4 million": ("A$", 4e6),
        "a$4 million": ("$", 4e6),
        "Rs.1,000": ("Rs.", 1e3),
        "Rsx1,000": None,
    }
    assert_column_results(
        spark, lambda text: money.money_in(text, ["$", "A$", "Rs", "Rs."]), cases
    )


def test_parses_dates(spark):
    cases = {
        "July 11, 1990": date(1990, 7, 11),
        "1990/07/11": date(1990, 7, 11),
        "11 July 1990": date(1990, 7, 1),
        "July 4, 1990": date(1990, 1, 1),
        "1990-07-04": date(1990, 1, 1),
        "july 11, 1990": date(1990, 1, 1),
        "1989 (festival) July 11, 1990": date(1989, 1, 1),
        "February 29, 2000": date(2000, 2, 29),
        "February 29, 1900": None,
        "1990-00-11": None,
        "May 0000": None,
        "TBA": None,
        None: None,
    }
    assert_column_results(spark, dates.date_in, cases)


def test_parses_durations(spark):
    cases = {
        "102 minutes": 102,
        "1 hour 42 minutes": 102,
        "1h 42m": 102,
        "2 hrs": 120,
        "1 hour, 42 minutes": 60,
        "90–95 minutes": 95,
        "1.5 hours": 300,
        "102 Minutes": 0,
        "": 0,
        None: None,
    }
    assert_column_results(spark, durations.parse_duration, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("dtype", "readable", "unreadable"),
    [
        (
            "bigint",
            {" +007 ": 7, str(-(2**63)): -(2**63)},
            ["", " ", "1.0", "1e3", "\t1", "1\n", str(2**63), "1L"],
        ),
        (
            "double",
            {"1.": 1.0, "-.5": -0.5, " 2E+3": 2000.0},
            ["", ".", "NaN", "Infinity", "1d", "0x1p3", "1e999"],
        ),
        (
            "date",
            {" 2000-02-29 ": date(2000, 2, 29)},
            ["1990", "1990-7-4", "1990-07-04 noon", "1990-02-30", "0000-01-01"],
        ),
    ],
)
def test_safe_cast_parses_valid_text_and_flags_invalid_text(
    spark, settings, ansi, dtype, readable, unreadable
):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = {text: (value, False) for text, value in {**readable, None: None}.items()}
    cases |= dict.fromkeys(unreadable, (None, True))
    assert_column_results(
        spark,
        lambda text: F.struct(
            casts.safe_cast(text, dtype), casts.is_uncastable(text, dtype)
        ),
        cases,
    )


def test_parses_flags_numbers_ids_and_titles(spark):
    assert_column_results(
        spark, casts.parse_flag, {"True": True, "true": False, None: False}
    )
    assert_column_results(
        spark,
        lambda text: casts.coerce_numeric(text, 0.0),
        {"1.5": 1.5, "x": 0, None: 0},
    )
    assert_column_results(
        spark,
        lambda link: patterns.extract_id(link, r"tt\d{7}"),
        {"/tt12345678/": "tt1234567", "TT1234567": None},
    )
    assert_column_results(
        spark,
        lambda text: patterns.matches_pattern(text, r"\d\smin"),
        {"9\N{THIN SPACE}MIN": True, "9min": False},
    )
    assert_column_results(
        spark,
        titles.normalise_title,
        {"Café No. 9 (1998 film)": "cafno9", "(film)": "", None: None},
    )


def test_epoch_conversion_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    timestamps = {
        10**9: datetime(2001, 9, 9, 1, 46, 40),
        253402300799: datetime(9999, 12, 31, 23, 59, 59),
    }
    assert_column_results(
        spark,
        dates.from_epoch_seconds,
        {**timestamps, 253402300800: None, -(2**63): None, None: None},
        "bigint",
    )
    assert_column_results(
        spark,
        dates.epoch_day,
        {-1: date(1969, 12, 31), 86399: date(1970, 1, 1), 2**62: None},
        "bigint",
    )


def test_cell_accessors(spark):
    def describe_cell(text):
        cell = F.parse_json(text)
        return F.struct(
            cells.cell_kind(cell),
            cells.cell_items(cell),
            cells.flatten_text(cell),
            cells.has_value(cell),
        )

    cases = {
        '"a"': ("string", ["a"], "a", True),
        r'"[\"a\"]"': ("string", ['["a"]'], '["a"]', True),
        '["a", 1, null, ["b"], "c"]': ("list", ["a", "c"], "a c", True),
        "[]": ("list", [], "", True),
        "1.5": ("number", None, None, True),
        "true": ("other", None, None, True),
        "null": (None, None, None, False),
        None: (None, None, None, False),
    }
    assert_column_results(spark, describe_cell, cases)


def test_parses_stringified_lists(spark):
    def extract_names(text):
        return F.transform(
            entries.extract_list_entries(text),
            lambda entry: entries.get_entry_value(entry, "name"),
        )

    long_list = "[" + ", ".join(["{'id': 1, 'name': 'x'}"] * 20_000) + "]"
    cases = {
        """[{'name': "It's"}, {'id': 2}, {'name': None}, {'name': '"a" \\'}]""": [
            "It's",
            None,
            None,
            '"a" \\',
        ],
        "[{'name': 'a'},]": None,
        "[]": [],
        long_list: ["x"] * 20_000,
    }
    assert_column_results(spark, extract_names, cases)


@few_examples
@given(
    text_lists_strategy(
        "$",
        "$1",
        "2",
        ",345",
        ".678",
        ".",
        " ",
        "\N{NO-BREAK SPACE}",
        "million",
        " Billon",
        "-",
        "x",
    )
)
def test_extract_money_matches_python_regex(spark, texts):
    pattern = re.compile(
        f"{money.SCALED_DOLLARS}|{money.GROUPED_DOLLARS}", re.IGNORECASE
    )
    expected = [match and match.group() for match in map(pattern.search, texts)]
    assert evaluate_column_function(spark, money.extract_money, texts) == expected


@few_examples
@given(text_lists_strategy("$", "1", "-", "–", "a", "B", " ", "\n", "\r"))
def test_collapse_range_matches_python_regex(spark, texts):
    assert evaluate_column_function(spark, money.collapse_range, texts) == [
        re.sub(money.RANGE_START, "$", text) for text in texts
    ]


@few_examples
@given(text_lists_strategy("0", "1", "42", " ", "h", "hours", "rs", "m", ".", "M"))
def test_extract_duration_parts_matches_python_regex(spark, texts):
    matches = (re.search(durations.DURATION_PATTERN, text) for text in texts)
    expected = [
        tuple(int(part or 0) for part in match.groups()) if match else (0, 0, 0)
        for match in matches
    ]
    assert (
        evaluate_column_function(spark, durations.extract_duration_parts, texts)
        == expected
    )


def test_long_inputs_are_not_truncated(spark):
    assert evaluate_column_function(
        spark, durations.parse_duration, ["9" * 100_000 + ", 95 min"]
    ) == [95]
    assert evaluate_column_function(
        spark, money.collapse_range, ["$" * 100_000 + "\n$1-2"]
    ) == ["$" * 100_000 + "\n$2"]


@few_examples
@given(
    text_lists_strategy(
        "{",
        "}",
        '{"a":',
        ',"a":',
        ',"A":',
        '"x"',
        "[",
        "]",
        "1",
        "null",
        " ",
        '{"a":1',
        '{"b":[]}',
    )
)
def test_parse_record_matches_json_loads(spark, texts):
    def parse_with_python(text):
        try:
            value = json.loads(text)
        except ValueError:
            return {}
        return value if isinstance(value, dict) else {}

    parsed = evaluate_column_function(
        spark, lambda text: F.to_json(cells.parse_record(text)), texts
    )
    assert [json.loads(record) for record in parsed] == [
        parse_with_python(text) for text in texts
    ]


@few_examples
@given(
    text_lists_strategy(
        "9" * 400,
        "1990",
        "-",
        "13",
        "39",
        "May ",
        ", ",
        "h",
        "m",
        "$",
        " million",
        "\n",
        "\0",
        "\N{CLAPPER BOARD}",
    )
)
def test_parsers_do_not_raise_on_arbitrary_text(spark, texts):
    def parse_all(text):
        return F.struct(
            money.dollars_in(text), dates.date_in(text), durations.parse_duration(text)
        )

    assert len(evaluate_column_function(spark, parse_all, texts)) == len(texts)
