"""Parse dates from free text and convert epoch seconds, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions.expressions import let, literal_array
from reelsmith.functions.patterns import first_match, to_java_regex

MONTH_NAMES = "January February March April May June July August September October November December".split()
_MONTH = f"(?:{'|'.join(MONTH_NAMES)})"

# Supported date formats, most precise first: "July 11, 1990", "1990-07-11", "July 1990", "1990".
# Days below 10 match neither of the first two, so only the year of such dates is parsed.
DATE_PATTERNS = (
    _MONTH + r"\s[123]\d,\s\d{4}",
    r"\d{4}.[01]\d.[123]\d",
    _MONTH + r"\s\d{4}",
    r"\d{4}",
)
FULL_DATE_PATTERNS = DATE_PATTERNS[:2]

SECONDS_PER_DAY = 86_400
START_OF_YEAR_1 = -62_135_596_800
END_OF_YEAR_9999 = 253_402_300_799


def extract_date_text(text: Column) -> Column:
    """Extract the first date substring in any supported format, or null. Matching is case-sensitive."""
    return first_match(text, "|".join(DATE_PATTERNS))


def parse_mixed_date(token: Column) -> Column:
    """Parse an extracted date string. A missing month or day defaults to 1; invalid dates give null."""

    def parse_date(date_text: Column) -> Column:
        month = F.array_position(
            literal_array(MONTH_NAMES), F.regexp_extract(date_text, r"\A[A-Za-z]*", 0)
        )
        from_month_name = F.concat_ws(
            "-",
            F.right(date_text, F.lit(4)),
            month,
            first_match(date_text, r"\d\d(?=,)"),
        )
        from_numeric = F.regexp_replace(
            date_text, to_java_regex(r"(\d{4}).(\d\d).(\d\d)"), "$1-$2-$3"
        )
        date = (
            F.when(month > 0, from_month_name).otherwise(from_numeric).try_cast("date")
        )
        return let(date, lambda parsed: F.when(F.year(parsed) > 0, parsed))

    return let(token, parse_date)


def date_in(text: Column) -> Column:
    """Extract and parse the first date in ``text``, or return null."""
    return parse_mixed_date(extract_date_text(text))


def is_valid_timestamp(seconds: Column) -> Column:
    """Return whether epoch seconds fall in the years 1 to 9999."""
    return seconds.between(START_OF_YEAR_1, END_OF_YEAR_9999)


def is_since_epoch(seconds: Column) -> Column:
    """Return whether epoch seconds fall in the years 1970 to 9999. Millisecond timestamps are out of range."""
    return seconds.between(0, END_OF_YEAR_9999)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add(
        "SECOND", F.when(is_valid_timestamp(seconds), seconds), epoch
    )


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    days = F.floor(F.when(is_valid_timestamp(seconds), seconds) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
