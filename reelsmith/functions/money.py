"""Parse monetary amounts from free text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions.expressions import let
from reelsmith.functions.patterns import escape, first_match, to_java_regex

# Supported amount formats: "$21.5 million" and "$1,234,567".
SCALED_DOLLARS = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED_DOLLARS = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"

# The lower bound of a range, as in "$10–12 million", and a footnote marker, as in "$6[2] million".
RANGE_START = r"\$.*[-—–](?![a-z])"
FOOTNOTE = r"\[\d+\]\s*"


def collapse_range(text: Column) -> Column:
    """Reduce a dollar range to its upper end: '$10–12 million' becomes '$12 million'."""
    # The second alternative consumes a line with no range in one pass, instead of rescanning at each dollar sign.
    return F.regexp_replace(text, to_java_regex(rf"{RANGE_START}|\$(.*)"), r"\$$1")


def strip_citations(text: Column) -> Column:
    """Remove footnote markers and any whitespace after them."""
    return F.regexp_replace(text, to_java_regex(FOOTNOTE), "")


def extract_money(text: Column) -> Column:
    """Extract the raw text of the first dollar amount in either format, or null."""
    return first_match(text, f"{SCALED_DOLLARS}|{GROUPED_DOLLARS}", ignore_case=True)


def parse_money(token: Column) -> Column:
    """Parse an extracted amount as a double. A dot is always a decimal point, so multiple dots give null."""

    def parse_amount(amount_text: Column) -> Column:
        scale = (
            F.when(amount_text.rlike("[bB]"), 1e9)
            .when(amount_text.rlike("[mM]"), 1e6)
            .otherwise(1.0)
        )
        return F.regexp_replace(amount_text, r"[^\d.]", "").try_cast("double") * scale

    return let(token, parse_amount)


def dollars_in(text: Column) -> Column:
    """Extract and parse the first dollar amount in ``text``, or return null."""
    return parse_money(extract_money(text))


def money_in(text: Column, currency_symbols: Iterable[str]) -> Column:
    """Return the first amount prefixed by one of ``currency_symbols`` as ``struct<mark, amount>``, or null.

    Symbols are matched exactly. If several match at the same position, the longest takes precedence.
    """
    symbol_pattern = "|".join(
        escape(symbol)
        for symbol in sorted(
            currency_symbols, key=lambda symbol: (-len(symbol), symbol)
        )
    )
    amount_pattern = "|".join(
        regex.removeprefix(r"\$") for regex in (SCALED_DOLLARS, GROUPED_DOLLARS)
    )
    pattern = to_java_regex(f"({symbol_pattern})((?iu:{amount_pattern}))")
    amount = parse_money(F.regexp_extract(text, pattern, 2))
    return let(
        F.regexp_extract(text, pattern, 1),
        lambda symbol: F.when(
            symbol != "", F.struct(symbol.alias("mark"), amount.alias("amount"))
        ),
    )
