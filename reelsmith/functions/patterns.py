"""Regular expression helpers for scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_java_regex(pattern: str, ignore_case: bool = False) -> str:
    r"""Convert ``pattern`` to a Java regex suitable for scraped text.

    ``\s`` matches all Unicode whitespace, including non-breaking spaces, and the dot matches anything but a line
    feed. ``\d`` stays ASCII-only, since other digits cannot be cast to a number.
    """
    flags = "(?diu)" if ignore_case else "(?d)"
    return flags + pattern.replace(r"\s", r"\p{IsWhite_Space}")


def escape(text: str) -> str:
    """Return a regex that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` contains a case-insensitive match of ``pattern``."""
    return text.rlike(to_java_regex(pattern, ignore_case=True))


def first_match(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Return the first match of ``pattern``, or null. Avoids ``regexp_substr``, which evaluates ``text`` twice."""
    return F.get(
        F.regexp_extract_all(text, F.lit(to_java_regex(pattern, ignore_case)), 0), 0
    )


def extract_id(url: Column, pattern: str) -> Column:
    """Extract the first ID matching ``pattern`` from a URL, or null. Matching is case-sensitive."""
    return first_match(url, pattern)
