"""Parse running times from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions.casts import coerce_numeric
from reelsmith.functions.expressions import let
from reelsmith.functions.patterns import to_java_regex

# Matches hours with optional minutes ("1h 42m") or minutes only ("102 min"). DURATION_PARTS names the capture groups.
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
DURATION_PARTS = ("whole_hours", "extra_minutes", "bare_minutes")


def extract_duration_parts(text: Column) -> Column:
    """Extract the first duration as a struct of numeric parts. Missing parts are 0; null input gives null."""
    # The first match never starts mid-number, so the lookbehind skips those positions to keep long digit runs fast.
    pattern = to_java_regex(rf"(?<!\d)(?:{DURATION_PATTERN})")
    groups = F.array(*[F.regexp_extract(text, pattern, group) for group in (1, 2, 3)])
    parts = let(
        F.transform(groups, lambda digits: coerce_numeric(digits, default=0.0)),
        lambda numbers: F.struct(
            *[F.get(numbers, i).alias(name) for i, name in enumerate(DURATION_PARTS)]
        ),
    )
    return F.when(F.isnotnull(text), parts)


def total_minutes(parts: Column) -> Column:
    """Sum duration parts into minutes. Only one of the two formats ever has non-zero parts."""
    return parts["whole_hours"] * 60 + parts["extra_minutes"] + parts["bare_minutes"]


def parse_duration(text: Column) -> Column:
    """Return the first duration in minutes, 0 if there is no match, or null for null input."""
    return let(let(text, extract_duration_parts), total_minutes)
