"""A string similarity join that finds all pairs within a Levenshtein distance of two."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDIT_DISTANCE = 2

# The segment count, the indices of the two segments that may contain edits, and the offset of the text after each.
EditPattern = tuple[int, int, int, int, int]

_LONG_TEXT_SEGMENTS = 4


def fuzzy_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_column: str,
    right_column: str,
    on: Sequence[str] = (),
    segments: int = 6,
    long_from: int | None = None,
) -> DataFrame:
    """Return the distinct row pairs that match on the ``on`` join keys and whose strings are within two edits.

    ``distance`` is the Levenshtein distance: the minimum number of single-character insertions, deletions and
    substitutions. When a right string is split into ``segments``, two edits can affect at most two of them. The
    join key is therefore a signature of the string with two segments excluded, which gives no false negatives.
    The left side is exploded over every possible offset of the remaining segments, so it should be the smaller
    side. Deduplicate the strings beforehand.

    Strings of at least ``long_from`` characters are split into only four segments. This finds the same pairs with
    about a third of the rows. Choose a length at which different strings rarely share half of their text.
    """
    segment_counts = (
        {segments} if long_from is None else {segments, _LONG_TEXT_SEGMENTS}
    )
    excluded_segments = [
        (n_segments, *pair)
        for n_segments in sorted(segment_counts)
        for pair in combinations(range(n_segments), 2)
    ]
    unshifted_patterns = [(*exclusion, 0, 0) for exclusion in excluded_segments]
    shifted_patterns = {
        (
            n_segments,
            first,
            second,
            first_shift if second > first + 1 else 0,
            first_shift + second_shift,
        )
        for (n_segments, first, second), first_shift, second_shift in product(
            excluded_segments, (-1, 0, 1), (-1, 0, 1)
        )
    }
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it could wrongly choose a broadcast.
    return (
        _explode_edit_signatures(
            left_df, left_column, sorted(shifted_patterns), segments, long_from
        )
        .hint("merge")
        .join(
            _explode_edit_signatures(
                right_df, right_column, unshifted_patterns, segments, long_from
            ),
            ["_remains", *on],
        )
        .drop("_remains")
        .withColumn(
            "distance", F.levenshtein(left_column, right_column, MAX_EDIT_DISTANCE)
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _explode_edit_signatures(
    df: DataFrame,
    column: str,
    patterns: Sequence[EditPattern],
    segments: int,
    long_from: int | None,
) -> DataFrame:
    """Explode each row into one row per edit pattern, with a hash of the segments that the pattern leaves unchanged."""
    patterns_sql = ", ".join(f"array{pattern}" for pattern in patterns)
    n_segments, first, second, middle_shift, length_delta = (
        F.get("_damage", index) for index in range(5)
    )
    length = F.length(column) - length_delta

    def segment_start(segment):
        return F.floor(segment.cast("bigint") * length / n_segments).cast("int")

    signature = F.xxhash64(
        length,
        first,
        second,
        F.left(column, segment_start(first)),
        F.substr(
            column,
            segment_start(first + 1) + middle_shift + 1,
            segment_start(second) - segment_start(first + 1),
        ),
        F.right(column, length - segment_start(second + 1)),
    )
    exploded_df = df.withColumn("_damage", F.explode(F.expr(f"array({patterns_sql})")))
    if long_from is not None:
        exploded_df = exploded_df.filter(
            n_segments
            == F.when(length >= long_from, _LONG_TEXT_SEGMENTS).otherwise(segments)
        )
    return exploded_df.withColumn("_remains", signature).drop("_damage")
