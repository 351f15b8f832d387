"""Fixed-depth suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

from __future__ import annotations

import numpy as np

from reelsmith.llm.batches import is_run_start

GRAM_BYTES = 8


def sliding_gram_view(text: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a zero-copy view in which element ``i`` is bytes ``i`` to ``i + 7`` read as a uint64."""
    return np.ndarray(
        max(len(text) - GRAM_BYTES + 1, 0), f"{byte_order}u8", text, strides=(1,)
    )


def refine_buckets(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``starts``, sorted on the first ``depth`` bytes, and each position's bucket pointer.

    ``text`` may be a concatenation of strings. ``starts`` lists every position with at least eight bytes left in its
    string. A pointer is the 1-based index at which the suffix's bucket begins in the array. Two suffixes that have
    ``depth`` bytes left in their strings get the same pointer if and only if those bytes are equal.

    Suffixes are initially bucketed by their first eight bytes. Each pass sorts the non-singleton buckets by the
    pointer ``offset`` bytes ahead. Those pointers encode the result of all earlier passes, so the sorted depth
    doubles without rereading the text (prefix doubling).
    """
    pointers = np.zeros(len(text) + depth, np.int64)
    suffixes = starts.copy()
    ranks = np.arange(len(starts))
    active = starts
    keys = sliding_gram_view(text, ">").astype(np.uint64)[starts]
    sorted_depth = GRAM_BYTES
    while True:
        order = np.argsort(keys)
        suffixes[ranks] = active = active[order]
        is_bucket_start = is_run_start(keys[order])
        pointers[active] = np.maximum.accumulate(ranks * is_bucket_start) + 1
        is_tied = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        if sorted_depth == depth or not is_tied.any():
            return suffixes, pointers
        offset = min(sorted_depth, depth - sorted_depth)
        ranks, active = ranks[is_tied], active[is_tied]
        keys = pointers[active] << 32 | pointers[active + offset]
        sorted_depth = sorted_depth + offset
