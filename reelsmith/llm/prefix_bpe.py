"""Byte-pair encoding by dynamic programming over prefixes, without replaying merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Among the tokens that end a prefix, exactly one
is therefore compatible with the last token of the preceding bytes. Storing that token for each position is enough
to recover the encoding of every prefix.
"""

from __future__ import annotations

import math
import weakref
from collections.abc import Callable, Mapping
from functools import cached_property

NO_TOKEN = -1

_MAX_CACHE_ENTRIES = 400_000


class BoundedCache(dict):
    """A dict that memoizes a single-argument function and clears itself when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._function(key)
        return value


class Vocabulary:
    """A BPE vocabulary with tokens ranked in training merge order. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for rank, token in sorted(self.tokens.items()):
            splits = (
                (ranks.get(token[:i]), ranks.get(token[i:]))
                for i in range(1, len(token))
            )
            if pair := next(
                (
                    pair
                    for pair in splits
                    if all(map(self._arises, pair)) and self._stay_apart(pair)
                ),
                None,
            ):
                self._halves[rank], self._merges[pair] = pair, rank

    def __getstate__(self) -> dict:
        """Exclude the cached matcher from pickling, so each copy builds its own."""
        return {name: value for name, value in vars(self).items() if name != "start"}

    def _arises(self, rank: int | None) -> bool:
        return rank is not None and (
            rank in self._halves or len(self.tokens[rank]) == 1
        )

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether a token pair is the encoding of its own bytes.

        Undoes the merges of both tokens and checks for a higher-priority merge across their boundary.
        """
        left, right = pair
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            left_merge_rank, right_merge_rank = (
                rank if rank in self._halves else -1 for rank in (left, right)
            )
            if left_merge_rank > right_merge_rank:
                rank_limit, left = left, self._halves[left][1]
            elif right_merge_rank >= 0:
                # Equal-rank merges apply left to right, so a cross-boundary merge precedes the right token's own.
                rank_limit, right = right + 1, self._halves[right][0]
            else:
                return True
        return False

    @cached_property
    def start(self) -> tuple[BoundedCache, list[tuple[int, int, BoundedCache]]]:
        """The initial state of a lazily built token-matching automaton.

        A state consists of its transitions by byte and the tokens that end there, longest first. Each match holds the
        token's rank, its negated length, and a cache of whether it can follow a given token.

        States form reference cycles that only an infrequent full garbage collection would free, so a worker would
        retain the matchers of many finished tasks. A finalizer breaks the cycles as soon as the vocabulary is released.
        """
        vocabulary, ranks = weakref.proxy(self), self.ranks
        prefixes = {token[:end] for token in ranks for end in range(1, len(token) + 1)}

        def build_match(rank: int) -> tuple[int, int, BoundedCache]:
            return (
                rank,
                -len(vocabulary.tokens[rank]),
                BoundedCache(
                    lambda prev_rank: vocabulary._stay_apart((prev_rank, rank))
                ),
            )

        def build_state(
            suffix: bytes,
        ) -> tuple[BoundedCache, list[tuple[int, int, BoundedCache]]]:
            def get_next_state(byte: int):
                extended = suffix + bytes([byte])
                return states[
                    next(
                        extended[i:]
                        for i in range(len(extended))
                        if extended[i:] in prefixes
                    )
                ]

            suffix_ranks = (ranks.get(suffix[i:]) for i in range(len(suffix)))
            return BoundedCache(get_next_state), [
                matches[rank] for rank in suffix_ranks if vocabulary._arises(rank)
            ]

        def break_reference_cycles() -> None:
            nonlocal states
            for transitions, _ in states.values():
                transitions.clear()
            states = None

        states, matches = BoundedCache(build_state), BoundedCache(build_match)
        weakref.finalize(self, break_reference_cycles).atexit = False
        return states[b""]


class PrefixTable:
    """Stores the last token of each prefix's encoding. Appending bytes never recomputes earlier entries."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._last = [NO_TOKEN]
        self._states = [vocabulary.start]

    def append(self, data: bytes) -> None:
        last_tokens = self._last
        states = self._states
        state = self._states[-1]
        for byte in data:
            state = state[0][byte]
            for rank, prev_offset, can_follow in state[1]:
                if can_follow[last_tokens[prev_offset]]:
                    break
            last_tokens.append(rank)
            states.append(state)

    def truncate(self, n_bytes: int) -> None:
        """Roll back to the first ``n_bytes`` bytes so that a different continuation can be appended."""
        del self._last[n_bytes + 1 :], self._states[n_bytes + 1 :]

    def ids(self) -> list[int]:
        ids = []
        last_tokens = self._last
        end = len(self._last) - 1
        tokens = self._vocabulary.tokens
        while end:
            ids.append(rank := last_tokens[end])
            end -= len(tokens[rank])
        return ids[::-1]
