"""Semi-joins and anti-joins that use a Bloom filter to shuffle only the rows that might match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.joins import lookup
from reelsmith.workspace import materialize

MAX_BLOOM_FILTER_WORDS = 500_000

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


class KeySet:
    """A materialized single-column table of keys, used to filter tables with a column of the same name and type.

    The keys may be too large to broadcast. A Bloom filter of at most ``max_words`` rows is broadcast instead, and only
    the rows that pass it are joined with the keys. Results are exact regardless of the false positive rate.
    """

    def __init__(self, keys: DataFrame, max_words: int = MAX_BLOOM_FILTER_WORDS):
        self.keys, (self._name,) = keys, keys.columns
        self._word = F.pmod(
            F.xxhash64(self._name),
            F.lit(min(keys.count() // _KEYS_PER_WORD + 1, max_words)),
        )
        bit_positions = [
            F.pmod(F.xxhash64(self._name, F.lit(n)), F.lit(64)).cast("int")
            for n in range(_BITS_PER_KEY)
        ]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        self._bits = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        self._sieve = materialize(
            keys.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set (left semi-join)."""
        return lookup(
            self._sifted(df, self._passes()), self.keys, self._name, "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is null or not in the set (left anti-join)."""
        false_positives = lookup(
            self._sifted(df, self._passes()), self.keys, self._name, "left_anti"
        )
        return false_positives.unionByName(self._sifted(df, ~self._passes()))

    def _passes(self) -> Column:
        return F.zeroifnull("_bits").bitwiseAND(self._bits) == self._bits

    def _sifted(self, df: DataFrame, condition: Column) -> DataFrame:
        joined = df.join(F.broadcast(self._sieve), self._word == F.col("_word"), "left")
        return joined.filter(condition).drop("_word", "_bits")
