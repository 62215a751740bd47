"""Filter wide rows by key membership while shuffling as few of them as possible."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wicketworks.functions.expressions import aliased_columns
from wicketworks.operators.lookups import broadcast_limit, fits_broadcast, too_large
from wicketworks.session import materialize, materialize_as_table

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Size of one Bloom filter word in a broadcast join.
_BYTES_PER_WORD = 32


class KeyFilter:
    """Null-safe semi and anti joins against materialized keys, whose column names must match the filtered DataFrame.

    Keys are broadcast if their measured size allows it. Otherwise, a Bloom filter sized to the broadcast limit is
    used, and only the rows that pass it enter the exact shuffle join. A saturated filter affects performance, but
    not correctness.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys

    def inside(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set."""
        return self._join(df if self._is_small else self.candidates(df), "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set. The exact shuffle join runs once, even if the result is reused."""
        if self._is_small:
            return self._join(df, "left_anti")
        false_positives = materialize_as_table(
            self._join(self.candidates(df), "left_anti")
        )
        return self._probe(df, "left_anti").union(false_positives)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows that pass the Bloom filter, including false positives. Never shuffles `df`."""
        return self._probe(df, "left_semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        lookup_df = self.keys.toDF(*(f"sought_{name}" for name in self.keys.columns))
        join_condition = [
            df[name].eqNullSafe(lookup_df[f"sought_{name}"])
            for name in self.keys.columns
        ]
        return df.join(
            broadcast(lookup_df) if self._is_small else too_large(lookup_df),
            join_condition,
            how,
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._address
        might_contain = expr(
            f"{word_index} = _sieve_word AND ({mask}) & ~_sieve_bits = 0"
        )
        return df.join(broadcast(self._filter), might_contain, how)

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.keys)

    @cached_property
    def _address(self) -> tuple[str, str]:
        """SQL expressions for a key's word index and bit mask in the Bloom filter."""
        max_words = broadcast_limit(self.keys.sparkSession) // _BYTES_PER_WORD
        num_words = max(64, min(max_words, self.keys.count() // KEYS_PER_WORD))
        key_hash = f"xxhash64({', '.join(self.keys.columns)})"
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
        return (
            f"pmod(shiftright({key_hash}, {6 * BITS_PER_KEY}), {num_words})",
            " | ".join(bits),
        )

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = self._address
        return materialize(
            self.keys.groupBy(*aliased_columns(_sieve_word=word_index)).agg(
                *aliased_columns(_sieve_bits=f"bit_or({mask})")
            )
        )
