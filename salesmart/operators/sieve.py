"""Bloom filtering to keep rows that can't match out of a join and its shuffle.

The filter is stored as a bounded-size table and broadcast. It matches every row whose key is in the set, plus a few
false positives; the caller joins only these candidates. Exceeding its capacity only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from salesmart.operators.joins import is_small, lookup_join
from salesmart.storage.scratch import materialize

# Each key sets three bits in a 64-bit word, giving a false positive rate of about 1%.
_KEYS_PER_WORD = 4
_MOST_WORDS = 500_000
_BIT_OFFSETS = (40, 46, 52)


class BloomFilter:
    """Splits rows by whether their `keys` might be in a set. A key containing a null never matches."""

    def __init__(self, hashes_df: DataFrame, keys: Sequence[str]):
        hashes_df = materialize(hashes_df, "key-hashes")
        self.keys = keys
        self._word_count = min(hashes_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        by_word = hashes_df.groupBy(self._word(col("hash")).alias("_word"))
        self._words = materialize(
            by_word.agg(bit_or(_bit_mask(col("hash"))).alias("_bits")), "sieve"
        )

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys in `df`."""
        return cls(df.select(xxhash64(*keys).alias("hash")), keys)

    @classmethod
    def of_shared_keys(
        cls, df: DataFrame, other_df: DataFrame, keys: Sequence[str]
    ) -> BloomFilter:
        """Build a filter from the keys present in both DataFrames. Only key hashes are shuffled."""
        key_hash = xxhash64(*keys).alias("hash")
        tagged_df = df.select(key_hash, lit(1).alias("side")).union(
            other_df.select(key_hash, lit(2))
        )
        presence_df = tagged_df.groupBy("hash").agg(bit_or("side").alias("sides"))
        return cls(presence_df.filter("sides = 3").select("hash"), keys)

    def catch(self, df: DataFrame, also: Column | None = None) -> DataFrame:
        """Return the rows whose key might be in the filter, plus any that satisfy `also`."""
        return self.split(df, also)[0]

    def split(
        self, df: DataFrame, also: Column | None = None, among: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidates (see `catch`) and the rest. If set, `among` limits which rows can match by key."""
        is_candidate = (
            self._is_caught()
            if among is None
            else self._is_caught() & among.eqNullSafe(True)
        )
        if also is not None:
            is_candidate |= also.eqNullSafe(True)
        joined_df = df.join(
            broadcast(self._words),
            self._word(xxhash64(*self.keys)) == col("_word"),
            "left",
        )
        return joined_df.filter(is_candidate).drop("_word", "_bits"), joined_df.filter(
            ~is_candidate
        ).drop("_word", "_bits")

    def _is_caught(self) -> Column:
        unset_bits = _bit_mask(xxhash64(*self.keys)).bitwiseAND(
            bitwise_not(coalesce("_bits", lit(0)))
        )
        is_candidate = unset_bits == 0
        for key in self.keys:
            is_candidate &= col(key).isNotNull()
        return is_candidate

    def _word(self, key_hash: Column) -> Column:
        return pmod(key_hash, lit(self._word_count))


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `lookup_join` on stored rows with a low match rate. Scans `df` twice but shuffles only candidates."""
    if is_small(df):
        return lookup_join(df, lookup_df, keys)
    candidates_df, unmatched_df = BloomFilter.of_keys(lookup_df, keys).split(df)
    return lookup_join(candidates_df, lookup_df, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _bit_mask(key_hash: Column) -> Column:
    """Build the three-bit mask for a key hash. Relies on `shiftleft` using only the low six bits of the shift amount."""
    shifts = [
        shiftrightunsigned(key_hash, offset).cast("int") for offset in _BIT_OFFSETS
    ]
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
    )
    return first.bitwiseOR(second).bitwiseOR(third)
