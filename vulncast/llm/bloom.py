"""Bloom filters built and probed with native Spark functions, and joins that shuffle only candidate matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.llm.expressions import constant_array, dense_array
from vulncast.session import materialize

# Filters are capped at 8 MB, so the false positive rate rises beyond about five million keys. A filter is therefore
# either followed by an exact join or built on a bounded subset of the keys.
MAX_BITS = 1 << 26
BITS_PER_KEY = 12
_BITS_SET = 4
_INLINE_WORDS = 256


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. All bits of a key are in the same word, so a probe needs a single lookup."""

    words: Column
    size: int
    seed: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        seed: int = 0,
        bits_per_key: int = BITS_PER_KEY,
        inline: bool = False,
    ) -> BloomFilter:
        """Build a filter keyed on all columns of ``keys``. The input is scanned twice.

        The bit array is a scalar subquery, which keeps it out of printed query plans. Higher-order functions cannot
        contain subqueries, so a filter that is probed inside one must be ``inline``.
        """
        num_keys = keys.count()
        if num_keys == 0 or num_keys > MAX_BITS:
            return cls(constant_array([-1 if num_keys else 0], "bigint"), 1, seed)
        size = min(num_keys * bits_per_key, MAX_BITS - 1) // 64 + 1
        word_index, mask = _word_index_and_mask(keys.columns, seed, size)
        words_df = dense_array(
            keys.select(word_index.alias("place"), mask.alias("value")), size, F.bit_or
        )
        if inline or size <= _INLINE_WORDS:
            return cls(constant_array(words_df.first()[0], "bigint"), size, seed)
        return cls(materialize(words_df).scalar(), size, seed)

    def might_contain(self, *key: Column | str) -> Column:
        """Test membership, with occasional false positives. Key types must match those used to build the filter."""
        word_index, mask = _word_index_and_mask(key, self.seed, self.size)
        return mask.bitwiseAND(F.bitwise_not(self.words[word_index])) == 0


def _word_index_and_mask(
    key: Sequence[Column | str], seed: int, num_words: int
) -> tuple[Column, Column]:
    key_hash = F.xxhash64(F.lit(seed), *key)
    mask = F.lit(0).cast("long")
    for i in range(_BITS_SET):
        mask = mask.bitwiseOR(_single_bit(F.shiftright(key_hash, 6 * i)))
    return (F.shiftrightunsigned(key_hash, 6 * _BITS_SET) % num_words).cast("int"), mask


def _single_bit(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the lowest six bits of ``number``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows matching the materialized ``keys`` by column name, plus some false positives, without a shuffle."""
    return df.filter(BloomFilter.of(keys).might_contain(*keys.columns))


def without(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join two materialized DataFrames. Rows ruled out by a Bloom filter on ``keys`` bypass the shuffle."""
    is_candidate = BloomFilter.of(keys).might_contain(*keys.columns)
    return df.filter(~is_candidate).unionByName(
        df.filter(is_candidate).join(keys, keys.columns, "left_anti")
    )
