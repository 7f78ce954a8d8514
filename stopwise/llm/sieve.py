"""Bloom filter over 64-bit hashes, used on executors to drop non-matching keys before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, shiftright

from stopwise.llm.bloom import MAX_BITS, build_bitmap

_BITS_PER_KEY = 128

# Each hash sets one bit per shift.
_HASH_SHIFTS = (0, 19, 38)


@dataclass(frozen=True, eq=False)
class Sieve:
    """A Bloom filter with no false negatives. Its size is capped, so false positives rise with the key count."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Sieve":
        """Build a filter from a column of hashes in a materialized DataFrame."""
        num_bits = min(max(df.count(), 1) * _BITS_PER_KEY, MAX_BITS)
        positions = array(
            *(pmod(shiftright(column, shift), lit(num_bits)) for shift in _HASH_SHIFTS)
        )
        return cls(
            build_bitmap(df.select(explode(positions).alias("position")), num_bits)
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed `hashes` that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _HASH_SHIFTS:
            positions = (hashes[indices] >> shift) % (64 * len(self.words))
            indices = indices[self.words[positions >> 6] >> (positions & 63) & 1 == 1]
        return indices
