"""Bloom filters and exact Bloom filter cascades, built by aggregation and probed with column expressions."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    col,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    shiftright,
    split,
    transform,
    xxhash64,
)

from stopwise.sources.scratch import materialize_with_count

# Maximum filter size (8 MiB). Exceeding its capacity only raises the false positive rate.
MAX_BITS = 1 << 26

_EXTRA_LEVEL_FALSE_POSITIVE_RATE = 1 / 32


def build_bitmap(positions: DataFrame, bits: int) -> np.ndarray:
    """Return a bitmap of size `bits` as signed 64-bit words, with the bits in the `position` column set."""
    words = np.zeros(bits // 64, np.int64)
    nonzero_words = positions.groupBy(expr("INT(position DIV 64)")).agg(
        expr("bit_or(shiftleft(1L, CAST(position % 64 AS INT)))")
    )
    indices, values = (column.to_numpy() for column in nonzero_words.toArrow().columns)
    words[indices] = values
    return words


def _bit_position(key: Column, probe: Column, bits: int) -> Column:
    return pmod(xxhash64(probe, key), lit(bits))


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    words: list[int]
    probes: list[int]

    @classmethod
    def build(
        cls, keys: DataFrame, count: int, error_rate: float, seed: int = 0
    ) -> "BloomFilter":
        """Build a filter on the `key` column, sized for `count` keys. False positives vary with the seed."""
        count = max(count, 1)
        optimal_bits = count * -math.log(error_rate) / math.log(2) ** 2
        bits = min(64 * math.ceil(optimal_bits / 64), MAX_BITS)
        n_probes = max(1, round(min(bits, optimal_bits) / count * math.log(2)))
        probes = [seed * 1000 + probe for probe in range(n_probes)]
        positions = transform(
            lit(probes), lambda probe: _bit_position(col("key"), probe, bits)
        )
        return cls(
            build_bitmap(
                keys.select(explode(positions).alias("position")), bits
            ).tolist(),
            probes,
        )

    def might_contain(self, key: Column) -> Column:
        """Return whether all of the key's bits are set. Its data type must match the keys used in `build`."""
        # A single string reaches the JVM much faster than a list, and is constant-folded into an array there.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(probe: Column) -> Column:
            position = _bit_position(key, probe, 64 * len(self.words)).cast("int")
            return bit_get(get(words, shiftright(position, 6)), position % 64) == 1

        return forall(lit(self.probes), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys from a known universe (Larisch et al. 2017, "CRLite").

    The first level stores the members, the second the non-members that are false positives of the first,
    the third the members that are false positives of the second, and so on until a level has no false
    positives. Keys outside the universe may still produce false positives.
    """

    levels: list[BloomFilter]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade from both `key` columns. Only universe keys that pass the first level are shuffled."""
        level_keys, count = materialize_with_count(
            members.select("key").distinct(), "listed"
        )
        if not count:
            return cls([])
        # At this error rate, the first level has about half as many false positives as there are members.
        universe_size = universe.agg(approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.build(
                level_keys, count, count / (2 * max(universe_size, count))
            )
        ]
        candidates = universe.select("key").where(levels[0].might_contain(col("key")))
        false_positives = candidates.distinct().join(level_keys, "key", "left_anti")
        while True:
            previous_keys = level_keys
            level_keys, count = materialize_with_count(false_positives, "mistaken")
            if not count:
                return cls(levels)
            levels.append(
                BloomFilter.build(
                    level_keys,
                    count,
                    _EXTRA_LEVEL_FALSE_POSITIVE_RATE,
                    seed=len(levels),
                )
            )
            false_positives = previous_keys.where(levels[-1].might_contain(col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. A match counts unless the next level marks it a false positive."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
