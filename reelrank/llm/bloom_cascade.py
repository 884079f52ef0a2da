"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives from the universe, the
third holds the members that pass the second, and so on until a filter has no false positives. A key in the universe
is a member if and only if it passes an odd number of consecutive filters. Everything is built and applied in Spark SQL.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources.scratch import materialize, short_lived_results

# The false positive rate is about 0.1% per filter, so even a trillion keys need only a few levels.
BITS_PER_KEY = 20
N_HASHES = 4
MIN_WORDS = 64


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, seed: int) -> "BloomFilter":
        words = [0] * max(MIN_WORDS, -(-n_keys * BITS_PER_KEY // 64))
        bits = keys.select(
            F.explode(F.array(*_bits(F.col("key"), seed, len(words)))).alias("bit")
        )
        for word_idx, word in (
            bits.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(1L << int(bit & 63))"))
            .collect()
        ):
            words[word_idx] = word
        return cls(seed, words)

    def passes(self, key: Column) -> Column:
        # Spark constant-folds this into a single literal; an array of literals would need one expression per word.
        words = F.from_json(F.lit(str(self.words)), "array<bigint>")
        bits = _bits(key, self.seed, len(self.words))
        return reduce(
            and_,
            (
                F.getbit(words[F.shiftright(bit, 6)], (bit % 64).cast("int")) == 1
                for bit in bits
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: list[BloomFilter]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int
    ) -> "BloomCascade | None":
        """Build a cascade from two DataFrames with a ``key`` column, or return None if it would exceed ``max_bytes``.

        The universe is scanned once, and only the keys that pass the first filter are shuffled.
        """
        with short_lived_results(members.sparkSession):
            included = members = materialize(members.select("key").dropna().distinct())
            levels, excluded = [], universe.select("key").dropna()
            for depth in count():
                if not (n_keys := included.count()):
                    return cls(levels)
                if (max_bytes := max_bytes - n_keys * BITS_PER_KEY // 8) < 0:
                    return None
                levels.append(BloomFilter.of(included, n_keys, depth))
                false_positives = excluded.filter(levels[-1].passes(F.col("key")))
                if depth == 0:
                    false_positives = false_positives.distinct().join(
                        members, "key", "left_anti"
                    )
                included, excluded = materialize(false_positives), included

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for members and keys in the universe; rebuild the cascade for other keys."""
        return reduce(
            lambda acc, level: level.passes(key) & ~acc,
            reversed(self.levels),
            F.lit(False),
        )


def _bits(key: Column, seed: int, n_words: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(seed * N_HASHES + n), key), F.lit(64 * n_words))
        for n in range(N_HASHES)
    ]
