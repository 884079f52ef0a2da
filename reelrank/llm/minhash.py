"""Shingle sets, their MinHash sketches, and the comparisons that run inside tasks."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import sqrt

import numpy as np
import pyarrow as pa

from reelrank.llm.ragged import Ragged, matrix_to_ragged
from reelrank.llm.steps import Columns
from reelrank.llm.words import HASH_MULTIPLIER, mix64, spaced_words

SKETCH_COLUMNS = "digest binary, buckets array<bigint>, sketch struct<size: bigint, signature: binary, parity: binary>"
PARITY_BITS = 2048
# A pair's signatures may fall this many standard deviations short of the threshold.
SIGNATURE_TOLERANCE = 6


@dataclass(frozen=True)
class Sketches:
    """Per set: its size, one byte of each hash minimum, and the parity of its shingles in each of some bins."""

    sizes: np.ndarray
    signatures: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(cls, column: pa.StructArray) -> "Sketches":
        sizes, *packed = column.flatten()
        signatures, parities = (
            Ragged.of_bytes(part).values.reshape(len(column), -1) for part in packed
        )
        return cls(sizes.to_numpy(), signatures, parities.copy().view(np.uint64))


@dataclass(frozen=True)
class MinHash:
    """Two texts are linked if the Jaccard similarity of their sets of word shingles reaches ``threshold``.

    With 40 bands of 5 minima, a pair at exactly 0.8 is overlooked about once in seven million times, and a pair
    at 0.85 once in ten billion times.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_size: int = 5
    seed: int = 1

    def shingles(self, texts: pa.Array) -> Ragged:
        """Each text's distinct shingles as ascending hashes. Fewer words than a shingle has make one shingle."""
        words = spaced_words(texts)
        to_come = words.lengths[words.owners] - words.places
        hashes = words.values.copy()
        for step in range(1, self.shingle_words):
            np.copyto(
                hashes[:-step],
                hashes[:-step] * HASH_MULTIPLIER + words.values[step:],
                where=to_come[:-step] > step,
            )
        whole = np.flatnonzero((to_come >= self.shingle_words) | (words.places == 0))
        return words.holding(mix64(hashes)).at(whole).distinct()

    def sketch(self, texts: pa.Array) -> Columns:
        """The ``SKETCH_COLUMNS``: a digest of each text's set, its bucket in every band, and its sketch."""
        sets = self.shingles(texts)
        digests = np.stack(
            [sets.sums(), sets.holding(mix64(sets.values)).sums()], axis=1
        )
        minima = self._minima(sets)
        buckets = mix64(np.arange(1, self.n_bands + 1, dtype=np.uint64))
        for row in np.split(minima, self.band_size, axis=1):
            buckets = mix64(buckets + row)
        bins = sets.owners * PARITY_BITS + (
            sets.values.view(np.int64) & (PARITY_BITS - 1)
        )
        is_odd = (
            np.bincount(bins, minlength=len(sets) * PARITY_BITS).astype(np.uint8) & 1
        )
        packed = minima.astype(np.uint8), np.packbits(is_odd).reshape(len(sets), -1)
        fields = [
            sets.lengths,
            *(matrix_to_ragged(part).to_binary() for part in packed),
        ]
        return (
            matrix_to_ragged(digests.view(np.uint8)).to_binary(),
            matrix_to_ragged(buckets.view(np.int64)).to_lists(),
            pa.StructArray.from_arrays(fields, ["size", "signature", "parity"]),
        )

    def promising(
        self, sketches: Sketches, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the pairs whose sketches allow a link, and an upper bound of their similarity.

        Every bin of unequal parity holds a shingle that only one of the sets has, so the bound is certain. It is
        tight for short texts, and the share of equal minima weeds out the long ones.
        """
        unequal = sketches.parities.take(left, axis=0) ^ sketches.parities.take(
            right, axis=0
        )
        unshared = np.bitwise_count(unequal).sum(axis=1, dtype=np.int64)
        sizes = sketches.sizes[left] + sketches.sizes[right]
        kept = np.flatnonzero(self.reaches(sizes - unshared, sizes + unshared))
        agreement = (
            sketches.signatures[left[kept]] == sketches.signatures[right[kept]]
        ).mean(axis=1)
        deviation = sqrt(
            self.threshold * (1 - self.threshold) / (self.n_bands * self.band_size)
        )
        kept = kept[agreement >= self.threshold - SIGNATURE_TOLERANCE * deviation]
        return kept, (sizes - unshared)[kept] / (sizes + unshared)[kept]

    def linked(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """The final word on each pair, from the full sets."""
        left = self.shingles(left_texts)
        right = self.shingles(right_texts)
        shared = np.array(
            [
                len(np.intersect1d(left[i], right[i], assume_unique=True))
                for i in range(len(left))
            ]
        )
        return (shared > 0) & self.reaches(
            shared, left.lengths + right.lengths - shared
        )

    def reaches(self, part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Compares in integers, so that a pair exactly at the threshold is in."""
        return part * self._fraction.denominator >= whole * self._fraction.numerator

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _minima(self, sets: Ragged) -> np.ndarray:
        """Minima under multiply-add-shift hashing, a strongly universal family on 32-bit keys."""
        functions = np.random.default_rng(self.seed).integers(
            0, 2**64, (self.n_bands * self.band_size, 2), np.uint64
        )
        keys = sets.values >> 32
        hashes = np.empty_like(keys)
        least = np.empty((len(functions), len(sets.firsts)), np.uint64)
        for (factor, shift), row in zip(functions, least):
            np.multiply(keys, factor, out=hashes)
            hashes += shift
            np.minimum.reduceat(hashes, sets.firsts, out=row)
        minima = np.zeros((len(sets), len(functions)), np.uint64)
        minima[sets.lengths > 0] = least.T >> 32
        return minima
