"""Applying stored trees to movies, inside a task. ``trees`` describes the stored form."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import (
    is_run_start,
    owners,
    concat_ranges,
    start_offsets,
    flatten_lists,
    unpack,
)
from reelrank.functions.trees import MIXED_LEAF, PURE_LEAF, VOTE_SCALE

# The most trees that vote together; their votes then fit a byte per class, and a float32 exactly.
MAX_TREES = 255
# From this many movies on, it pays to merge those that a forest's tests cannot tell apart.
_MERGE_FROM = 1024
# Movies are routed in slices of at most this many nodes times movies, which bounds the memory.
_MAX_BITS = 2**28
# With more mixed leaves per tree than this, listing their few movies beats a matrix product.
_MANY_MIXED_LEAVES = 32


class Forest(NamedTuple):
    n_trees: int
    n_classes: int
    features: np.ndarray
    thresholds: np.ndarray
    nodes: np.ndarray
    mixes: np.ndarray


class MovieFeatures:
    """Sparse feature vectors, kept by feature as spans of neighbouring movies that share a value."""

    def __init__(self, n_cells: np.ndarray, feature: np.ndarray, value: np.ndarray):
        order = feature.argsort(kind="stable")
        movie = owners(n_cells)[order]
        feature = feature[order]
        value = value[order]
        opens = is_run_start(feature, value, movie - np.arange(len(movie)))
        self.count = len(n_cells)
        self._feature = feature[opens]
        self._value = value[opens]
        self._start = movie[opens]
        self._length = np.bincount(opens.cumsum())[1:]

    def passing(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The test, first movie and length of every span that passes a test."""
        first = self._feature.searchsorted(forest.features)
        n_spans = self._feature.searchsorted(forest.features, side="right") - first
        spans = concat_ranges(first, n_spans)
        threshold = forest.thresholds.repeat(n_spans)
        passes = (self._value[spans] > threshold) == (threshold > 0)
        spans = spans[passes]
        return owners(n_spans)[passes], self._start[spans], self._length[spans]


def read_vectors(
    vectors: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """A column of feature vectors as lengths, feature numbers, values, and the names behind the numbers."""
    n_cells, cells = flatten_lists(vectors)
    names = cells.field("feature").dictionary_encode()
    return (
        n_cells,
        names.indices.to_numpy(),
        cells.field("value").to_numpy(),
        names.dictionary,
    )


def read_forests(batch: pa.RecordBatch, feature_names: pa.Array) -> Iterator[Forest]:
    """Each row's forest, packed or not, with its features numbered by ``feature_names``, or -1 if not among them."""
    n_tests, tests = flatten_lists(batch["tests"])
    features = pc.index_in(tests.field("feature"), feature_names).fill_null(-1)
    pieces = [
        _split_by_lengths(n_tests, features),
        _split_by_lengths(n_tests, tests.field("threshold")),
    ]
    for numbers in (batch["nodes"], batch["mixes"]):
        pieces.append(
            _split_by_lengths(*flatten_lists(numbers))
            if pa.types.is_list(numbers.type)
            else unpack(numbers)
        )
    return map(
        Forest,
        batch["n_trees"].to_pylist(),
        batch["classes"].value_lengths().to_pylist(),
        *pieces
    )


def predict_classes(shards: list[Forest], movies: MovieFeatures) -> np.ndarray:
    """Each movie's class with the most votes from all shards of a forest, the lowest on ties."""
    if shards[0].n_classes == 1 or not movies.count:
        return np.zeros(movies.count, np.int64)
    if len(shards) == 1:
        votes, kind = count_votes(shards[0], movies)
        return votes.argmax(axis=0)[kind]
    return sum(np.take(*count_votes(shard, movies), axis=1) for shard in shards).argmax(
        axis=0
    )


def count_votes(forest: Forest, movies: MovieFeatures) -> tuple[np.ndarray, np.ndarray]:
    """The votes per class (row) and kind of movie (column), and each movie's kind."""
    passes, kind = _group_by_split_outcomes(forest, movies)
    step = max(64, _MAX_BITS // len(forest.nodes))
    return (
        np.hstack(
            [
                _traverse_trees(forest, passes[:, at : at + step])
                for at in range(0, passes.shape[1], step)
            ]
        ),
        kind,
    )


def _split_by_lengths(lengths: np.ndarray, elements: pa.Array) -> list[np.ndarray]:
    return np.split(elements.to_numpy(), start_offsets(lengths)[1:])


def _group_by_split_outcomes(
    forest: Forest, movies: MovieFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each test (row) is passed by each kind of movie (column), and each movie's kind."""
    test, start, length = movies.passing(forest)
    n_tests = len(forest.features)
    if movies.count < _MERGE_FROM or n_tests >= 64:
        passes = np.zeros((n_tests, movies.count), bool)
        passes[test.repeat(length), concat_ranges(start, length)] = True
        return passes, np.arange(movies.count)
    # A movie's outcomes are the bits of one number, which changes only where a span begins or ends.
    changes = np.zeros(movies.count + 1, np.int64)
    np.add.at(changes, start, 1 << test)
    np.subtract.at(changes, start + length, 1 << test)
    edges = np.append(0, (changes[1:-1] != 0).nonzero()[0] + 1)
    outcomes, kind = np.unique(changes[edges].cumsum(), return_inverse=True)
    return (outcomes & (1 << np.arange(n_tests))[:, None]) != 0, kind.repeat(
        np.diff(edges, append=movies.count)
    )


def _traverse_trees(forest: Forest, passes: np.ndarray) -> np.ndarray:
    """Send all movies down all trees at once; each node holds the set that reaches it as bits."""
    n_movies = passes.shape[1]
    passing = np.zeros((len(passes), -(-n_movies // 64)), np.uint64)
    passing.view(np.uint8)[:, : -(-n_movies // 8)] = np.packbits(passes, axis=1)
    reached = np.empty((len(forest.nodes), passing.shape[1]), np.uint64)
    tree = np.arange(len(forest.nodes))
    reached[: forest.n_trees] = ~np.uint64(0)
    splits = (forest.nodes >= 0).nonzero()[0]
    tests, done = forest.nodes[splits], 0
    while done < len(splits):
        end = forest.n_trees + 2 * done
        level = splits[done : splits.searchsorted(end)]
        failed = slice(end, end + len(level))
        passed = slice(end + len(level), end + 2 * len(level))
        arriving = reached.take(level, axis=0)
        np.bitwise_and(
            arriving,
            passing.take(tests[done : done + len(level)], axis=0),
            out=reached[passed],
        )
        np.bitwise_xor(arriving, reached[passed], out=reached[failed])
        tree[failed] = tree[passed] = tree[level]
        done += len(level)
    votes = _count_pure_leaf_votes(forest, reached, tree, n_movies)
    return (
        votes + _count_mixed_leaf_votes(forest, reached, n_movies)
        if len(forest.mixes)
        else votes
    )


def _count_pure_leaf_votes(
    forest: Forest, reached: np.ndarray, tree: np.ndarray, n_movies: int
) -> np.ndarray:
    """A tree's pure leaves of one class are disjoint, so they are united before their bits are counted."""
    pure = (forest.nodes <= PURE_LEAF).nonzero()[0]
    ballot = (PURE_LEAF - forest.nodes[pure]) * forest.n_trees + tree[pure]
    order = ballot.argsort()
    first = is_run_start(ballot[order]).nonzero()[0]
    won = np.zeros((forest.n_classes * forest.n_trees, reached.shape[1]), np.uint64)
    won[ballot[order[first]]] = np.bitwise_or.reduceat(
        reached.take(pure[order], axis=0), first
    )
    members = np.unpackbits(won.view(np.uint8), axis=1, count=n_movies)
    return members.reshape(forest.n_classes, forest.n_trees, -1).sum(
        axis=1, dtype=np.uint8
    ) * np.int64(VOTE_SCALE)


def _count_mixed_leaf_votes(
    forest: Forest, reached: np.ndarray, n_movies: int
) -> np.ndarray:
    sets = reached[forest.nodes == MIXED_LEAF]
    shares = forest.mixes.reshape(-1, forest.n_classes).T
    if len(sets) <= _MANY_MIXED_LEAVES * forest.n_trees:
        members = np.unpackbits(sets.view(np.uint8), axis=1, count=n_movies)
        return (shares.astype(np.float32) @ members.astype(np.float32)).astype(np.int64)
    leaf, word = (sets != 0).nonzero()
    found, bit = np.divmod(
        np.unpackbits(sets[leaf, word].view(np.uint8)).view(bool).nonzero()[0], 64
    )
    leaf, movie = leaf[found], word[found] * 64 + bit
    return np.array(
        [
            np.bincount(movie, of_class[leaf], n_movies)[:n_movies]
            for of_class in shares
        ],
        np.int64,
    )
