"""Unit tests for random forest training and voting, including comparisons with a node-by-node reference implementation."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.functions import trees, voting
from reelrank.functions.arrays import distinct, stable_argsort, rebatch_by_group
from reelrank.functions.trees import MIXED_LEAF, PURE_LEAF, VOTE_SCALE, fit_forests
from reelrank.functions.voting import (
    MovieFeatures,
    count_votes,
    read_forests,
    read_vectors,
)

VECTOR_TYPE = pa.list_(pa.struct({"feature": pa.string(), "value": pa.float64()}))
EXAMPLES_TYPE = pa.list_(
    pa.struct({"features": VECTOR_TYPE, "rating": pa.float64(), "copies": pa.int64()})
)

vectors = st.dictionaries(
    st.sampled_from("abcde"), st.sampled_from([-2.0, -0.5, 1.0, 3.0])
)
examples_strategy = st.lists(
    st.tuples(vectors, st.sampled_from([1.0, 2.5, 5.0]), st.integers(1, 3)),
    min_size=1,
    max_size=12,
)
fast_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)


def train_test_forests(*examples_per_user, first_tree=0, n_trees=100, n_features=9):
    rows = [
        [
            (sorted(vector.items()), rating, weight)
            for vector, rating, weight in examples
        ]
        for examples in examples_per_user
    ]
    constants = {"seed": 42, "first_tree": first_tree, "n_trees": n_trees}
    columns = {
        name: [value] * len(examples_per_user) for name, value in constants.items()
    } | {"examples": pa.array(rows, EXAMPLES_TYPE)}
    return pa.record_batch(columns | fit_forests(pa.record_batch(columns), n_features))


def predict_votes(forests, movies):
    """Return the first forest's class votes, with one row per movie."""
    *sparse_arrays, feature_names = read_vectors(
        pa.array([sorted(movie.items()) for movie in movies], VECTOR_TYPE)
    )
    votes, group_indices = count_votes(
        next(read_forests(forests, feature_names)), MovieFeatures(*sparse_arrays)
    )
    return votes[:, group_indices].T


def traverse_forest(forest, movie):
    """Compute reference votes for one movie by visiting the stored nodes in level order."""
    votes = np.zeros(len(forest["classes"]), np.int64)
    n_classes = len(forest["classes"])
    nodes = iter(forest["nodes"])
    mixed_leaf_votes = iter(forest["mixes"])
    level_reached = [True] * forest["n_trees"]
    while level_reached:
        false_branches, true_branches = [], []
        for reached, node in zip(level_reached, nodes):
            if node == MIXED_LEAF:
                votes += reached * np.array(
                    [next(mixed_leaf_votes) for _ in range(n_classes)]
                )
            elif node <= PURE_LEAF:
                votes[PURE_LEAF - node] += reached * VOTE_SCALE
            else:
                split = forest["tests"][node]
                value = movie.get(split["feature"], 0.0)
                passes = (
                    0 < split["threshold"] < value or value <= split["threshold"] < 0
                )
                false_branches.append(reached and not passes)
                true_branches.append(reached and passes)
        level_reached = false_branches + true_branches
    assert next(nodes, None) is None and next(mixed_leaf_votes, None) is None
    return votes


@fast_settings
@given(examples_strategy, st.lists(vectors, min_size=1, max_size=4))
def test_votes_match_reference_traversal(examples, movies):
    forests = train_test_forests(examples, n_trees=20)
    votes = predict_votes(forests, movies)
    assert votes.tolist() == [
        traverse_forest(forests.to_pylist()[0], movie).tolist() for movie in movies
    ]
    assert votes.sum(axis=1) == pytest.approx(20 * VOTE_SCALE, rel=1e-4)


@fast_settings
@given(examples_strategy, examples_strategy)
def test_forest_is_independent_of_other_users_in_batch(examples, other_examples):
    assert (
        train_test_forests(other_examples, examples, other_examples).to_pylist()[1]
        == train_test_forests(examples).to_pylist()[0]
    )


@fast_settings
@given(examples_strategy, st.lists(vectors, min_size=1, max_size=4))
def test_shard_votes_sum_to_full_forest_votes(examples, movies):
    shards = train_test_forests(examples, n_trees=30), train_test_forests(
        examples, first_tree=30, n_trees=70
    )
    assert (
        sum(predict_votes(shard, movies) for shard in shards)
        == predict_votes(train_test_forests(examples), movies)
    ).all()


@fast_settings
@given(examples_strategy)
def test_repeated_examples_with_consistent_labels_are_predicted_correctly(examples):
    forests = train_test_forests(examples)
    for vector, rating, weight in examples:
        if weight >= 2 and all(
            other_rating == rating
            for other_vector, other_rating, _ in examples
            if other_vector == vector
        ):
            assert (
                forests["classes"][0][
                    int(predict_votes(forests, [vector]).argmax())
                ].as_py()
                == rating
            )


def test_deduplicating_and_chunking_movies_preserves_votes(monkeypatch):
    rng = np.random.default_rng(0)
    rows = rng.integers(-1, 3, (300, 6))
    movies = [
        {name: float(value) for name, value in zip("abcdef", row) if value}
        for row in rows
    ]
    forests = train_test_forests(
        [(movie, float(rng.integers(4)), 1) for movie in movies[:40] + movies[:10]]
    )
    expected_votes = predict_votes(forests, movies)
    monkeypatch.setattr(voting, "_MERGE_FROM", 1)
    monkeypatch.setattr(voting, "_MAX_BITS", 1)
    monkeypatch.setattr(voting, "_MANY_MIXED_LEAVES", 0)
    assert len(forests["mixes"][0]) > 0
    assert (predict_votes(forests, movies) == expected_votes).all()


def test_root_splits_on_best_of_sqrt_n_sampled_features():
    """Of nine splittable features, only "a" predicts the rating, so it is chosen whenever it is among the three sampled."""
    rows = np.random.default_rng(0).integers(0, 2, (120, 9))
    examples = [
        ({name: 1.0 for name, flag in zip("abcdefghi", row) if flag}, float(row[0]), 1)
        for row in rows
    ]
    (forest,) = train_test_forests(examples, n_trees=3000).to_pylist()
    root_feature_counts = Counter(
        forest["tests"][node]["feature"] for node in forest["nodes"][:3000]
    )
    assert root_feature_counts["a"] / 3000 == pytest.approx(3 / 9, abs=0.03)


def test_out_of_bag_rate_is_about_one_over_e():
    (forest,) = train_test_forests(
        [({}, 1.0, 99), ({"a": 1.0}, 5.0, 1)], n_trees=3000
    ).to_pylist()
    assert np.mean(np.array(forest["nodes"][:3000]) < 0) == pytest.approx(
        0.99**100, abs=0.03
    )


def test_peak_memory_is_bounded_for_million_ratings_on_few_vectors():
    tracemalloc.start()
    train_test_forests(
        [({"a": float(value)}, 1.0 + value % 5, 10_000) for value in range(1, 101)],
        n_trees=10,
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**25


def test_gain_equals_total_impurity_decrease():
    (forest,) = train_test_forests(
        [({"a": -1.0}, 1.0, 5000), ({"a": -3.0}, 5.0, 5000)]
    ).to_pylist()
    gains = {split["threshold"]: split["gain"] for split in forest["tests"]}
    assert gains == pytest.approx({-2.0: 100 * 10_000 * 0.5, -0.5: 0}, rel=1e-3)


@pytest.mark.parametrize(
    ("n_features", "n_dividing"), [(1, 1), (21, 3), (21, 20), (20_000, 400)]
)
def test_sampled_splittable_feature_count_is_hypergeometric(n_features, n_dividing):
    n_sampled = math.isqrt(n_features)
    support = range(min(n_sampled, n_dividing) + 1)
    combination_counts = [
        math.comb(n_dividing, k) * math.comb(n_features - n_dividing, n_sampled - k)
        for k in support
    ]
    expected_cdf = np.cumsum(
        [count / math.comb(n_features, n_sampled) for count in combination_counts]
    )
    assert trees._hypergeometric_cdf(n_features, n_dividing) == pytest.approx(
        expected_cdf
    )


@fast_settings
@given(st.lists(st.integers(0, 5), min_size=1).map(sorted), st.integers(1, 4))
def test_rebatch_splits_only_at_group_boundaries(keys, batch_size):
    batches = pa.table({"key": keys}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch, _ in rebatch_by_group(iter(batches), ["key"])
    ]
    assert sum(keys_per_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_nodes_sampling_one_splittable_feature_skip_sorting(monkeypatch):
    sort_sizes, original_sort = [], np.sort
    monkeypatch.setattr(
        np,
        "sort",
        lambda values: sort_sizes.append(len(values)) or original_sort(values),
    )
    examples = [
        ({name: 1.0}, float(rating), 1) for rating, name in enumerate("abcdefgh")
    ]
    (forest,) = train_test_forests(examples, n_features=1_000_000).to_pylist()
    assert sum(sort_sizes) < sum(node >= 0 for node in forest["nodes"]) / 10


def sparse_user(n_rows):
    """Build sparse examples with a rare term, a common term with values of both signs, a genre and a constant feature."""
    movies = [
        {
            f"w{i * 7 % 151}": -0.5,
            "the": (-0.25, -0.25, 1.5, 3.0)[i % 11 % 4],
            f"g{i % 5}": 1.0,
            "all": 1.0,
        }
        for i in range(n_rows)
    ]
    return [
        (movie, float(i * i % 13 % 5), 1 + i % 9 // 8)
        for i, movie in enumerate(movies + movies[:3])
    ]


def make_mixed_batch(n_features):
    inseparable_examples = [
        ({"a": 1.0}, 1.0, 200),
        ({"a": 1.0}, 2.0, 100),
        ({}, 2.0, 5),
    ]
    return train_test_forests(
        *map(sparse_user, (4, 50, 100, 600)),
        inseparable_examples,
        n_trees=10,
        n_features=n_features,
    )


@pytest.mark.parametrize(
    ("n_features", "checksum"), [(200, 151671508), (100_000, 2918279067)]
)
def test_fixed_seed_reproduces_forests_in_existing_workspaces(n_features, checksum):
    assert (
        zlib.crc32(repr(make_mixed_batch(n_features).to_pylist()).encode()) == checksum
    )


@pytest.mark.parametrize("mask_bits", [0, 7, 64, 65])
def test_list_and_bitmask_representations_produce_identical_trees(
    monkeypatch, mask_bits
):
    expected = make_mixed_batch(n_features=2000)
    monkeypatch.setattr(trees, "MASK_BITS", mask_bits)
    assert make_mixed_batch(n_features=2000).equals(expected)


def test_deep_tree_does_not_rescan_all_feature_entries_at_every_level(monkeypatch):
    scan_sizes = []
    original_flatnonzero = np.flatnonzero
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: scan_sizes.append(mask.size) or original_flatnonzero(mask),
    )
    examples = [
        ({f"w{term_id}": 1.0 for term_id in range(60) if term_id != i}, float(i % 5), 1)
        for i in range(60)
    ]
    train_test_forests(examples, n_trees=100)
    assert sum(scan_sizes) < 2 * 100 * sum(len(vector) for vector, *_ in examples)


@fast_settings
@given(st.lists(examples_strategy, min_size=1, max_size=3))
def test_varying_features_have_multiple_distinct_values(examples_per_user):
    for examples, features in zip(
        examples_per_user,
        trees.find_varying_features(
            train_test_forests(*examples_per_user, n_trees=1)
        ).to_pylist(),
        strict=True,
    ):
        assert sorted(features) == [
            name
            for name in "abcde"
            if len({vector.get(name) for vector, *_ in examples}) > 1
        ]


@pytest.mark.parametrize(
    "keys", [[], [3, 0, 3, 1], [900, 5, 900, 0], [2**62, 5, 2**62, 5]]
)
def test_argsort_and_distinct_match_numpy_for_dense_sparse_and_large_keys(keys):
    keys = np.array(keys, np.int64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    assert all(
        map(np.array_equal, distinct(keys), np.unique(keys, return_inverse=True))
    )
