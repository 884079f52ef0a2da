"""Random forest training (Breiman, 2001) for the users in one Arrow batch.

Most users have few ratings, so all trees of all users in the batch are trained together, one level at a
time. Nodes with up to ``MASK_BITS`` bootstrap draws represent sample sets as bitmasks. Larger nodes use
posting lists, so a split only touches the rows that pass its test.

Features are sparse, with 0 meaning absent. A *test* is a candidate split (feature, threshold), and a row
*passes* it if the threshold lies between 0 and the row's value. A forest's ``nodes`` are stored in level
order, roots first. Each subsequent level holds the failing children of the previous level's splits, in order,
followed by their passing children. A node is encoded as a test index, ``MIXED_LEAF``, or ``PURE_LEAF - label``.
The class distributions of the mixed (impure) leaves are concatenated in ``mixes``.
"""

import math
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import (
    distinct,
    build_list_array,
    is_run_start,
    owners,
    concat_ranges,
    stable_argsort,
    start_offsets,
    flatten_lists,
)

MIXED_LEAF = -1
PURE_LEAF = -2
# Fixed-point value of one tree's vote, so that sums are exact. Divisible by every integer from 1 to 12.
VOTE_SCALE = 55_440
DRAWS_PER_STEP = 2**18
MASK_BITS = 128

# Column n is the mask with the lowest n bits set, with one row per 64-bit word.
_LOW_BIT_MASKS = (
    np.packbits(np.tri(MASK_BITS + 1, MASK_BITS, -1, bool), axis=1, bitorder="little")
    .view("<u8")
    .T.copy()
)
_LOW_32_BITS = 2**32 - 1


class Tests(NamedTuple):
    """Candidate splits for all forests, grouped by forest, with the training rows that pass each one."""

    per_forest: np.ndarray
    feature: pa.Array
    feature_key: np.ndarray
    threshold: np.ndarray
    n_passing: np.ndarray
    passing_rows: np.ndarray


class BootstrapSamples(NamedTuple):
    """Training rows, each drawn ``weight`` times by a tree. ``tests`` holds the passed tests, grouped by row."""

    label: np.ndarray
    weight: np.ndarray
    first_test: np.ndarray
    n_tests: np.ndarray
    tests: np.ndarray

    def passed(self, sample_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of tests each given sample passes, and the indices of those tests."""
        n_tests = self.n_tests[sample_idx]
        return n_tests, self.tests.take(
            concat_ranges(self.first_test[sample_idx], n_tests)
        )

    def class_weights(
        self, sample_idx: np.ndarray | slice, group: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum the weights of the given samples by label and group."""
        return np.bincount(
            self.label[sample_idx] * shape[1] + group,
            self.weight[sample_idx],
            math.prod(shape),
        ).reshape(shape)


class Runs(NamedTuple):
    """Inverted index for large nodes: per test, a slice (run) of passing samples in a shared array, and their ``weight``.

    A node and its failing descendants form a *chain*, identified by its first node's ID. They share their runs, so a
    run may contain stale samples. ``slot`` is sorted, with the chain in the high 32 bits and the test in the low 32.
    """

    slot: np.ndarray
    weight: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(
        cls, samples: BootstrapSamples, sample_idx: np.ndarray, chain: np.ndarray
    ) -> tuple["Runs", np.ndarray]:
        """Index the given samples by ``chain`` and test. Return the runs and the postings array they point into."""
        n_tests, test = samples.passed(sample_idx)
        chain = chain.repeat(n_tests)
        order = stable_argsort(chain * (test.max(initial=0) + 1) + test)
        slot = (chain << 32 | test)[order]
        postings = sample_idx.repeat(n_tests)[order]
        starts = np.flatnonzero(is_run_start(slot))
        weight = np.add.reduceat(samples.weight[postings], starts)
        return (
            cls(slot[starts], weight, starts, np.diff(starts, append=len(slot))),
            postings,
        )

    def count(self, chains: np.ndarray) -> np.ndarray:
        return self.slot.searchsorted((chains + 1) << 32) - self.slot.searchsorted(
            chains << 32
        )

    def remaining(
        self, postings: np.ndarray, sample_chain: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the samples that still belong to their run's chain, and the run index of each."""
        run_idx = owners(self.length)
        sample_idx = postings[concat_ranges(self.start, self.length)]
        active = np.flatnonzero(sample_chain[sample_idx] == (self.slot >> 32)[run_idx])
        return sample_idx[active], run_idx[active]


class NodeBatch(NamedTuple):
    """A batch of nodes. ``key`` seeds a node's random draws, and ``leaf`` is its encoding if it is not split."""

    number: np.ndarray
    key: np.ndarray
    purity: np.ndarray
    leaf: np.ndarray


class TreeBuilder:
    """Accumulates all nodes of a batch. IDs are assigned in creation order, which may differ from level order."""

    def __init__(
        self,
        root_key: np.ndarray,
        class_weights: np.ndarray,
        feature_key: np.ndarray,
        n_features: int,
    ):
        self.roots = NodeBatch(
            np.arange(len(root_key)), root_key, *_compute_leaf_stats(class_weights)
        )
        self.n_labels, self.n_nodes = class_weights.shape
        self._feature_key = feature_key
        self._n_features = n_features
        empty = np.empty(0, np.int64)
        self._leaves = [self.roots.leaf]
        self._splits = [(empty,) * 5]
        self._mixed = []

    def offer(
        self, nodes: NodeBatch, n_tests: np.ndarray, test: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _sample_candidate_splits(
            nodes.key, n_tests, self._feature_key.take(test), self._n_features
        )

    def split(
        self,
        nodes: NodeBatch,
        node_idx: np.ndarray,
        test: np.ndarray,
        child_weights: np.ndarray,
    ) -> tuple[np.ndarray, NodeBatch]:
        """Split each node on the candidate with the lowest Gini impurity, breaking ties by draw order.

        ``child_weights`` has axes (label, side, candidate). Returns the best candidates and the children, failing first.
        """
        purity, leaf = _compute_leaf_stats(child_weights)
        split_purity = purity[0] + purity[1]
        max_purity = np.zeros(len(nodes.key))
        np.maximum.at(max_purity, node_idx, split_purity)
        best = np.flatnonzero(split_purity == max_purity[node_idx])
        best = best[is_run_start(node_idx[best])]
        child_ids = np.arange(self.n_nodes, self.n_nodes + 2 * len(best))
        child_keys = _splitmix64(
            np.concatenate([nodes.key + np.uint64(1), nodes.key + np.uint64(2)])
        )
        children = NodeBatch(
            child_ids,
            child_keys,
            purity.take(best, axis=1).ravel(),
            leaf.take(best, axis=1).ravel(),
        )
        self._splits.append(
            (
                nodes.number,
                test[best],
                max_purity - nodes.purity,
                *child_ids.reshape(2, -1),
            )
        )
        self._leaves.append(children.leaf)
        self.n_nodes += len(child_ids)
        return best, children

    def leave_mixed(self, node_ids: np.ndarray, class_weights: np.ndarray) -> None:
        """Record the class distributions of impure nodes that have no valid split."""
        weights = class_weights.astype(np.float64)
        self._mixed.append(
            (
                node_ids,
                np.rint(VOTE_SCALE * weights / weights.sum(axis=0)).astype(np.int32),
            )
        )

    def by_level(self, forest: np.ndarray) -> tuple[np.ndarray, ...]:
        """Given each root's forest, return forest indices, nodes, Gini gains and mixed-leaf distributions in level order."""
        parent, test, gain, failing, passing = _concat_columns(self._splits)
        mixed, distributions = _concat_columns(self._mixed)
        nodes = np.concatenate(self._leaves)
        position = np.empty(self.n_nodes, np.int64)
        nodes[parent], position[parent], position[mixed] = (
            test,
            np.arange(len(parent)),
            np.arange(len(mixed)),
        )
        levels, node_ids = [], self.roots.number
        while len(node_ids):
            level = nodes.take(node_ids)
            internal = np.flatnonzero(level >= 0)
            split = position.take(node_ids.take(internal))
            levels.append(
                (forest, level, split, position[node_ids[level == MIXED_LEAF]])
            )
            node_ids = np.concatenate([failing.take(split), passing.take(split)])
            forest = np.tile(forest.take(internal), 2)
        forest, nodes, split, mixed = _concat_columns(levels)
        return forest, nodes, (gain * (gain > 1e-9)).take(split), distributions.T[mixed]


def fit_forests(batch: pa.RecordBatch, n_features: int) -> dict[str, pa.Array]:
    """Fit ``n_trees`` trees on each row's ``examples``, starting at tree index ``first_tree``.

    All randomness is a hash of the row's ``seed``, the tree index and the path to the node, so a tree
    does not depend on which other trees are in the batch.
    """
    n_rows, examples = flatten_lists(batch["examples"])
    label, n_classes, classes = _encode_labels(
        owners(n_rows), examples.field("rating").to_numpy()
    )
    tests = _find_candidate_splits(n_rows, examples.field("features"))

    n_trees = batch["n_trees"].to_numpy()
    forest = owners(n_trees)
    tree_key = _splitmix64(
        batch["seed"].to_numpy()[forest]
        + concat_ranges(batch["first_tree"].to_numpy(), n_trees)
    )
    tree = owners(n_rows[forest])
    row = concat_ranges(start_offsets(n_rows)[forest], n_rows[forest])
    weight = _bootstrap_weights(
        tree_key, n_rows[forest], examples.field("copies").to_numpy()[row]
    )
    in_bag = np.flatnonzero(weight > 0)
    tree, row = tree[in_bag], row[in_bag]
    n_passed = np.bincount(tests.passing_rows, minlength=len(label))
    passed_tests = owners(tests.n_passing)[stable_argsort(tests.passing_rows)]
    samples = BootstrapSamples(
        label[row],
        weight[in_bag],
        start_offsets(n_passed)[row],
        n_passed[row],
        passed_tests,
    )

    root_weights = samples.class_weights(
        slice(None), tree, (n_classes.max(), len(tree_key))
    )
    builder = TreeBuilder(
        _splitmix64(~tree_key), root_weights, tests.feature_key, n_features
    )
    small_nodes, sample_idx, node_idx = _split_large_nodes(
        builder, samples, tree, root_weights
    )
    node_forest = forest[tree[sample_idx[is_run_start(node_idx)]]]
    _split_small_nodes(
        builder,
        small_nodes,
        *_build_bitmasks(
            samples, sample_idx, node_idx, node_forest, tests, builder.n_labels
        ),
    )
    return {"classes": build_list_array(n_classes, classes)} | _serialize_forests(
        *builder.by_level(forest), tests, n_classes
    )


def find_varying_features(batch: pa.RecordBatch) -> pa.Array:
    """For each row, return the features that are not constant across its ``examples``."""
    n_rows, examples = flatten_lists(batch["examples"])
    n_entries, entries = flatten_lists(examples.field("features"))
    forest = owners(n_rows).repeat(n_entries)
    names = entries.field("feature").dictionary_encode()
    pairs, pair_idx = distinct(
        forest * len(names.dictionary) + names.indices.to_numpy()
    )
    reference_entry = np.empty(len(pairs), np.int64)
    value = entries.field("value").to_numpy()
    reference_entry[pair_idx] = np.arange(len(pair_idx))
    n_equal = np.bincount(pair_idx, value == value[reference_entry[pair_idx]])
    varying = reference_entry[n_equal < n_rows[forest[reference_entry]]]
    return build_list_array(
        np.bincount(forest[varying], minlength=len(n_rows)),
        entries.field("feature").take(varying),
    )


def _serialize_forests(
    forest: np.ndarray,
    nodes: np.ndarray,
    gains: np.ndarray,
    distributions: np.ndarray,
    tests: Tests,
    n_classes: np.ndarray,
) -> dict[str, pa.Array]:
    """Group the batch's level-ordered nodes by forest and convert them to the storage format."""
    gain = np.bincount(nodes.compress(nodes >= 0), gains, len(tests.threshold)).astype(
        np.float64
    )
    test_structs = pa.StructArray.from_arrays(
        [tests.feature, tests.threshold, gain], ["feature", "threshold", "gain"]
    )
    nodes -= start_offsets(tests.per_forest).astype(np.int32)[forest] * (nodes >= 0)
    node_order = np.argsort(
        forest.astype(np.min_scalar_type(len(n_classes))), kind="stable"
    )
    mixed_forest = forest[nodes == MIXED_LEAF]
    mixed_order = np.argsort(mixed_forest, kind="stable")
    is_class = (
        np.arange(distributions.shape[1]) < n_classes[mixed_forest[mixed_order], None]
    )
    return {
        "tests": build_list_array(tests.per_forest, test_structs),
        "nodes": build_list_array(np.bincount(forest), nodes[node_order]),
        "mixes": build_list_array(
            np.bincount(mixed_forest, minlength=len(n_classes)) * n_classes,
            distributions[mixed_order][is_class],
        ),
    }


def _encode_labels(
    forest: np.ndarray, rating: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's label index, and each forest's class count and sorted class values."""
    order = np.lexsort((rating, forest))
    is_class_start = is_run_start(forest[order], rating[order])
    n_classes = np.bincount(forest[order][is_class_start])
    label = np.empty(len(order), np.int64)
    label[order] = (
        np.cumsum(is_class_start) - 1 - start_offsets(n_classes)[forest[order]]
    )
    return label, n_classes, rating[order][is_class_start]


def _find_candidate_splits(n_rows: np.ndarray, vectors: pa.Array) -> Tests:
    """Build one test per forest, feature and value, with the threshold halfway to the next value towards 0.

    Entries of each sign are sorted by descending magnitude, so those that pass a test form a prefix.
    """
    n_entries, entries = flatten_lists(vectors)
    row = owners(n_entries)
    value = entries.field("value").to_numpy()
    forest = owners(n_rows)[row]
    feature = pc.rank(entries.field("feature"), tiebreaker="dense").to_numpy()
    order = np.lexsort((-np.abs(value), value > 0, feature, forest))
    row = row[order]
    forest = forest[order]
    feature = feature[order]
    value = value[order]

    is_group_start = is_run_start(forest, feature, value > 0)
    next_value = np.where(np.roll(is_group_start, -1), 0.0, np.roll(value, -1))
    last = np.flatnonzero(next_value != value)
    first = np.flatnonzero(is_group_start)[np.cumsum(is_group_start)[last] - 1]
    per_forest = np.bincount(forest[last], minlength=len(n_rows))
    feature_idx = np.cumsum(is_run_start(forest[last], feature[last]))
    return Tests(
        per_forest=per_forest,
        feature=entries.field("feature").take(order[last]),
        feature_key=_splitmix64(
            feature_idx - feature_idx[start_offsets(per_forest)[forest[last]]]
        ),
        threshold=(value[last] + next_value[last]) / 2,
        n_passing=last + 1 - first,
        passing_rows=row[concat_ranges(first, last + 1 - first)],
    )


def _bootstrap_weights(
    tree_key: np.ndarray, n_rows: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """Count how often each row is drawn when every tree resamples its full training set with replacement.

    Draws are generated and counted in chunks, so memory use does not grow with ``copies``.
    """
    sample_size = np.add.reduceat(copies, start_offsets(n_rows))
    offsets = start_offsets(sample_size)
    row_ends = copies.cumsum()
    weight = np.zeros(len(copies), np.int64)
    for start in range(0, row_ends[-1], DRAWS_PER_STEP):
        stop = min(start + DRAWS_PER_STEP, row_ends[-1])
        n_draws = (offsets + sample_size).clip(start, stop) - offsets.clip(start, stop)
        uniform = _hash_uniform(
            (tree_key - offsets.view(np.uint64)).repeat(n_draws)
            + np.arange(start, stop, dtype=np.uint64)
        )
        copy_idx = offsets.repeat(n_draws) + (
            uniform * sample_size.repeat(n_draws)
        ).astype(np.int64)
        row = (
            owners(copies).take(copy_idx)
            if row_ends[-1] <= DRAWS_PER_STEP
            else row_ends.searchsorted(copy_idx, "right")
        )
        weight += np.bincount(row, minlength=len(copies))
    return weight


def _split_large_nodes(
    builder: TreeBuilder,
    samples: BootstrapSamples,
    tree: np.ndarray,
    weights: np.ndarray,
) -> tuple[NodeBatch, np.ndarray, np.ndarray]:
    """Split until every impure node fits in a bitmask. Return those nodes, their samples, and each sample's node.

    Splitting on a rare word separates only a row or two, so a heavy user's trees are hundreds of levels deep. The
    failing child therefore inherits its parent's runs, minus the removed weight, to avoid reindexing at every level.
    """
    nodes = builder.roots
    chain = builder.roots.number
    sample_chain = tree.copy()
    small_nodes = []
    sample_idx = np.flatnonzero((weights.sum(axis=0) > MASK_BITS)[tree])
    runs, postings = Runs.of(samples, sample_idx, tree[sample_idx])
    n_postings = len(postings)
    while True:
        total = weights.sum(axis=0).astype(np.int64)
        is_impure = nodes.leaf == MIXED_LEAF
        is_large = is_impure & (total > MASK_BITS)
        small_nodes.append(
            _take_rows((chain, *nodes), np.flatnonzero(is_impure & ~is_large))
        )
        is_valid_split = (runs.weight > 0) & (
            runs.weight < (total * is_large).repeat(runs.count(chain))
        )
        runs = Runs(*_take_rows(runs, np.flatnonzero(is_valid_split)))
        n_tests = runs.count(chain)
        unsplittable = np.flatnonzero(is_large & (n_tests == 0))
        splittable = np.flatnonzero(n_tests)
        if len(unsplittable):
            builder.leave_mixed(*_take_rows((nodes.number, weights), unsplittable))
        if not len(splittable):
            break
        nodes = NodeBatch(*_take_rows(nodes, splittable))
        chain, weights, n_tests = _take_rows((chain, weights, n_tests), splittable)

        test = runs.slot & _LOW_32_BITS
        candidates, node_idx = builder.offer(nodes, n_tests, test)
        passing_samples, candidate_idx = Runs(*_take_rows(runs, candidates)).remaining(
            postings, sample_chain
        )
        passing_weights = samples.class_weights(
            passing_samples, candidate_idx, (builder.n_labels, len(candidates))
        )
        child_weights = np.stack(
            [weights.take(node_idx, axis=1) - passing_weights, passing_weights], axis=1
        )
        best, nodes = builder.split(nodes, node_idx, test[candidates], child_weights)
        weights = child_weights.take(best, axis=2).reshape(builder.n_labels, -1)

        # Move the passing samples to new chains and subtract their weight from the parent chain's runs.
        # A test that every sample in the node passes has no run.
        moved, candidate_idx = _take_rows(
            (passing_samples, candidate_idx),
            np.flatnonzero(best[node_idx[candidate_idx]] == candidate_idx),
        )
        new_chain = nodes.number[len(chain) :]
        sample_chain[moved] = new_chain[node_idx[candidate_idx]]
        new_runs, new_postings = Runs.of(samples, moved, sample_chain[moved])
        parent_slot = new_runs.slot - ((new_chain - chain) << 32).repeat(
            new_runs.count(new_chain)
        )
        run_idx = runs.slot[:-1].searchsorted(parent_slot)
        np.subtract.at(
            runs.weight, run_idx, new_runs.weight * (runs.slot[run_idx] == parent_slot)
        )

        # Compact stale postings only when the buffer is full, then resize it to twice the space needed.
        if n_postings + len(new_postings) > len(postings):
            postings, run_idx = runs.remaining(postings, sample_chain)
            length = np.bincount(run_idx, minlength=len(runs.slot))
            runs = runs._replace(start=start_offsets(length), length=length)
            n_postings = len(postings)
            postings = np.pad(postings, (0, n_postings + 2 * len(new_postings)))
        postings[n_postings : n_postings + len(new_postings)] = new_postings
        runs = Runs(
            *_concat_columns(
                [runs, new_runs._replace(start=new_runs.start + n_postings)]
            )
        )
        chain = np.append(chain, new_chain)
        n_postings = n_postings + len(new_postings)

    chain, *columns = _concat_columns(small_nodes)
    chain_to_node = np.full(builder.n_nodes, -1)
    chain_to_node[chain] = np.arange(len(chain))
    node_idx = chain_to_node[sample_chain]
    sample_idx = np.flatnonzero(node_idx >= 0)
    sample_idx = sample_idx[np.argsort(node_idx[sample_idx], kind="stable")]
    return NodeBatch(*columns), sample_idx, node_idx[sample_idx]


def _build_bitmasks(
    samples: BootstrapSamples,
    sample_idx: np.ndarray,
    node_idx: np.ndarray,
    forest: np.ndarray,
    tests: Tests,
    n_labels: int,
) -> tuple[np.ndarray, ...]:
    """Assign each given sample one bit in its node's mask per bootstrap draw.

    Returns class masks by (word, label, node), the number of valid splits per node, their tests, and their passing masks.
    """
    weight = samples.weight[sample_idx]
    bit_offset = start_offsets(weight)
    bit_offset -= bit_offset.compress(is_run_start(node_idx)).take(node_idx)
    low_masks = _LOW_BIT_MASKS[: math.ceil((bit_offset + weight).max(initial=1) / 64)]
    sample_masks = low_masks.take(bit_offset + weight, axis=1) ^ low_masks.take(
        bit_offset, axis=1
    )

    # Every node has one slot for each test of its forest.
    slot_ends = tests.per_forest[forest].cumsum()
    slot_offset = slot_ends - tests.per_forest.cumsum()[forest]
    n_passed, test = samples.passed(sample_idx)
    slot, slot_idx = distinct(test + slot_offset.take(node_idx).repeat(n_passed))
    class_masks, passing_masks = (
        np.zeros((len(sample_masks), *shape), np.uint64)
        for shape in ((n_labels, len(forest)), slot.shape)
    )
    flat_idx = samples.label[sample_idx] * len(forest) + node_idx
    for word, word_masks in enumerate(sample_masks):
        np.add.at(class_masks[word].ravel(), flat_idx, word_masks)
        np.add.at(passing_masks[word], slot_idx, word_masks.repeat(n_passed))
    node_idx = owners(np.diff(slot.searchsorted(slot_ends), prepend=0))
    valid = np.flatnonzero(
        (passing_masks != class_masks.sum(axis=1).take(node_idx, axis=1)).any(axis=0)
    )
    node_idx, slot = _take_rows((node_idx, slot), valid)
    return (
        class_masks,
        np.bincount(node_idx, minlength=len(forest)),
        slot - slot_offset.take(node_idx),
        passing_masks.take(valid, axis=1),
    )


def _split_small_nodes(
    builder: TreeBuilder,
    nodes: NodeBatch,
    classes: np.ndarray,
    n_tests: np.ndarray,
    test: np.ndarray,
    passing_masks: np.ndarray,
) -> None:
    """Split the nodes down to leaves. Descendants reuse a node's bit layout, and therefore its column of ``classes``."""

    def compute_class_weights(column: np.ndarray, masks: np.ndarray) -> np.ndarray:
        intersection = classes.take(column, axis=2)[:, :, None] & masks[:, None]
        return np.bitwise_count(intersection).sum(axis=0, dtype=np.uint16)

    column, node_masks, mixed_leaves = np.arange(len(n_tests)), classes.sum(axis=1), []
    while True:
        unsplittable = np.flatnonzero((nodes.leaf == MIXED_LEAF) & (n_tests == 0))
        splittable = np.flatnonzero(n_tests > 0)
        mixed_leaves.append(
            _take_rows((nodes.number, column, node_masks), unsplittable)
        )
        if not len(splittable):
            break
        nodes = NodeBatch(*_take_rows(nodes, splittable))
        column, node_masks, n_tests = _take_rows(
            (column, node_masks, n_tests), splittable
        )

        candidates, node_idx = builder.offer(nodes, n_tests, test)
        candidate_masks = passing_masks.take(candidates, axis=1)
        child_masks = np.stack(
            [node_masks.take(node_idx, axis=1) ^ candidate_masks, candidate_masks],
            axis=1,
        )
        best, nodes = builder.split(
            nodes,
            node_idx,
            test.take(candidates),
            compute_class_weights(column.take(node_idx), child_masks),
        )
        child_masks = child_masks.take(best, axis=2) * (
            nodes.leaf == MIXED_LEAF
        ).reshape(2, -1)
        n_tests, test, passing_masks = _propagate_splits(
            child_masks, n_tests, test, passing_masks
        )
        column, node_masks = np.append(column, column), child_masks.reshape(
            len(child_masks), -1
        )
    node_ids, column, node_masks = _concat_columns(mixed_leaves)
    builder.leave_mixed(
        node_ids, compute_class_weights(column, node_masks[:, None])[:, 0]
    )


def _propagate_splits(
    child_masks: np.ndarray,
    n_tests: np.ndarray,
    test: np.ndarray,
    passing_masks: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Propagate each node's tests to the children they can still split. ``child_masks`` has axes (word, side, node)."""
    node_masks = child_masks.repeat(n_tests, axis=2)
    intersection = passing_masks[:, None] & node_masks
    is_valid_split = (intersection != 0).any(axis=0) & (intersection != node_masks).any(
        axis=0
    )
    valid = np.flatnonzero(is_valid_split)
    n_valid = np.add.reduceat(is_valid_split, start_offsets(n_tests), axis=1)
    return (
        n_valid.ravel(),
        test.take(valid, mode="wrap"),
        intersection.reshape(len(child_masks), -1).take(valid, axis=1),
    )


def _sample_candidate_splits(
    node_key: np.ndarray, n_tests: np.ndarray, feature_key: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample from each node's valid splits. Return their indices, sorted by node and draw order, and their nodes.

    A node samples ``sqrt(n_features)`` features and keeps sampling until one can split it. Only features that
    can split it matter, so it is enough to sample how many of those are drawn, and then which ones.
    """
    priority = node_key.repeat(n_tests)
    priority ^= feature_key
    priority *= np.uint64(0x9E3779B97F4A7C15)
    priority >>= np.uint64(32)
    priority = priority.view(np.int64)
    offsets = start_offsets(n_tests)
    uniform = _hash_uniform(node_key)
    cutoff = np.minimum.reduceat(priority, offsets)

    # Two given features are both drawn with probability at most 1 / n_features, so most nodes are known to draw just one.
    ambiguous = np.flatnonzero(
        (1 - 1e-9 - uniform) * (2 * n_features) < n_tests * (n_tests - 1)
    )
    if len(ambiguous):
        sort_keys = np.sort(
            owners(n_tests[ambiguous]) << 32
            | priority[concat_ranges(offsets[ambiguous], n_tests[ambiguous])]
        )
        sort_keys = sort_keys[is_run_start(sort_keys)]
        starts = sort_keys.searchsorted(np.arange(len(ambiguous) + 1) << 32)
        cutoff[ambiguous] = (
            sort_keys[
                starts[:-1]
                + _sample_feature_counts(
                    n_features, np.diff(starts), uniform[ambiguous]
                )
                - 1
            ]
            & _LOW_32_BITS
        )
    candidates = np.flatnonzero(priority <= cutoff.repeat(n_tests))
    node_idx = offsets.searchsorted(candidates, "right") - 1
    return (
        candidates[np.argsort(node_idx << 32 | priority[candidates], kind="stable")],
        node_idx,
    )


def _sample_feature_counts(
    n_features: int, n_dividing: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    """Sample how many of its ``n_dividing`` splittable features each node draws: at least one, and usually just one."""
    order = np.argsort(n_dividing)
    starts, uniform = np.flatnonzero(is_run_start(n_dividing[order])), uniform[order]
    groups = zip(
        n_dividing[order[starts]].tolist(), pairwise([*starts.tolist(), len(order)])
    )
    n_drawn = np.empty(len(order), np.int64)
    n_drawn[order] = np.concatenate(
        [
            _hypergeometric_cdf(n_features, size).searchsorted(uniform[start:end])
            for size, (start, end) in groups
        ]
    )
    return np.maximum(n_drawn, 1)


@cache
def _hypergeometric_cdf(n_features: int, n_dividing: int) -> np.ndarray:
    """Return the probability that a feature sample contains at most 0, 1, 2, ... splittable features."""
    n_drawn = math.isqrt(n_features)
    min_k = max(0, n_drawn + n_dividing - n_features)
    k = np.arange(min_k, min(n_drawn, n_dividing))
    ratios = (
        (n_dividing - k)
        * (n_drawn - k)
        / ((k + 1.0) * (n_features - n_dividing - n_drawn + k + 1))
    )
    log_odds = np.append(0.0, np.cumsum(np.log(ratios)))
    cumulative = np.cumsum(np.exp(log_odds - log_odds.max()))
    return np.append(np.zeros(min_k), cumulative / cumulative[-1])


def _compute_leaf_stats(class_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given weights by (label, node), return each node's ``weight * (1 - Gini impurity)`` and its leaf encoding."""
    sum_squares, total = (
        values.sum(axis=0, dtype=values.dtype)
        for values in (class_weights * class_weights, class_weights)
    )
    labels = np.arange(len(class_weights), dtype=np.min_scalar_type(len(class_weights)))
    max_label = ((class_weights > 0).T * labels).T.max(axis=0).astype(np.int32)
    return sum_squares / total, MIXED_LEAF + (PURE_LEAF - MIXED_LEAF - max_label) * (
        sum_squares == total * total
    )


def _take_rows(columns: tuple[np.ndarray, ...], rows: np.ndarray) -> list[np.ndarray]:
    return [column.take(rows, axis=-1) for column in columns]


def _concat_columns(parts: list) -> list[np.ndarray]:
    return [np.concatenate(column, axis=-1) for column in zip(*parts)]


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64 (Steele, Lea and Flood, 2014)."""
    x = keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> 30
    x *= 0xBF58476D1CE4E5B9
    x ^= x >> 27
    x *= 0x94D049BB133111EB
    x ^= x >> 31
    return x


def _hash_uniform(keys: np.ndarray) -> np.ndarray:
    return (_splitmix64(keys) >> 16).view(np.int64) * 2.0**-48
