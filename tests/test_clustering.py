"""Test the k-means jobs against a dense NumPy reference implementation."""

from functools import cache

import numpy as np
import pytest

from reelrank.operators import kmeans
from reelrank.plans import clustering
from reelrank.plans.build import Build
from reelrank.plans.matrices_sql import GRID_CTE
from reelrank.plans.ratings_sql import CURRENT_RATINGS_CTE, MERGED_RATINGS_CTE
from reelrank.sources.store import Store
from tests.support import (
    assert_same_rows,
    run_sql,
    stopped_at,
    collect_tuples,
    write_tables,
)

JOBS = [
    clustering.cluster_users,
    clustering.cluster_users_from_start,
    clustering.approx_cluster_users,
    clustering.cluster_model_selection,
    clustering.cluster_refresh,
]


@cache
def dense_vectors(data, ratings=CURRENT_RATINGS_CTE):
    table = run_sql(
        data,
        f"WITH {ratings}, {GRID_CTE} SELECT user_id, cells FROM vectors ORDER BY user_id",
    )
    return table["user_id"].to_pylist(), table[
        "cells"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def column(table, name="cluster_id"):
    return np.array(table.sort_by("user_id")[name].to_pylist())


def distances(vectors, labels):
    """Return the squared Euclidean distance from each vector to each cluster centroid."""
    sq_distances = np.full((len(vectors), labels.max() + 1), np.inf)
    for cluster_id in set(labels) - {-1}:
        sq_distances[:, cluster_id] = (
            (vectors - vectors[labels == cluster_id].mean(axis=0)) ** 2
        ).sum(axis=1)
    return sq_distances


def assigned_centroid_distances(vectors, labels):
    return distances(vectors, labels)[np.arange(len(labels)), labels]


def assert_converged(vectors, labels):
    assert (
        np.mean(
            assigned_centroid_distances(vectors, labels)
            <= distances(vectors, labels).min(axis=1) + 1e-9
        )
        >= 0.99
    )


def test_fitted_clusters_converge_with_low_inertia(results, data):
    user_ids, vectors = dense_vectors(data)
    assignments = results.of(clustering.cluster_users, data)
    labels = column(assignments)
    assert column(assignments, "user_id").tolist() == user_ids
    assert set(labels) == set(range(6))
    assert_converged(vectors, labels)
    np.testing.assert_allclose(
        column(assignments, "sq_distance"),
        assigned_centroid_distances(vectors, labels),
        atol=1e-8,
    )
    baseline_labels = column(results.of(clustering.cluster_users_from_start, data))
    assert (
        assigned_centroid_distances(vectors, labels).sum()
        <= 1.05 * assigned_centroid_distances(vectors, baseline_labels).sum()
    )


def test_approximate_clustering_inertia_is_close_to_baseline(results, data):
    _, vectors = dense_vectors(data)
    approx_labels, baseline_labels = (
        column(results.of(job, data))
        for job in (clustering.approx_cluster_users, JOBS[1])
    )
    assert (
        assigned_centroid_distances(vectors, approx_labels).sum()
        <= 1.1 * assigned_centroid_distances(vectors, baseline_labels).sum()
    )


def test_model_selection_report_matches_stored_assignments(results, data):
    _, vectors = dense_vectors(data)
    report = results.of(clustering.cluster_model_selection, data).to_pylist()
    store = results.workspace(clustering.cluster_model_selection, data).store(
        "cluster_trials"
    )
    trials = (
        store.read("cluster_trials")
        .toPandas()
        .sort_values("user_id")
        .groupby(["k", "seed"])
    )
    assert len(report) == 8
    for run in report:
        labels = trials.get_group((run["k"], run["seed"]))["cluster_id"].to_numpy()
        sizes = np.unique_counts(labels).counts
        assert_converged(vectors, labels)
        assert (run["n_users"], run["smallest"], run["largest"]) == (
            len(vectors),
            sizes.min(),
            sizes.max(),
        )
        assert run["inertia"] == pytest.approx(
            assigned_centroid_distances(vectors, labels).sum()
        )
        assert run["total_inertia"] == pytest.approx(
            ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )
        best = min(
            (candidate["inertia"], candidate["seed"])
            for candidate in report
            if candidate["k"] == run["k"]
        )
        assert run["is_best"] == (run["seed"] == best[1])


def test_refresh_matches_reference_lloyd_iterations(results, data):
    user_ids, vectors = dense_vectors(
        data, f"{MERGED_RATINGS_CTE}, current_ratings AS (FROM merged)"
    )
    stored_labels = {
        user_id: cluster_id
        for user_id, cluster_id, _ in collect_tuples(
            results.of(clustering.cluster_users_from_start, data)
        )
    }
    labels, previous_labels = (
        np.array([stored_labels.get(user_id, -1) for user_id in user_ids]),
        None,
    )
    while not np.array_equal(labels, previous_labels):
        sq_distances = distances(vectors, labels)
        labels, previous_labels = (
            sq_distances <= sq_distances.min(axis=1, keepdims=True) + 1e-9
        ).argmax(axis=1), labels
    expected = [
        (user_id, stored_labels.get(user_id), label)
        for user_id, label in zip(user_ids, labels)
    ]
    assert (
        sorted(collect_tuples(results.of(clustering.cluster_refresh, data))) == expected
    )


def test_interrupted_refresh_keeps_previous_clusters_and_resumes(
    spark, results, awkward, tmp_path, monkeypatch
):
    expected = results.of(clustering.cluster_refresh, awkward)
    with stopped_at(
        Store,
        "commit",
        lambda store, **metadata: "moved" in metadata and store.version == 1,
    ):
        clustering.cluster_refresh(spark, awkward, str(tmp_path))
    stored_df = Store(spark, str(tmp_path / "user_clusters")).read("user_clusters")
    assert_same_rows(
        stored_df, results.of(clustering.cluster_users_from_start, awkward)
    )
    monkeypatch.delattr(kmeans.KMeans, "start_from")
    for _ in range(2):
        assert_same_rows(
            clustering.cluster_refresh(spark, awkward, str(tmp_path)), expected
        )


def test_silhouette_matches_pairwise_computation(results, awkward):
    _, vectors = dense_vectors(awkward)
    labels = column(results.of(clustering.cluster_users_from_start, awkward))
    scores = []
    for vector, label in zip(vectors, labels):
        sq_distances = ((vectors - vector) ** 2).sum(axis=1)
        n_others = (labels == label).sum() - 1
        intra_distance = sq_distances[labels == label].sum() / max(n_others, 1)
        inter_distance = min(
            sq_distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(inter_distance, intra_distance)
            if n_others
            else 0
        )
    actual = dict(
        collect_tuples(
            results.of(clustering.cluster_quality, awkward).select(
                ["cluster_id", "silhouette"]
            )
        )
    )
    assert actual == pytest.approx(
        {
            cluster_id: np.mean(scores, where=labels == cluster_id)
            for cluster_id in set(labels)
        }
    )


def test_outliers_missed_by_seeding_get_their_own_clusters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(kmeans, "SEEDING_USERS", 5)
    monkeypatch.setattr(kmeans, "MAX_GATHERED_PARTITIONS", 0)
    ratings = [
        (user_id, 1, {0: 1.0, 1: 5.0}.get(user_id, 3.0), None) for user_id in range(200)
    ]
    solver = kmeans.KMeans(
        Build(
            spark, write_tables(tmp_path, movies=[(1, "", "Drama")], ratings=ratings)
        ).space
    )
    (run,) = solver.settle(solver.seed([(4, 2)]))
    assert sorted(run.centroids.sizes) == [0, 1, 1, 198]
    assert run.centroids.inertia == pytest.approx(0, abs=1e-9)
