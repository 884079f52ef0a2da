"""The merged ratings table and the derived tables that are incrementally maintained with it.

An event may replace a rating from years ago, so the state is the entire stored table. Merging a batch updates every
derived table in the store, whichever job created it. Means are maintained as counts per rating value, to which a batch
applies deltas. The sums are exact, so results do not depend on batching, and a hot movie's history is never rescanned.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.centroids import Centroids
from reelrank.operators.kmeans import nearest_cluster
from reelrank.operators.matrix import build_residual_vectors
from reelrank.operators.ratings import (
    RATING_KEYS,
    get_rating_changes,
    get_valid_ratings,
)
from reelrank.operators.skew import semi_join, lookup_join
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize, ship_package
from reelrank.sources.store import Store

# Maps each table of means that a store may hold to the cluster assignment table it is grouped by, if any.
MEAN_TABLES = {
    "movie_means": None,
    "frozen_cluster_means": "frozen_clusters",
    "cluster_means": "user_clusters",
}


def merge_events(store: Store, events: DataFrame) -> None:
    """Append the valid ``events`` to the log, upsert the latest ones into ``ratings``, and update the derived tables."""
    events = store.append("events", get_valid_ratings(events))
    changes = materialize(
        get_rating_changes(store.read("ratings", around=events), events)
    )
    updates = [
        partial(_update_means, store, name, changes)
        for name in MEAN_TABLES
        if store.has(name)
    ]
    updates += (
        [partial(_reassign_clusters, store, events, changes)]
        if store.has("placements")
        else []
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert("ratings", changes.drop("old_rating"), RATING_KEYS),
        *updates,
    )


def initialize_means(store: Store, name: str) -> None:
    """Compute one of the ``MEAN_TABLES`` from all merged ratings."""
    rating_counts = _map_users_to_groups(
        store, name, store.read("ratings").withColumn("n", F.lit(1))
    )
    store.write(
        name,
        _means_from_counts(
            store.write(f"{name}_tallies", _sum_rating_counts(rating_counts))
        ),
    )
    for table in (name, f"{name}_tallies"):
        store.bucket(table, ["movie_id"])


def initialize_cluster_assignments(store: Store) -> None:
    """Assign every user in the event log to the nearest of the stored ``centroids``, using the stored ``dimensions``."""
    store.write(
        "dimension_ratings", _filter_to_dimensions(store, store.read("ratings"))
    )
    store.write("placements", _placed(store, store.read("events")))
    for table in ("dimension_ratings", "placements"):
        store.bucket(table, ["user_id"])


def _update_means(store: Store, name: str, changes: DataFrame) -> None:
    deltas = changes.selectExpr(
        *RATING_KEYS, "stack(2, rating, 1L, old_rating, -1L) as (rating, n)"
    ).dropna()
    existing_counts = semi_join(
        store.read(f"{name}_tallies", around=changes), changes, "movie_id"
    )
    rating_counts = materialize(
        _sum_rating_counts(
            existing_counts.unionByName(
                _map_users_to_groups(store, name, deltas, around=changes)
            )
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert(f"{name}_tallies", rating_counts, ["movie_id"]),
        lambda: store.upsert(name, _means_from_counts(rating_counts), ["movie_id"]),
    )


def _map_users_to_groups(
    store: Store, name: str, ratings: DataFrame, around: DataFrame | None = None
) -> DataFrame:
    """Replace ``user_id`` in the rating counts with the user's ``cluster_id``, or drop it if the table is unclustered."""
    if MEAN_TABLES[name] is None:
        return ratings.select("movie_id", "rating", "n")
    return ratings.join(store.read(MEAN_TABLES[name], around), "user_id").select(
        "cluster_id", "movie_id", "rating", "n"
    )


def _sum_rating_counts(rating_counts: DataFrame) -> DataFrame:
    return (
        rating_counts.groupBy(rating_counts.columns[:-1])
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )


def _means_from_counts(rating_counts: DataFrame) -> DataFrame:
    mean = F.expr("sum(rating * n) / sum(n) as avg_rating")
    return rating_counts.groupBy(rating_counts.columns[:-2]).agg(
        F.sum("n").alias("n_ratings"), mean
    )


def _filter_to_dimensions(store: Store, ratings: DataFrame) -> DataFrame:
    """Keep only ratings of the movies in ``dimensions``, which bounds each user to one row per dimension."""
    return ratings.join(
        F.broadcast(store.read("dimensions")), "movie_id", "left_semi"
    ).select(*RATING_KEYS, "rating")


def _reassign_clusters(store: Store, events: DataFrame, changes: DataFrame) -> None:
    store.upsert(
        "dimension_ratings", _filter_to_dimensions(store, changes), RATING_KEYS
    )
    store.upsert("placements", _placed(store, events), ["user_id"])


def _placed(store: Store, events: DataFrame) -> DataFrame:
    """Assign the users in ``events`` to their nearest cluster, as ``(user_id, n_own, old_cluster_id, cluster_id)``."""
    ship_package(store.spark)
    user_ratings = semi_join(
        store.read("dimension_ratings", around=events), events, "user_id"
    )
    with_all_users = user_ratings.unionByName(
        events.select("user_id"), allowMissingColumns=True
    )
    nearest = nearest_cluster(Centroids.from_lists(store.notes["centroids"])).alias(
        "cluster_id"
    )
    vectors = build_residual_vectors(with_all_users, store.read("dimensions"))
    assignments = vectors.select("user_id", F.size("cells").alias("n_own"), nearest)
    frozen_assignments = store.read("frozen_clusters", around=events).selectExpr(
        "user_id", "cluster_id as old_cluster_id"
    )
    return lookup_join(
        materialize(assignments), frozen_assignments, ["user_id"]
    ).select("user_id", "n_own", "old_cluster_id", "cluster_id")
