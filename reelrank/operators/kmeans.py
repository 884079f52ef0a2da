"""Lloyd's k-means over users' residual rating vectors.

Each iteration is one scan of the stored vectors. Tasks assign their users to clusters and compute partial
sums, and only these sums, a few numbers per cluster and dimension, are collected. Any number of runs share
the scan. MLlib's k-means is not used because it cannot start from a given assignment, has no tie-breaking rule,
depends on partitioning, and scans the data once per run.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import build_list_array
from reelrank.functions.centroids import (
    TIE_TOLERANCE,
    Centroids,
    ResidualVectors,
    init_kmeans_plus_plus,
)
from reelrank.functions.scoring import hash_uniform
from reelrank.operators.matrix import TasteSpace
from reelrank.session import run_concurrently
from reelrank.sources.scratch import ship_package

N_CLUSTERS = 6
SEED = 2
N_STARTS = 10
MAX_ITERATIONS = 300
# A seeded run has converged once at most this fraction of users would change cluster.
CONVERGENCE_THRESHOLD = 0.001
# Initial centroids are chosen from a random sample of this many users; the iterations then use all users.
SEEDING_USERS = 4096
# Above this many partitions, Spark aggregates the partial sums before they are collected to the driver.
MAX_GATHERED_PARTITIONS = 32


class KMeansRun(NamedTuple):
    """The state of one run: ``centroids`` are the cluster means after assigning users to the ``placing`` centroids."""

    placing: Centroids | None
    centroids: Centroids


class KMeans:
    def __init__(self, space: TasteSpace):
        ship_package(space.vectors.sparkSession)
        self.space = space
        self._many_partitions = (
            space.vectors.rdd.getNumPartitions() > MAX_GATHERED_PARTITIONS
        )

    def start_from(
        self, assignment: DataFrame | None, k: int = N_CLUSTERS
    ) -> KMeansRun:
        """Initialize a run from ``(user_id, cluster_id)`` rows, defaulting to the user id modulo ``k``.

        Users missing from the assignment do not contribute to any initial centroid.
        """
        labelled = self._labelled(assignment, k).filter("cluster_id is not null")
        width = self.space.width

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            labels = batch["cluster_id"].to_numpy().astype(np.int64)
            if ((labels < 0) | (labels >= k)).any():
                raise ValueError(
                    f"Starting clusters must be numbered from 0 to {k - 1}"
                )
            return ResidualVectors(batch["cells"]).totals(labels, k, width).ravel()

        return KMeansRun(
            None,
            Centroids.from_totals(
                self._add_up(labelled, aggregate_batch, k * (width + 2)).reshape(k, -1)
            ),
        )

    def iterate(self, runs: list[KMeansRun]) -> list[tuple[KMeansRun, int]]:
        """Assign all users to their nearest centroid. Return each run's new state and its number of reassigned users."""
        width = self.space.width

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            vectors = ResidualVectors(batch["cells"])
            partial_sums = []
            for previous_centroids, centroids in runs:
                labels = vectors.nearest(centroids)
                n_reassigned = (
                    len(labels)
                    if previous_centroids is None
                    else np.count_nonzero(labels != vectors.nearest(previous_centroids))
                )
                partial_sums += [
                    [n_reassigned],
                    vectors.totals(labels, len(centroids.sizes), width).ravel(),
                ]
            return np.concatenate(partial_sums)

        end_offsets = np.cumsum(
            [1 + len(run.centroids.sizes) * (width + 2) for run in runs]
        )
        sums = np.split(
            self._add_up(self.space.vectors, aggregate_batch, end_offsets[-1]),
            end_offsets[:-1],
        )
        return [
            (
                KMeansRun(
                    run.centroids,
                    Centroids.from_totals(run_sums[1:].reshape(-1, width + 2)),
                ),
                int(run_sums[0]),
            )
            for run, run_sums in zip(runs, sums)
        ]

    def refine(
        self, assignment: DataFrame | None, k: int, iterations: int
    ) -> DataFrame:
        """Return ``(user_id, cluster_id, moved)`` after a fixed number of iterations; ``moved`` refers to the last one."""
        if iterations < 1:
            raise ValueError("At least one iteration is needed")
        run = self.start_from(assignment, k)
        for _ in range(iterations - 1):
            ((run, _),) = self.iterate([run])
        if run.placing is None:
            users = self._labelled(assignment, k)
            previous_cluster = F.col("cluster_id")
        else:
            users = self.space.vectors
            previous_cluster = nearest_cluster(run.placing)
        assigned = users.select(
            "user_id",
            previous_cluster.alias("before"),
            nearest_cluster(run.centroids).alias("cluster_id"),
        )
        return assigned.selectExpr(
            "user_id", "cluster_id", "cluster_id is distinct from before as moved"
        )

    def seed(
        self, run_configs: list[tuple[int, int | tuple[int, ...]]]
    ) -> list[KMeansRun]:
        """Initialize one run per ``(k, seed)`` with k-means++ on a random sample of bounded size."""
        vectors = self.space.vectors
        fraction = 2 * SEEDING_USERS / max(1, vectors.count())
        candidates = vectors.withColumn("draw", hash_uniform(0, "user_id")).filter(
            F.col("draw") < fraction
        )
        sample = ResidualVectors(
            candidates.orderBy("draw", "user_id")
            .limit(SEEDING_USERS)
            .toArrow()["cells"]
            .combine_chunks()
        )
        return [
            KMeansRun(
                None,
                init_kmeans_plus_plus(
                    sample, k, self.space.width, np.random.default_rng(seed)
                ),
            )
            for k, seed in run_configs
        ]

    def settle(
        self, runs: list[KMeansRun], max_iterations: int = MAX_ITERATIONS
    ) -> list[KMeansRun]:
        """Iterate each run until it converges or reaches ``max_iterations``, caching the vectors for the duration."""
        self.space.vectors.persist()
        try:
            return self._settle(list(runs), max_iterations)
        finally:
            self.space.vectors.unpersist()

    def _settle(self, runs: list[KMeansRun], max_iterations: int) -> list[KMeansRun]:
        active = set(range(len(runs)))
        for remaining in reversed(range(max_iterations)):
            run_ids = sorted(active)
            for run_id, (run, n_reassigned) in zip(
                run_ids, self.iterate([runs[run_id] for run_id in run_ids])
            ):
                reinitialized = (
                    self._revive_empty_cluster(run.centroids) if remaining else None
                )
                if reinitialized is not None:
                    runs[run_id] = KMeansRun(None, reinitialized)
                elif (
                    runs[run_id].placing is not None
                    and n_reassigned
                    <= CONVERGENCE_THRESHOLD * run.centroids.sizes.sum()
                ):
                    active.remove(run_id)
                else:
                    runs[run_id] = run
            if not active:
                break
        return runs

    def best_fit(
        self, k: int = N_CLUSTERS, seed: int = SEED, n_starts: int = N_STARTS
    ) -> KMeansRun:
        """Return the run with the lowest inertia out of ``n_starts``; ties go to the first.

        One run starts from an even split of the users, since k-means++ tends to waste clusters on the few
        heavy raters, who are outliers.
        """
        even_split, seeded = run_concurrently(
            self.space.vectors.sparkSession,
            lambda: self.start_from(None, k),
            lambda: self.seed([(k, (seed, start)) for start in range(1, n_starts)]),
        )
        runs = self.settle([even_split, *seeded])
        min_inertia = min(run.centroids.inertia for run in runs)
        return next(
            run
            for run in runs
            if run.centroids.inertia
            <= min_inertia * (1 + TIE_TOLERANCE) + TIE_TOLERANCE
        )

    def _labelled(self, assignment: DataFrame | None, k: int) -> DataFrame:
        if assignment is None:
            return self.space.vectors.withColumn(
                "cluster_id", F.pmod("user_id", F.lit(k))
            )
        return self.space.vectors.join(
            assignment.select("user_id", "cluster_id"), "user_id", "left"
        )

    def _revive_empty_cluster(self, centroids: Centroids) -> Centroids | None:
        """Reinitialize one empty cluster at the user farthest from all centroids. Return None if either is missing."""
        if centroids.sizes.all():
            return None
        candidates = self.space.vectors.withColumn(
            "gap", F.array_min(distances_to(centroids))
        ).filter(F.col("gap") > 2 * TIE_TOLERANCE)
        farthest = (
            candidates.orderBy(F.round("gap", 9).desc(), "user_id").limit(1).toArrow()
        )
        if not len(farthest):
            return None
        sizes = centroids.sizes.copy()
        means = centroids.means.copy()
        empty_id = centroids.sizes.argmin()
        sizes[empty_id], means[empty_id] = 1, ResidualVectors(
            farthest["cells"].combine_chunks()
        ).dense(0, self.space.width)
        return Centroids(sizes, means, centroids.spreads)

    def _add_up(
        self,
        rows: DataFrame,
        aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
        length: int,
    ) -> np.ndarray:
        """Return the element-wise sum of ``aggregate_batch`` over all batches of ``rows``."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(aggregate_batch, batches), np.zeros(length))
            nonzero_indices = np.flatnonzero(total)
            yield pa.record_batch(
                {"slot": nonzero_indices, "total": total[nonzero_indices]}
            )

        sums = rows.mapInArrow(sum_partition, "slot bigint, total double")
        if self._many_partitions:
            sums = sums.groupBy("slot").agg(F.sum("total").alias("total"))
        collected = sums.toArrow()
        return np.bincount(
            collected["slot"].to_numpy(), collected["total"].to_numpy(), length
        )


def nearest_cluster(centroids: Centroids) -> Column:
    """Return the id of the cluster nearest to a row's ``cells``, or null if all clusters are empty."""

    @F.arrow_udf("int")
    def nearest(cells: pa.Array) -> pa.Array:
        return pa.array(ResidualVectors(cells).nearest(centroids), pa.int32())

    return nearest("cells") if centroids.sizes.any() else F.lit(None).cast("int")


def distances_to(centroids: Centroids) -> Column:
    """Return the squared distance from a row's ``cells`` to each centroid. Values below the tie tolerance become 0."""

    @F.arrow_udf("array<double>")
    def distances(cells: pa.Array) -> pa.Array:
        values = ResidualVectors(cells).distances(centroids).T.ravel()
        return build_list_array(
            np.full(len(cells), len(centroids.sizes)),
            np.where(values < TIE_TOLERANCE, 0.0, values),
        )

    return distances("cells")


def build_centroid_table(centroids: Centroids, dimensions: DataFrame) -> DataFrame:
    """Return one row per non-empty cluster and dimension, with ``centroid`` converted back to the rating scale."""
    non_empty_ids = np.flatnonzero(centroids.sizes)
    width = centroids.means.shape[1]
    clusters = pa.table(
        {
            "cluster_id": non_empty_ids.astype(np.int32),
            "n_users": centroids.sizes[non_empty_ids],
            "means": build_list_array(
                np.full(len(non_empty_ids), width),
                centroids.means[non_empty_ids].ravel(),
            ),
        }
    )
    return (
        dimensions.sparkSession.createDataFrame(clusters)
        .selectExpr(
            "cluster_id", "n_users", "posexplode(means) as (position, residual)"
        )
        .join(dimensions, "position")
        .selectExpr(
            "cluster_id",
            "n_users",
            "position",
            "movie_id",
            "fill_value",
            "fill_value + residual as centroid",
        )
    )
