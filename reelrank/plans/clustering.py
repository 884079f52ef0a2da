"""Jobs that cluster users by their ratings, and apply or evaluate the clusters.

Unless stated otherwise, jobs use the deterministic clusters from ``cluster_users_from_start``.
"""

from dataclasses import replace
from itertools import product
from math import isclose

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.centroids import TIE_TOLERANCE, Centroids
from reelrank.functions.scoring import hash_uniform
from reelrank.operators.clusters import FilledRatings
from reelrank.operators.features import explode_genres
from reelrank.operators.kmeans import (
    MAX_ITERATIONS,
    N_CLUSTERS,
    SEED,
    KMeans,
    KMeansRun,
    build_centroid_table,
    distances_to,
    nearest_cluster,
)
from reelrank.operators.matrix import TasteSpace
from reelrank.operators.ratings import (
    get_latest_ratings,
    distinct_pairs,
    movie_means,
    get_valid_ratings,
)
from reelrank.operators.skew import prepare_for_skew_join
from reelrank.plans.build import INITIAL_ITERATIONS, Build
from reelrank.session import run_concurrently, task_count
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store

# Approximate number of genres per movie. Used only to choose the partition count.
_N_TOP_GENRES = 3


def cluster_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Store the best of ten k-means runs, with its centroids and each user's distance to the assigned centroid."""
    builder = Build(spark, data_dir, output)
    return builder.choose("user_clusters", builder.fitted_clusters(k, seed)).read(
        "user_clusters"
    )


def cluster_users_from_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: DataFrame | None = None,
    iterations: int = INITIAL_ITERATIONS,
    k: int = N_CLUSTERS,
) -> DataFrame:
    """Run deterministic k-means from the ``start`` assignment (default: user id modulo ``k``) and store the result."""
    builder = Build(spark, data_dir, output)
    if start is None:
        return builder.choose(
            "user_clusters", builder.repeatable_clusters(k, iterations)
        ).read("user_clusters")
    return builder.workspace.publish(
        "user_clusters", KMeans(builder.space).refine(start, k, iterations)
    )


def cluster_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the centroid value and the number of observed ratings per cluster and dimension."""
    builder = Build(spark, data_dir, output)
    members_df = builder.space.vectors.join(builder.assignment, "user_id")
    grouped_raters = members_df.selectExpr(
        "cluster_id", "explode(cells.position) as position"
    ).groupBy("cluster_id", "position")
    return (
        build_centroid_table(
            KMeans(builder.space).start_from(builder.assignment).centroids,
            builder.space.dimensions,
        )
        .join(grouped_raters.count(), ["cluster_id", "position"], "left")
        .select(
            "cluster_id",
            "movie_id",
            "n_users",
            F.zeroifnull("count").alias("n_raters"),
            "centroid",
        )
    )


def cluster_movie_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the mean observed rating per cluster and movie."""
    return Build(spark, data_dir, output).filled.cluster_means


def cluster_filled_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ratings for ``candidate_pairs``, imputing missing ones with the movie's mean in the user's cluster."""
    builder = Build(spark, data_dir, output)
    return builder.filled.at(distinct_pairs(builder.table("candidate_pairs")))


def filled_ratings_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the cluster-imputed ratings for tiers 3 and 4, then reload them and return a per-user summary."""
    return FilledRatings.load(
        Build(spark, data_dir, output).save_clustering()
    ).summary()


def cluster_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` unrated movies per user, using the tier 3 ranking without a query."""
    builder = Build(spark, data_dir, output)
    return builder.filled.recommend(builder.movies, n)


def cluster_genre_tastes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the mean rating per cluster and individual genre, alongside the genre's overall mean."""
    builder = Build(spark, data_dir, output)
    genre_window = Window.partitionBy("genre")
    genres_df = (
        explode_genres(builder.movies)
        .groupBy("movie_id")
        .agg(F.collect_list("genre").alias("names"))
    )
    return (
        builder.ratings.join(prepare_for_skew_join(genres_df), "movie_id")
        .repartition(
            task_count(spark, _N_TOP_GENRES * builder.ratings.count()), "user_id"
        )
        .join(builder.assignment, "user_id")
        .withColumn("genre", F.explode("names"))
        .groupBy("user_id", "cluster_id", "genre")
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
        .groupBy("cluster_id", "genre")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.count("*").alias("n_users"),
            F.sum("total").alias("total"),
        )
        .withColumn("avg_rating", F.col("total") / F.col("n_ratings"))
        .withColumn(
            "overall_rating",
            F.sum("total").over(genre_window) / F.sum("n_ratings").over(genre_window),
        )
        .drop("total")
    )


def cluster_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each cluster's size, rated movie count, inertia and exact silhouette score.

    The mean squared distance from a user to a cluster's members equals the squared distance to the centroid
    plus the members' mean squared distance to it, so no pairwise user distances are needed.
    """
    builder = Build(spark, data_dir, output)
    centroids = KMeans(builder.space).start_from(builder.assignment).centroids
    sizes = F.lit(centroids.sizes.tolist())
    variances = F.lit(
        np.where(centroids.spreads < TIE_TOLERANCE, 0.0, centroids.spreads).tolist()
    )
    cluster_size = sizes[F.col("cluster_id")]
    distances_df = (
        builder.space.vectors.withColumn("gaps", distances_to(centroids))
        .join(builder.assignment, "user_id")
        .withColumn(
            "to_members",
            F.zip_with(
                "gaps", variances, lambda distance, variance: distance + variance
            ),
        )
        .withColumn(
            "within",
            F.try_divide(
                F.expr("to_members[cluster_id]") * cluster_size, cluster_size - 1
            ),
        )
        .withColumn(
            "between",
            F.expr(
                "array_min(filter(to_members, (gap, other) -> other != cluster_id))"
            ),
        )
    )
    silhouette = F.expr(
        "avg(nvl(try_divide(between - within, greatest(between, within)), 0))"
    )
    if np.count_nonzero(centroids.sizes) < 2:
        silhouette = F.lit(None).cast("double")
    ratings_by_cluster = builder.ratings.join(builder.assignment, "user_id").groupBy(
        "cluster_id"
    )
    return (
        distances_df.groupBy("cluster_id")
        .agg(
            F.count("*").alias("n_users"),
            F.expr("sum(gaps[cluster_id]) as inertia"),
            silhouette.alias("score"),
        )
        .join(
            ratings_by_cluster.agg(F.count_distinct("movie_id").alias("n_movies")),
            "cluster_id",
        )
        .selectExpr(
            "cluster_id",
            "n_users",
            "n_movies",
            "inertia",
            f"if(abs(score) < {TIE_TOLERANCE}, 0, score) as silhouette",
        )
    )


def cluster_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Warm-start k-means from the stored clusters on ratings merged with ``rating_events``.

    Runs until no assignment changes or ``max_iterations`` is reached. Cluster ids are preserved. Every
    iteration is checkpointed, and the stored assignment is replaced only at the end.
    """
    builder = Build(spark, data_dir, output)
    store, input_fingerprints = builder.workspace.store("user_clusters"), [
        *map(builder.stamp, ("movies", "ratings", "rating_events"))
    ]
    if store.notes.get("refreshed_from") == input_fingerprints:
        return store.read("user_clusters")

    def get_or_create_cluster_store() -> Store:
        return (
            store
            if store.has("user_clusters")
            else builder.choose("user_clusters", builder.repeatable_clusters())
        )

    def build_merged_space() -> TasteSpace:
        ratings_df = materialize(
            get_latest_ratings(
                builder.ratings.unionByName(
                    get_valid_ratings(builder.table("rating_events"))
                )
            )
        )
        return TasteSpace.of(
            ratings_df, materialize(movie_means(ratings_df)), builder.movies
        )

    store, space = run_concurrently(
        spark, get_or_create_cluster_store, build_merged_space
    )
    previous_df = store.read("user_clusters")
    kmeans = KMeans(space)
    checkpoint = store.progress(store.version, input_fingerprints)
    if checkpoint.version:
        run = KMeansRun(*map(Centroids.from_lists, checkpoint.notes["run"]))
    else:
        run = kmeans.start_from(
            previous_df, k=(previous_df.agg(F.max("cluster_id")).first()[0] or 0) + 1
        )
    while checkpoint.version < max_iterations and checkpoint.notes.get("moved") != 0:
        ((run, n_reassigned),) = kmeans.iterate([run])
        checkpoint.commit(
            run=[centroids.to_lists() for centroids in run], moved=n_reassigned
        )

    assignments_df = space.vectors.select(
        "user_id", nearest_cluster(run.placing).alias("cluster_id")
    )
    refreshed_df = assignments_df.join(
        previous_df.selectExpr("user_id", "cluster_id as old_cluster_id"),
        "user_id",
        "left",
    )
    store.write_all(
        {
            "user_clusters": refreshed_df.select(
                "user_id", "old_cluster_id", "cluster_id"
            ),
            "centroids": build_centroid_table(run.centroids, space.dimensions),
        }
    )
    store.commit(refreshed_from=input_fingerprints)
    return store.read("user_clusters")


def cluster_model_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ks: tuple[int, ...] = (2, 4, 6, 8),
    seeds: tuple[int, ...] = (2, 8),
) -> DataFrame:
    """Compare k-means runs over a grid of cluster counts and seeds, storing the assignments as ``cluster_trials``."""
    builder = Build(spark, data_dir, output)
    trials = list(product(ks, seeds))
    kmeans = KMeans(builder.space)
    runs = dict(zip(trials, kmeans.settle(kmeans.seed(trials))))
    assignment_cols = [
        F.struct(
            F.lit(k).alias("k"),
            F.lit(seed).alias("seed"),
            nearest_cluster(run.placing).alias("cluster_id"),
        )
        for (k, seed), run in runs.items()
    ]
    assignments_df = builder.space.vectors.select(
        "user_id", F.array(assignment_cols).alias("trials")
    )
    builder.workspace.publish(
        "cluster_trials", assignments_df.select("user_id", F.inline_outer("trials"))
    )

    inertia = {trial: round(run.centroids.inertia, 8) for trial, run in runs.items()}
    first_centroids = runs[trials[0]].centroids
    total_inertia = (
        round(first_centroids.total_inertia, 8) if first_centroids.sizes.any() else 0.0
    )
    report_rows = [
        (
            k,
            seed,
            int(run.centroids.sizes.sum()),
            (
                inertia[k, seed]
                if isclose(inertia[k, seed], total_inertia, rel_tol=TIE_TOLERANCE)
                else total_inertia
            ),
            inertia[k, seed],
            int(run.centroids.sizes[run.centroids.sizes > 0].min()),
            int(run.centroids.sizes.max()),
            seed
            == min(
                (inertia[k, candidate_seed], candidate_seed) for candidate_seed in seeds
            )[1],
        )
        for (k, seed), run in runs.items()
        if run.centroids.sizes.any()
    ]
    return spark.createDataFrame(
        report_rows,
        "k int, seed int, n_users bigint, total_inertia double, inertia double, "
        "smallest bigint, largest bigint, is_best boolean",
    )


def approx_cluster_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = 0.2,
    at_least: int = 1000,
) -> DataFrame:
    """Fit centroids on a random ``share`` of the users, store them as ``sample_centroids``, and assign all users."""
    builder = Build(spark, data_dir, output)
    users_df = builder.space.vectors.withColumn("draw", hash_uniform(SEED, "user_id"))
    min_sample_threshold = (
        users_df.orderBy("draw").limit(at_least).agg(F.max("draw")).scalar()
    )
    sample_df = materialize(
        users_df.filter(
            F.col("draw") <= F.greatest(F.lit(share), min_sample_threshold)
        ).drop("draw")
    )
    centroids = KMeans(replace(builder.space, vectors=sample_df)).best_fit().centroids
    builder.workspace.publish(
        "sample_centroids", build_centroid_table(centroids, builder.space.dimensions)
    )
    return users_df.select(
        "user_id",
        F.size("cells").alias("n_own"),
        nearest_cluster(centroids).alias("cluster_id"),
    )
