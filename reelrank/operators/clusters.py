"""Impute missing ratings and generate recommendations from user clusters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.scoring import score_sort_keys
from reelrank.operators.ratings import RATING_KEYS, compute_mean_ratings
from reelrank.operators.skew import add_global_row_number, top_k_per_group
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store

# Number of extra movies shortlisted per cluster, beyond the number of recommendations requested.
SHORTLIST_MARGIN = 200
# Long ranges of ranking positions are split into chunks of this size to distribute them across tasks.
POSITIONS_PER_ROW = 4096


def cluster_means(ratings: DataFrame, assignment: DataFrame) -> DataFrame:
    """Aggregate the observed ratings per cluster and movie into ``(cluster_id, movie_id, n_ratings, avg_rating)``."""
    return compute_mean_ratings(
        ratings.join(assignment.select("user_id", "cluster_id"), "user_id"),
        "cluster_id",
        "movie_id",
    )


@dataclass(frozen=True)
class FilledRatings:
    """The user-movie rating matrix, with missing ratings imputed from the movie's mean in the user's cluster.

    The matrix covers all users and movies that have ratings. It is represented implicitly by four tables whose size
    scales with the number of observed ratings.
    """

    ratings: DataFrame
    means: DataFrame
    assignment: DataFrame
    cluster_means: DataFrame

    @classmethod
    def load(cls, store: Store) -> "FilledRatings":
        return cls(
            *map(
                store.read, ("ratings", "movie_means", "user_clusters", "cluster_means")
            )
        )

    def at(self, pairs: DataFrame) -> DataFrame:
        """Look up ``cluster_id``, ``rating`` and its ``source`` (own, cluster or none) for each user-movie pair."""
        source = (
            F.when(F.isnotnull("rating"), "own")
            .when(F.isnotnull("avg_rating"), "cluster")
            .otherwise("none")
        )
        return (
            pairs.join(self.assignment, "user_id", "left")
            .join(self.ratings, RATING_KEYS, "left")
            .join(self.cluster_means, ["cluster_id", "movie_id"], "left")
            .select(
                *RATING_KEYS,
                "cluster_id",
                F.coalesce("rating", "avg_rating").alias("rating"),
                source.alias("source")
            )
        )

    def of_user(self, user_id: int) -> DataFrame:
        """Return one user's cells ordered by movie, including missing ones. Empty for a user without ratings."""
        is_user = F.col("user_id") == user_id
        user_view = FilledRatings(
            self.ratings.filter(is_user),
            self.means,
            self.assignment.filter(is_user),
            self.cluster_means,
        )
        movies = self.means.filter(user_view.assignment.exists()).select("movie_id")
        return user_view.at(
            movies.withColumn("user_id", F.lit(user_id).cast("bigint"))
        ).orderBy("movie_id")

    def summary(self) -> DataFrame:
        """Return each user's counts of observed, imputed and missing cells, and the mean of the non-missing ones.

        A user's matrix row is the cluster's row overridden by the user's own ratings, so per-cluster totals suffice.
        """
        cluster_totals = self.cluster_means.groupBy("cluster_id").agg(
            F.count("*").alias("n_cells"), F.sum("avg_rating").alias("cell_sum")
        )
        user_totals = (
            self.ratings.join(self.assignment, "user_id")
            .join(self.cluster_means, ["cluster_id", "movie_id"])
            .groupBy("user_id", "cluster_id")
            .agg(
                F.count("*").alias("n_own"),
                F.sum(F.col("rating") - F.col("avg_rating")).alias("own_shift"),
            )
        )
        return user_totals.join(cluster_totals, "cluster_id").select(
            "user_id",
            "cluster_id",
            "n_own",
            (F.col("n_cells") - F.col("n_own")).alias("n_filled"),
            (self.means.agg(F.count("*")).scalar() - F.col("n_cells")).alias(
                "n_missing"
            ),
            ((F.col("cell_sum") + F.col("own_shift")) / F.col("n_cells")).alias(
                "mean_rating"
            ),
        )

    def recommend(
        self, movies: DataFrame, n: int = 10, margin: int = SHORTLIST_MARGIN
    ) -> DataFrame:
        """Return each user's top ``n`` unrated catalog movies, scored by overall mean plus cluster mean.

        All users in a cluster share one ranking, so each user gets its highest-ranked movies that they have not rated.
        Users who have rated more than ``margin`` shortlisted movies fall back to a deeper search, bounded by their
        number of ratings.
        """
        sort_keys = score_sort_keys("score", "movie_id", decimals=9)
        scored = (
            self.cluster_means.select(
                "cluster_id", "movie_id", F.col("avg_rating").alias("cluster_rating")
            )
            .join(self.means.select("movie_id", "avg_rating"), "movie_id")
            .join(movies.select("movie_id"), "movie_id")
            .withColumn("score", F.col("avg_rating") + F.col("cluster_rating"))
        )
        shortlist = materialize(
            top_k_per_group(
                scored, ["cluster_id"], sort_keys, n + margin
            ).withColumnRenamed("rank", "place")
        )
        members = self.assignment.select("user_id", "cluster_id")
        rated_positions = (
            self.ratings.join(shortlist, "movie_id")
            .groupBy("user_id", "cluster_id")
            .agg(F.collect_list("place").alias("rated"))
        )
        users = materialize(
            members.join(rated_positions, ["user_id", "cluster_id"], "left").withColumn(
                "rated", F.coalesce("rated", F.array())
            )
        )
        needs_fallback = F.size("rated") > margin
        unrated_positions = F.slice(
            F.array_except(F.sequence(F.lit(1), n + F.size("rated")), "rated"), 1, n
        )
        from_shortlist = (
            users.filter(~needs_fallback)
            .select(
                "user_id",
                "cluster_id",
                F.posexplode(unrated_positions).alias("before", "place"),
            )
            .withColumn("rank", F.col("before") + 1)
            .join(shortlist, ["cluster_id", "place"])
        )
        columns = [*RATING_KEYS, "rank", "avg_rating", "cluster_rating", "score"]
        if users.filter(needs_fallback).isEmpty():
            return from_shortlist.select(columns)
        unrated = self._leading_unrated(
            scored, users.filter(needs_fallback).drop("rated"), n
        )
        return from_shortlist.select(columns).union(
            top_k_per_group(unrated, ["user_id"], sort_keys, n).select(columns)
        )

    def _leading_unrated(
        self, scored: DataFrame, users: DataFrame, n: int
    ) -> DataFrame:
        """Return each user's unrated movies among their cluster's top ``n + k``, where ``k`` is their rating count."""
        by_score = score_sort_keys("score", "movie_id", decimals=9)[0]
        ranking, _ = add_global_row_number(
            scored.withColumn("order", by_score),
            ["cluster_id", "order", "movie_id"],
            "place",
        )
        rating_counts = (
            self.ratings.join(users, "user_id").groupBy("user_id", "cluster_id").count()
        )
        positions = (
            rating_counts.join(
                ranking.groupBy("cluster_id").agg(F.min("place").alias("top")),
                "cluster_id",
            )
            .withColumn("last", F.col("top") + F.col("count") + n - 1)
            .withColumn(
                "first", F.explode(F.sequence("top", "last", F.lit(POSITIONS_PER_ROW)))
            )
            .repartition("user_id", "first")
            .withColumn(
                "place",
                F.explode(
                    F.sequence(
                        "first", F.least("last", F.col("first") + POSITIONS_PER_ROW - 1)
                    )
                ),
            )
        )
        return positions.join(ranking, ["cluster_id", "place"]).join(
            self.ratings, RATING_KEYS, "left_anti"
        )
