"""Deduplicate the raw rating history to one rating per user and movie, and compute aggregates from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import is_finite
from reelrank.functions.scoring import hash_uniform
from reelrank.operators.skew import (
    global_top_k,
    prepare_for_skew_join,
    lookup_join,
    add_global_row_number,
    shuffle_within_groups,
)

RATING_KEYS = ["user_id", "movie_id"]
N_MOST_RATED = 1000
HOLDOUT_SEED = 20
HOLDOUT_ONE_IN = 5


def _is_valid_rating() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & is_finite(F.col("rating"))
    )


def get_valid_ratings(df: DataFrame) -> DataFrame:
    """Return the rows with both ids and a finite rating. The rating's range is not validated."""
    return df.filter(_is_valid_rating()).select(*RATING_KEYS, "rating", "rated_at")


def get_invalid_ratings(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a ``reason`` column."""
    is_missing_id = F.col("user_id").isNull() | F.col("movie_id").isNull()
    return df.filter(~_is_valid_rating()).withColumn(
        "reason", F.when(is_missing_id, "missing_id").otherwise("bad_rating")
    )


def get_latest_ratings(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest valid rating per user and movie. Null timestamps sort earliest; ties go to the highest rating.

    ``extra_aggs`` are additional aggregates over each pair's valid rows.
    """
    latest = F.max(F.struct("rated_at", "rating"))
    return (
        get_valid_ratings(df)
        .groupBy(RATING_KEYS)
        .agg(
            latest.rating.alias("rating"),
            latest.rated_at.alias("rated_at"),
            *extra_aggs
        )
    )


def get_superseded_ratings(df: DataFrame, current: DataFrame) -> DataFrame:
    """Return the valid rows that a current rating supersedes or duplicates; ``n_rows`` counts identical rows.

    ``current`` must include each pair's ``n_rows``, so that only pairs with multiple rows are checked.
    """
    latest = current.filter("n_rows > 1").select(
        *RATING_KEYS, F.struct("rated_at", "rating").alias("winner")
    )
    is_latest = F.struct("rated_at", "rating") == F.col("winner")
    versions = get_valid_ratings(df).groupBy(*RATING_KEYS, "rating", "rated_at").count()
    return (
        versions.join(latest, RATING_KEYS)
        .withColumn("reason", F.when(is_latest, "copy").otherwise("superseded"))
        .withColumn("n_rows", F.col("count") - is_latest.cast("int"))
        .filter("n_rows > 0")
        .drop("winner", "count")
    )


def get_rating_changes(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events to upsert, which are new or supersede a stored rating, with the ``old_rating`` they replace."""
    existing = stored.select(*RATING_KEYS, F.struct("rated_at", "rating").alias("old"))
    return (
        lookup_join(get_latest_ratings(events), existing, RATING_KEYS)
        .filter(F.col("old").isNull() | (F.struct("rated_at", "rating") > F.col("old")))
        .select(
            *RATING_KEYS, "rating", "rated_at", F.col("old.rating").alias("old_rating")
        )
    )


def get_new_pair_ratings(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return a leakage-free test set: the latest ``events`` rating, as ``actual``, of each pair not in ``ratings``."""
    return (
        get_latest_ratings(events)
        .join(ratings, RATING_KEYS, "left_anti")
        .select(*RATING_KEYS, F.col("rating").alias("actual"))
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate ``(user_id, movie_id)`` pairs, dropping those with a null id."""
    return pairs.select(RATING_KEYS).dropna().distinct()


def compute_mean_ratings(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_ratings`` and ``avg_rating`` per group."""
    return ratings.groupBy(*group_cols).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def movie_means(ratings: DataFrame) -> DataFrame:
    return compute_mean_ratings(ratings, "movie_id")


def genre_means(means: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the movie means, grouped by the full ``genres`` string."""
    return (
        means.join(movies.filter("genres is not null"), "movie_id")
        .groupBy("genres")
        .agg(
            F.count("*").alias("n_movies"),
            F.avg("avg_rating").alias("avg_rating_per_genre"),
        )
    )


def get_most_rated(means: DataFrame, n: int = N_MOST_RATED) -> DataFrame:
    """Return the ``n`` movies with the most ratings, breaking ties by lowest id."""
    return global_top_k(means, [-F.col("n_ratings"), F.col("movie_id")], n).select(
        "movie_id", "rank", "n_ratings"
    )


def compute_modal_ratings(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count as ``n_train`` and mode as ``baseline``, breaking ties by lowest rating."""
    return (
        ratings.groupBy("user_id", "rating")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_train"),
            F.min(F.struct(-F.col("count"), "rating")).rating.alias("baseline"),
        )
    )


def encode_rating_labels(ratings: DataFrame) -> DataFrame:
    """Encode each user's distinct ratings as an ascending, zero-based ``label``, and add ``n_classes``.

    Ratings can have high cardinality, so this uses a global row number rather than a per-user window.
    """
    classes, _ = add_global_row_number(
        ratings.select("user_id", "rating").distinct(), ["user_id", "rating"], "number"
    )
    user_offsets = classes.groupBy("user_id").agg(
        F.min("number").alias("lowest"), F.count("*").alias("n_classes")
    )
    return classes.join(prepare_for_skew_join(user_offsets), "user_id").selectExpr(
        "user_id",
        "rating",
        "int(number - lowest) as label",
        "int(n_classes) as n_classes",
    )


def assign_train_test_split(
    ratings: DataFrame, test_one_in: int = HOLDOUT_ONE_IN, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Mark exactly ``n_test = ceil(n / test_one_in)`` of a user's ``n`` ratings as ``test`` and the rest as ``train``.

    Sampling hashes the seed and the rating key, so the split is independent of row order and of other users.
    """
    return (
        shuffle_within_groups(
            ratings, "user_id", hash_uniform(seed, *RATING_KEYS), tie_break="movie_id"
        )
        .withColumn("n_test", F.ceil(F.col("group_size") / test_one_in))
        .withColumn(
            "split",
            F.when(F.col("place") <= F.col("n_test"), "test").otherwise("train"),
        )
        .drop("place", "group_size")
    )
