"""The user-by-movie rating matrix: sparse for clustering, and dense or wide on request.

A missing rating is imputed with the mean of the movie's genre combination. That value depends only on the movie,
and shifting every user by the same vector preserves distances. Users are therefore stored as *residuals* (rating
minus fill value), which are zero for missing ratings, so the full user-by-movie matrix is never materialized.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ratings import (
    N_MOST_RATED,
    RATING_KEYS,
    genre_means,
    get_most_rated,
)
from reelrank.operators.skew import global_top_k, semi_join, prepare_for_skew_join
from reelrank.session import task_count
from reelrank.sources.scratch import materialize


@dataclass(frozen=True)
class TasteSpace:
    """The feature space: up to ``width`` ``dimensions`` from ``select_clustering_dimensions``, and all user ``vectors``."""

    dimensions: DataFrame
    vectors: DataFrame
    width: int

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        means: DataFrame,
        movies: DataFrame,
        width: int = N_MOST_RATED,
    ) -> "TasteSpace":
        dimensions = materialize(select_clustering_dimensions(means, movies, width))
        return cls(
            dimensions, materialize(build_residual_vectors(ratings, dimensions)), width
        )


def compute_fill_values(means: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, fill_value)`` for every movie whose genre combination has at least one rated movie."""
    return movies.join(
        prepare_for_skew_join(genre_means(means, movies)), "genres"
    ).select("movie_id", F.col("avg_rating_per_genre").alias("fill_value"))


def select_clustering_dimensions(
    means: DataFrame, movies: DataFrame, n: int = N_MOST_RATED
) -> DataFrame:
    """Return ``(position, movie_id, fill_value)`` for those of the ``n`` most-rated movies that have a fill value."""
    top_movies = movies.join(F.broadcast(get_most_rated(means, n)), "movie_id").join(
        genre_means(means, movies), "genres"
    )
    imputable = top_movies.selectExpr(
        "rank as popularity", "movie_id", "avg_rating_per_genre as fill_value"
    )
    return global_top_k(imputable, [F.col("popularity")], n).selectExpr(
        "rank - 1 as position", "movie_id", "fill_value"
    )


def build_residual_vectors(ratings: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Return ``(user_id, cells)`` for every user, with at most one cell per dimension however active the user is."""
    cell = F.struct(
        "position", (F.col("rating") - F.col("fill_value")).alias("residual")
    )
    return (
        ratings.join(F.broadcast(dimensions), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.isnotnull("position"), cell))).alias(
                "cells"
            )
        )
    )


def build_dense_rows(ratings: DataFrame, columns: DataFrame) -> DataFrame:
    """Return ``(user_id, cells, n_own)``, where each cell is the user's rating or, if missing, the column's fill value.

    ``columns`` is a top-N list of ``(position, movie_id, fill_value)``.
    """
    fill_values = columns.agg(
        F.sort_array(F.collect_list(F.struct("position", "fill_value"))).fill_value
    ).scalar()
    rating_map = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("position"), F.struct("position", "rating")))
    )
    return (
        ratings.join(F.broadcast(columns), "movie_id", "left")
        .groupBy("user_id")
        .agg(rating_map.alias("own"))
        .transform(_repartition_users)
        .withColumn("fills", fill_values)
        .selectExpr(
            "user_id",
            "transform(fills, (fill, position) -> coalesce(try_element_at(own, position), fill)) as cells",
            "size(own) as n_own",
        )
    )


def impute_by_genre(
    pairs: DataFrame, ratings: DataFrame, means: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the actual or imputed rating and its ``source`` for the ``pairs`` whose user and movie both have ratings."""
    rated_movies = prepare_for_skew_join(
        means.select("movie_id").join(
            compute_fill_values(means, movies), "movie_id", "left"
        )
    )
    source = (
        F.when(F.isnotnull("rating"), "own")
        .when(F.isnotnull("fill_value"), "genre")
        .otherwise("none")
    )
    return (
        semi_join(pairs, ratings, "user_id")
        .join(rated_movies, "movie_id")
        .join(ratings, RATING_KEYS, "left")
        .select(
            *RATING_KEYS,
            F.coalesce("rating", "fill_value").alias("rating"),
            source.alias("source"),
        )
    )


def pivot_ratings(ratings: DataFrame, movie_ids: list[int]) -> DataFrame:
    """Pivot to one row per user and one column per listed movie, named by its id and holding the rating or null.

    Each user's few ratings are shuffled as one small map rather than as a wide row of mostly null aggregates.
    """
    movie_filter = f"movie_id in ({', '.join(map(str, movie_ids)) or 'null'})"
    rating_map = F.expr(
        f"map_from_entries(collect_list(struct(movie_id, rating)) filter (where {movie_filter})) as own"
    )
    rating_exprs = [
        f"try_element_at(own, {movie_id}L) as `{movie_id}`" for movie_id in movie_ids
    ]
    users = ratings.groupBy("user_id").agg(rating_map).transform(_repartition_users)
    return users.selectExpr("user_id", *rating_exprs)


def unpivot_ratings(wide_df: DataFrame) -> DataFrame:
    """Invert ``pivot_ratings``, keeping null cells, with each partition sorted by user and movie.

    Sorting the wide rows and exploding them in column order avoids sorting the long table. The cells go through
    ``transform`` because Spark's code generation would otherwise try, and fail, to compile them into one method.
    """
    movie_columns = sorted(
        (name for name in wide_df.columns if name != "user_id"), key=int
    )
    id_literals = ", ".join(f"{int(name)}L" for name in movie_columns)
    quoted_columns = ", ".join(f"`{name}`" for name in movie_columns)
    return (
        wide_df.selectExpr(
            "user_id",
            f"transform(array({quoted_columns}), cell -> double(cell)) as cells",
        )
        .sortWithinPartitions("user_id")
        .selectExpr("user_id", "posexplode_outer(cells) as (position, rating)")
        .filter("position is not null")
        .selectExpr(
            "user_id",
            f"cast(array({id_literals}) as array<bigint>)[position] as movie_id",
            "rating",
        )
    )


def _repartition_users(users: DataFrame) -> DataFrame:
    """Repartition across all tasks before rows widen. The id is hashed so Spark does not skip the shuffle as redundant."""
    return users.repartition(task_count(users.sparkSession), F.xxhash64("user_id"))
