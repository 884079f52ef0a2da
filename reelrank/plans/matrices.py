"""Jobs that pivot ratings into a user-by-movie matrix, with or without imputing missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.matrix import (
    build_dense_rows,
    impute_by_genre,
    select_clustering_dimensions,
    unpivot_ratings,
)
from reelrank.operators.ratings import distinct_pairs, get_most_rated, movie_means
from reelrank.plans.build import Build
from reelrank.sources.store import Workspace


def ratings_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each user's ratings of the most-rated movies, null where missing, and store ``matrix_columns``."""
    builder = Build(spark, data_dir, output)
    most_rated_df = get_most_rated(movie_means(builder.ratings))
    columns_df = builder.workspace.publish(
        "matrix_columns", most_rated_df.selectExpr("rank - 1 as position", "movie_id")
    )
    null_fill_columns_df = columns_df.withColumn(
        "fill_value", F.lit(None).cast("double")
    )
    return build_dense_rows(builder.ratings, null_fill_columns_df).withColumnRenamed(
        "n_own", "n_rated"
    )


def genre_filled_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the user vectors used for clustering in dense form, and store their ``dimensions``."""
    builder = Build(spark, data_dir, output)
    return build_dense_rows(
        builder.ratings,
        builder.workspace.publish(
            "dimensions", select_clustering_dimensions(builder.means, builder.movies)
        ),
    )


def genre_filled_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ratings for ``candidate_pairs``, imputing missing ones with the movie's genre-combination mean."""
    builder = Build(spark, data_dir, output)
    return impute_by_genre(
        distinct_pairs(builder.table("candidate_pairs")),
        builder.ratings,
        builder.means,
        builder.movies,
    )


def store_unpivoted(wide_df: DataFrame, output: str | None = None) -> DataFrame:
    """Unpivot a wide user-by-movie table, store it as ``long_ratings``, and return per-movie counts and sums."""
    long_df = Workspace(wide_df.sparkSession, output).publish(
        "long_ratings", unpivot_ratings(wide_df)
    )
    return long_df.groupBy("movie_id").agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.isnull("rating")).alias("n_missing"),
        F.sum("rating").alias("rating_sum"),
    )
