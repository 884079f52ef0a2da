"""Per-user training sets (rated movies) and prediction sets (all other catalog movies)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.features import GENRE_PREFIX, WORD_PREFIX
from reelrank.operators.ratings import RATING_KEYS
from reelrank.sources.store import Store


def build_movie_vectors(cells: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, features)`` for the whole catalog. The sparse ``features`` map omits imputed values."""
    return (
        cells.select("movie_id", F.struct("feature", "feature_value").alias("entry"))
        .unionByName(movies.select("movie_id"), allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list("entry"))).alias("features")
        )
    )


@dataclass(frozen=True)
class UserDatasets:
    """The datasets of all users, stored as their ``ratings`` and one shared ``movies`` feature table.

    ``layout`` lists every feature with the fill value for movies that lack it.
    """

    ratings: DataFrame
    movies: DataFrame
    layout: DataFrame

    @classmethod
    def load(cls, store: Store) -> "UserDatasets":
        return cls(*map(store.read, ("ratings", "movies", "layout")))

    def of_user(self, user_id: int, split: str) -> DataFrame:
        """Return one user's ``train`` or ``predict`` split as ``(user_id, movie_id, features, label)``."""
        labels = self.ratings.filter(F.col("user_id") == user_id).selectExpr(
            "movie_id", "rating as label"
        )
        if split == "train":
            split_df = labels.join(self.movies, "movie_id", "left")
        elif split == "predict":
            split_df = (
                self.movies.filter(labels.exists())
                .join(labels, "movie_id", "left")
                .filter("label is null")
            )
        else:
            raise ValueError(f"The split is 'train' or 'predict', not {split!r}")
        return split_df.withColumn("user_id", F.lit(user_id).cast("bigint")).select(
            *RATING_KEYS, "features", "label"
        )

    def summary(self) -> DataFrame:
        """Return size statistics per user and split. The prediction split is the catalog minus the rated movies."""
        feature_counts = self.movies.selectExpr(
            "movie_id",
            f"size(filter(map_keys(features), name -> startswith(name, '{WORD_PREFIX}'))) as words",
            f"size(filter(map_keys(features), name -> startswith(name, '{GENRE_PREFIX}'))) as genres",
        )
        totals = F.expr(
            "struct(count(words) as movies, nvl(sum(words), 0) as words, nvl(sum(genres), 0) as genres)"
        )
        return (
            self.ratings.join(feature_counts, "movie_id", "left")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_rated"),
                totals.alias("own"),
                F.avg("rating").alias("mean_rating"),
            )
            .withColumn("catalog", feature_counts.agg(totals).scalar())
            .selectExpr(
                "user_id",
                """stack(2,
                    'train', n_rated, n_rated - own.movies, own.words, own.genres, mean_rating,
                    'predict', catalog.movies - own.movies, 0L,
                        catalog.words - own.words, catalog.genres - own.genres, null
                ) as (split, n_rows, n_featureless, n_word_cells, n_genre_cells, mean_label)""",
            )
        )
