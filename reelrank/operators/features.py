"""Movie features for the per-user models: TF-IDF weights of title words, and genre flags.

A word missing from a title is imputed with its mean weight over the titles that contain it, rather than zero.
Features are therefore stored as *residuals* from that fill value. This maps missing words back to zero and keeps
the matrix sparse, while a decision tree splits on it exactly as it would on the imputed matrix.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.scoring import idf
from reelrank.functions.text import parse_genres
from reelrank.operators.index import TextIndex
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store

WORD_PREFIX = "Word_"
GENRE_PREFIX = "Genre_"


def tfidf(index: TextIndex, n_records: int | None = None) -> DataFrame:
    """Return ``(key, term, tf, tfidf)``, using raw term counts and unsmoothed inverse document frequency.

    A fixed ``n_records`` keeps the weights comparable as the catalog grows.
    """
    weight = F.col("tf") * idf(n_records or index.totals.n_records)
    return index.term_vectors().select(index.key, "term", "tf", weight.alias("tfidf"))


def mean_tfidf(n_records: int) -> Column:
    """Compute a term's mean TF-IDF weight over the documents that contain it, from ``total_tf`` and ``df``."""
    return F.col("total_tf") / F.col("df") * idf(n_records)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one ``(movie_id, genre)`` row per distinct genre of each movie."""
    return movies.select("movie_id", F.explode(parse_genres("genres")).alias("genre"))


def build_feature_cells(index: TextIndex, movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, feature, feature_value, fill_value, residual)`` for each title word and genre of a movie."""
    n_records = index.totals.n_records
    word_cells = index.postings.join(index.terms, "term").select(
        "movie_id",
        F.concat(F.lit(WORD_PREFIX), "term").alias("feature"),
        (F.col("tf") * idf(n_records)).alias("feature_value"),
        mean_tfidf(n_records).alias("fill_value"),
        # Subtract counts rather than weights to get an exact 0, with no floating-point noise for a tree to split on.
        ((F.col("tf") - F.col("total_tf") / F.col("df")) * idf(n_records) + 0.0).alias(
            "residual"
        ),
    )
    genre_cells = explode_genres(movies).select(
        "movie_id",
        F.concat(F.lit(GENRE_PREFIX), "genre"),
        F.lit(1.0),
        F.lit(0.0),
        F.lit(1.0),
    )
    return word_cells.union(genre_cells)


def build_feature_layout(cells: DataFrame) -> DataFrame:
    """Return each distinct feature with its ``fill_value``."""
    return cells.select("feature", "fill_value").distinct()


@dataclass(frozen=True)
class MovieVectors:
    """Sparse feature vectors for the whole catalog: ``rows`` of ``(movie_id, features)`` with ``n_features`` dimensions.

    ``features`` holds the non-zero ``(feature, value)`` entries in sorted order, so equal vectors are equal lists.
    """

    rows: DataFrame
    n_features: int

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        movies: DataFrame,
        value_column: str = "residual",
        save: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "MovieVectors":
        """Build the vectors. With ``value_column="feature_value"``, missing words are zero instead of mean-imputed."""
        entries = cells.filter(F.col(value_column) != 0).select(
            "movie_id",
            F.struct("feature", F.col(value_column).alias("value")).alias("entry"),
        )
        vectors = (
            entries.unionByName(movies.select("movie_id"), allowMissingColumns=True)
            .groupBy("movie_id")
            .agg(F.sort_array(F.collect_list("entry")).alias("features"))
        )
        count_features = cells.select("feature").distinct().count
        return cls(
            *run_concurrently(cells.sparkSession, lambda: save(vectors), count_features)
        )

    @classmethod
    def load(cls, store: Store) -> "MovieVectors":
        return cls(store.read("vectors"), store.notes["n_features"])
