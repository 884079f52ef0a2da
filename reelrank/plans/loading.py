"""Jobs that ingest CSV files.

Each job reads the raw line tables in ``data_dir``, or the ``movies_csv`` and ``ratings_csv`` directories if given.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.forests import UserForests
from reelrank.operators.records import (
    validate_catalog_lines,
    validate_rating_lines,
    count_outcomes,
)
from reelrank.plans.build import CsvArtefactBuilder
from reelrank.session import run_concurrently


def catalog_csv_load(
    spark: SparkSession,
    data_dir: str | None,
    output: str | None = None,
    movies_csv: str | None = None,
) -> DataFrame:
    """Store the catalog as a typed table, quarantining invalid and duplicate records."""
    return CsvArtefactBuilder(spark, data_dir, output, movies_csv=movies_csv).movies


def ratings_csv_load(
    spark: SparkSession,
    data_dir: str | None,
    output: str | None = None,
    ratings_csv: str | None = None,
) -> DataFrame:
    """Store the last valid rating per user and movie, quarantining all other records."""
    return CsvArtefactBuilder(
        spark, data_dir, output, ratings_csv=ratings_csv
    ).ratings.drop("rated_at")


def csv_reject_report(
    spark: SparkSession,
    data_dir: str | None,
    movies_csv: str | None = None,
    ratings_csv: str | None = None,
) -> DataFrame:
    """Count all input lines by file and validation outcome."""
    builder = CsvArtefactBuilder(spark, data_dir, None, movies_csv, ratings_csv)
    movie_outcomes_df, rating_outcomes_df = run_concurrently(
        spark,
        lambda: count_outcomes(validate_catalog_lines(builder.table("movie_lines"))),
        lambda: count_outcomes(validate_rating_lines(builder.table("rating_lines"))),
    )
    return movie_outcomes_df.selectExpr("'movies' as source", "*").union(
        rating_outcomes_df.selectExpr("'ratings'", "*")
    )


def index_from_csv(
    spark: SparkSession,
    data_dir: str | None,
    output: str | None = None,
    movies_csv: str | None = None,
) -> DataFrame:
    """Index a CSV catalog and return its documents, each with the document frequency of its rarest term."""
    index = CsvArtefactBuilder(spark, data_dir, output, movies_csv=movies_csv).index
    min_doc_freq_df = (
        index.term_vectors().groupBy("movie_id").agg(F.min("df").alias("min_df"))
    )
    return index.documents.select("movie_id", "title", "genres", "dl", "n_terms").join(
        min_doc_freq_df, "movie_id", "left"
    )


def full_rebuild(
    spark: SparkSession,
    data_dir: str | None,
    output: str | None = None,
    movies_csv: str | None = None,
    ratings_csv: str | None = None,
) -> DataFrame:
    """Build the artefacts for all four search tiers from CSV input, and return their row counts."""
    builder = CsvArtefactBuilder(spark, data_dir, output, movies_csv, ratings_csv)
    run_concurrently(
        spark, lambda: builder.prepare(tier=4), lambda: builder.genre_means
    )
    artefacts = {
        "catalog": builder.movies,
        "ratings": builder.ratings,
        "postings": builder.index.postings,
        "terms": builder.index.terms,
        "movie_means": builder.means,
        "genre_means": builder.genre_means,
        "user_clusters": builder.filled_store().read("user_clusters"),
        "user_forests": UserForests.load(builder.forests_store()).users(),
    }
    count_dfs = (
        df.selectExpr(f"'{name}' as artefact", "count(*) as n_items")
        for name, df in artefacts.items()
    )
    return reduce(DataFrame.union, count_dfs)
