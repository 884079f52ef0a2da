"""Jobs that extract numeric features from titles and genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scoring import idf
from reelrank.operators.features import GENRE_PREFIX, mean_tfidf, explode_genres, tfidf
from reelrank.operators.index import TextIndex
from reelrank.operators.skew import add_global_row_number
from reelrank.plans.build import Build
from reelrank.sources.store import Workspace
from reelrank.sources.tables import read_table


def tfidf_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the TF-IDF weight of each term of each title in the stored index."""
    return tfidf(Build(spark, data_dir, output).index).drop("tf")


def term_mean_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's imputation value (mean TF-IDF) and whether imputing yields a constant, uninformative feature."""
    index = TextIndex.of(read_table(spark, data_dir, "movies"))
    n_records = index.totals.n_records
    term_stats_df = index.postings.groupBy("term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("total_tf"),
        (F.min("tf") == F.max("tf")).alias("same_tf"),
    )
    is_constant = F.col("same_tf") | (F.col("df") == n_records)
    return term_stats_df.select(
        "term",
        "df",
        mean_tfidf(n_records).alias("mean_tfidf"),
        is_constant.alias("is_constant"),
    )


def tfidf_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one sparse TF-IDF vector per movie, and store the term positions as ``tfidf_columns``.

    ``filled_sum`` is the row sum with absent terms imputed. It is computed as the sum of all fill values,
    adjusted for the terms that are present.
    """
    index = TextIndex.of(read_table(spark, data_dir, "movies"))
    n_records = index.totals.n_records
    indexed_terms_df, _ = add_global_row_number(index.terms, ["term"], "position")
    columns_df = Workspace(spark, output).publish(
        "tfidf_columns",
        indexed_terms_df.select(
            "position", "term", "df", mean_tfidf(n_records).alias("fill_value")
        ),
    )
    entries_df = index.postings.join(columns_df, "term").select(
        "movie_id",
        F.struct("position", (F.col("tf") * idf(n_records)).alias("weight")).alias(
            "cell"
        ),
        "fill_value",
    )
    fill_value_sum = columns_df.agg(F.zeroifnull(F.sum("fill_value"))).scalar()
    return (
        entries_df.unionByName(
            index.documents.select("movie_id"), allowMissingColumns=True
        )
        .groupBy("movie_id")
        .agg(
            F.expr("sort_array(collect_list(cell)) as cells"),
            F.expr("sum(cell.weight - fill_value) as shift"),
        )
        .select(
            "movie_id",
            F.col("cells.position").alias("positions"),
            F.col("cells.weight").alias("weights"),
            (fill_value_sum + F.zeroifnull("shift")).alias("filled_sum"),
        )
    )


def genre_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each movie's genres as a multi-hot array in genre order, and return one row per movie and genre."""
    movies_df = read_table(spark, data_dir, "movies")
    genres_df, n_genres = add_global_row_number(
        explode_genres(movies_df).select("genre").distinct(), ["genre"], "position"
    )
    columns_df = genres_df.select(
        "genre",
        F.concat(F.lit(GENRE_PREFIX), "genre").alias("feature"),
        F.col("position").cast("int"),
    )
    flags_expr = f"transform(array_repeat(0, {n_genres}), (zero, position) -> int(array_contains(own, position))) as flags"
    encoded_df = (
        explode_genres(movies_df)
        .join(columns_df, "genre")
        .unionByName(movies_df.select("movie_id"), allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(F.collect_list("position").alias("own"))
        .selectExpr("movie_id", flags_expr)
    )
    stored_df = Workspace(spark, output).publish(
        "genre_flags", encoded_df, columns=columns_df
    )
    return (
        stored_df.selectExpr("movie_id", "posexplode(flags) as (position, flag)")
        .join(columns_df, "position")
        .select("movie_id", "feature", "position", "flag")
    )


def item_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the term and genre features shared by all per-user models."""
    return Build(spark, data_dir, output).features
