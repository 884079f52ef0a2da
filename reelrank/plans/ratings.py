"""Jobs that clean, merge, aggregate and split the ratings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.parsing import is_finite
from reelrank.operators.merged_ratings import merge_events
from reelrank.operators.ratings import (
    N_MOST_RATED,
    RATING_KEYS,
    get_latest_ratings,
    genre_means,
    assign_train_test_split,
    encode_rating_labels,
    get_most_rated,
    movie_means,
    get_superseded_ratings,
    get_invalid_ratings,
    get_valid_ratings,
)
from reelrank.plans.build import Build
from reelrank.plans.live import Live
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store, Workspace
from reelrank.sources.tables import read_table

# Log2 of the sketch sizes; the standard errors are about 0.8% and 1.6%.
YEAR_HLL_LG_CONFIG_K = 14
MOVIE_HLL_LG_CONFIG_K = 12


def ratings_current(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest valid rating per user and movie, and quarantine all other rows with a rejection reason."""
    history_df = read_table(spark, data_dir, "ratings")
    store = Workspace(spark, output).store("checked_ratings")
    extra_aggs = F.count("*").alias("n_rows"), (
        F.min("rating") < F.max("rating")
    ).alias("conflicting")
    latest_df = store.write("ratings", get_latest_ratings(history_df, *extra_aggs))
    quarantine_df = get_superseded_ratings(history_df, latest_df).unionByName(
        get_invalid_ratings(history_df).withColumn("n_rows", F.lit(1))
    )
    _, keys_are_unique = run_concurrently(
        spark,
        lambda: store.write("quarantine", quarantine_df),
        latest_df.groupBy(RATING_KEYS).count().filter("count > 1").isEmpty,
    )
    if not keys_are_unique:
        raise RuntimeError(
            "A user and movie were left with two ratings; nothing was published"
        )
    store.commit()
    return latest_df.drop("rated_at")


def ratings_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ``rating_events`` into the live ratings and report how each user-movie pair changed since the last merge.

    Conflicts are resolved by event time, not arrival time, so late and duplicate events are safe.
    """
    builder = Build(spark, data_dir, output)
    live = Live(builder)
    events_df = builder.table("rating_events")

    def upsert_events(store: Store) -> None:
        run_concurrently(
            spark,
            lambda: merge_events(store, events_df),
            lambda: store.append_once(
                "quarantined_events",
                get_invalid_ratings(events_df),
                builder.stamp("rating_events"),
            ),
        )
        store.link(
            store,
            ratings_before_last_merge="ratings_at_last_merge",
            ratings_at_last_merge="ratings",
        )

    store = live.update(live.hold_ratings, upsert_events)
    return (
        store.read("ratings")
        .select(*RATING_KEYS, "rating")
        .join(
            store.read("ratings_before_last_merge").selectExpr(
                *RATING_KEYS, "rating as old_rating"
            ),
            RATING_KEYS,
            "left",
        )
        .withColumn(
            "outcome",
            F.when(F.isnull("old_rating"), "inserted")
            .when(F.col("old_rating") != F.col("rating"), "updated")
            .otherwise("unchanged"),
        )
    )


def movie_rating_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each movie's mean rating, which every personalised tier adds to the text score."""
    return Build(spark, data_dir, output).means


def genre_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per genre combination, used to impute missing ratings before clustering."""
    return genre_means(
        _compute_movie_means(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def most_rated_movies(
    spark: SparkSession, data_dir: str, n: int = N_MOST_RATED
) -> DataFrame:
    """Return the ``n`` most-rated movies, which serve as the features for clustering users."""
    return get_most_rated(_compute_movie_means(spark, data_dir), n)


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with data quality metrics for the rating history and the size of the user-movie matrix."""
    history_df = read_table(spark, data_dir, "ratings")
    pairs_df = materialize(
        get_valid_ratings(history_df)
        .groupBy(RATING_KEYS)
        .agg(
            (F.count("*") > 1).alias("repeated"),
            (F.min("rating") < F.max("rating")).alias("conflicting"),
        )
    )
    movie_flags_df = (
        pairs_df.selectExpr("movie_id", "true as rated", "false as listed")
        .union(
            read_table(spark, data_dir, "movies").selectExpr(
                "movie_id", "false", "true"
            )
        )
        .groupBy("movie_id")
        .agg(F.max("rated").alias("rated"), F.max("listed").alias("listed"))
    )

    def build_stats_subquery(df: DataFrame, *agg_exprs: str) -> Column:
        return df.selectExpr(f"struct({', '.join(agg_exprs)})").scalar()

    pair_stats = build_stats_subquery(
        pairs_df,
        "count(*) n_pairs",
        "count_if(repeated) n_repeated_pairs",
        "count_if(conflicting) n_conflicting_pairs",
    )
    user_stats = build_stats_subquery(pairs_df, "count(distinct user_id) n_users")
    movie_stats = build_stats_subquery(
        movie_flags_df,
        "count_if(rated) n_movies",
        "count_if(not listed) n_uncatalogued",
        "count_if(not rated) n_unrated",
    )
    return (
        history_df.agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_finite(F.col("rating"))).alias("n_unusable"),
        )
        .withColumns({"pairs": pair_stats, "users": user_stats, "movies": movie_stats})
        .select("n_rows", "n_unusable", "pairs.*", "users.*", "movies.*")
        .withColumn(
            "n_empty_cells", F.col("n_users") * F.col("n_movies") - F.col("n_pairs")
        )
    )


def rating_label_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each rating as a per-user class label, and write the lookup table for decoding as ``label_codes``."""
    builder = Build(spark, data_dir, output)
    label_codes_df = builder.workspace.publish(
        "label_codes", encode_rating_labels(builder.ratings)
    )
    return builder.ratings.join(label_codes_df, ["user_id", "rating"]).select(
        *RATING_KEYS, "rating", "label", "n_classes"
    )


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out a reproducible random 20% of each user's ratings as the test set."""
    return assign_train_test_split(
        Build(spark, data_dir, output).ratings.drop("rated_at")
    )


def approx_matrix_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct counts of users, movies and user-movie pairs by year, in one scan.

    Theta sketches keep the smallest hashes, so neither row order nor duplicates affect them. Rows with a null
    timestamp are counted in every year.
    """
    keys_by_measure = {
        "est_users": "user_id",
        "est_movies": "movie_id",
        "est_pairs": F.xxhash64(*RATING_KEYS),
    }
    sketches = [
        F.theta_sketch_agg(key, YEAR_HLL_LG_CONFIG_K).alias(name)
        for name, key in keys_by_measure.items()
    ]
    cumulative_window = Window.partitionBy("measure").orderBy("rating_year")
    estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", YEAR_HLL_LG_CONFIG_K).over(cumulative_window)
    )
    return (
        get_valid_ratings(read_table(spark, data_dir, "ratings"))
        .groupBy(F.year("rated_at").alias("rating_year"))
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot(["rating_year", "rows"], list(keys_by_measure), "measure", "sketch")
        .withColumns(
            {"n_rows": F.sum("rows").over(cumulative_window), "estimate": estimate}
        )
        .filter("rating_year is not null")
        .groupBy("rating_year", "n_rows")
        .pivot("measure", list(keys_by_measure))
        .max("estimate")
    )


def approx_most_rated(
    spark: SparkSession, data_dir: str, n: int = N_MOST_RATED
) -> DataFrame:
    """Estimate the most-rated movies from HLL sketches of their users, avoiding a shuffle by user and movie."""
    approx_user_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", MOVIE_HLL_LG_CONFIG_K)
    )
    counts_df = (
        get_valid_ratings(read_table(spark, data_dir, "ratings"))
        .groupBy("movie_id")
        .agg(approx_user_count.alias("n_ratings"))
    )
    return get_most_rated(counts_df, n).selectExpr(
        "rank", "movie_id", "n_ratings as est_ratings"
    )


def _compute_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_means(get_latest_ratings(read_table(spark, data_dir, "ratings")))
