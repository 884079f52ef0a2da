"""Reports on search requests and their rankings."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scoring import sum_signals
from reelrank.functions.text import array_size_or_zero, tokenize
from reelrank.operators.index import TextIndex
from reelrank.operators.ranking import SIGNALS_BY_TIER, Tastes, rank_in_tier
from reelrank.operators.requests import parse_requests, filter_valid_requests
from reelrank.operators.retrieval import (
    MAX_HITS,
    Matcher,
    estimate_hit_counts,
    word_set_key,
)
from reelrank.operators.skew import prepare_for_skew_join
from reelrank.plans.build import Build
from reelrank.plans.search import PAGE_SIZE, run_search
from reelrank.session import run_concurrently
from reelrank.sources.tables import read_table

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request's user id is valid, and how many tokens its query has."""
    return parse_requests(read_table(spark, data_dir, "search_requests")).select(
        "request_id",
        "user_id",
        F.isnotnull("user_id").alias("valid"),
        array_size_or_zero("words").alias("n_tokens"),
    )


def request_hit_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the exact number of titles matching each request, before and after the ``MAX_HITS`` limit."""
    builder = Build(spark, data_dir, output)
    index, requests_df = run_concurrently(
        spark, lambda: builder.index, lambda: builder.requests
    )
    return (
        requests_df.join(
            prepare_for_skew_join(Matcher.of(index, requests_df).hit_counts()),
            "query_key",
            "left",
        )
        .select("request_id", F.zeroifnull("total_hits").alias("total_hits"))
        .withColumn("returned_hits", F.least("total_hits", F.lit(MAX_HITS)))
    )


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's hit count at a cost independent of the document frequency of its terms."""
    builder = Build(spark, data_dir)
    index, requests_df = run_concurrently(
        spark, lambda: TextIndex.of(builder.movies), lambda: builder.requests
    )
    requests_df = requests_df.withColumn("query_key", word_set_key())
    estimates_df = prepare_for_skew_join(estimate_hit_counts(index, requests_df))
    return (
        requests_df.join(estimates_df, "query_key", "left")
        .select("request_id", "n_terms", "est_hits")
        .fillna(0)
    )


def unmatched_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-vocabulary query terms, with how many requests used each and how many of those had no hits."""
    vocabulary_df = (
        read_table(spark, data_dir, "movies")
        .select(F.explode(tokenize("title")).alias("term"))
        .distinct()
    )
    query_counts_df = (
        parse_requests(read_table(spark, data_dir, "search_requests"))
        .groupBy("query_key", "words")
        .count()
    )
    return (
        query_counts_df.selectExpr(
            "query_key", "count", "array_distinct(words) as terms"
        )
        .selectExpr(
            "query_key", "count", "size(terms) as n_terms", "explode(terms) as term"
        )
        .join(prepare_for_skew_join(vocabulary_df), "term", "left_anti")
        .withColumn("empty", F.expr("count(*) over (partition by query_key) = n_terms"))
        .groupBy("term")
        .agg(
            F.sum("count").alias("n_requests"),
            F.expr("sum(if(empty, count, 0)) as n_empty_requests"),
        )
    )


def search_tier_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the rankings of tiers 1 to 3 pairwise, for each request with hits."""
    rank_columns = [rank_in_tier(tier).alias(f"rank_{tier}") for tier in (1, 2, 3)]
    comparison_exprs = [
        f"""struct(
            {from_tier} as from_tier, {to_tier} as to_tier, count(*) as n_hits,
            count_if(greatest(rank_{from_tier}, rank_{to_tier}) <= {PAGE_SIZE}) as top10_shared,
            any(rank_{from_tier} = 1 and rank_{to_tier} = 1) as same_first,
            avg(abs(rank_{from_tier} - rank_{to_tier})) as mean_shift)"""
        for from_tier, to_tier in combinations((1, 2, 3), 2)
    ]
    return (
        _compute_signals(Build(spark, data_dir, output), tier=3)
        .select("request_id", *rank_columns)
        .groupBy("request_id")
        .agg(F.array(*map(F.expr, comparison_exprs)).alias("comparisons"))
        .select("request_id", F.inline("comparisons"))
    )


def search_signal_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each valid request's hits by the most personalised tier 3 signal available for them."""
    builder = Build(spark, data_dir, output)
    count_exprs = {
        "n_hits": "count(*)",
        "n_own": "count(user_rating)",
        "n_cluster": "count(user_rating_after_clustering) - count(user_rating)",
        "n_mean_only": "count(avg_rating) - count(user_rating_after_clustering)",
        "n_text_only": "count(*) - count(avg_rating)",
    }
    aggregates = [F.expr(sql).alias(name) for name, sql in count_exprs.items()]
    coverage_df = (
        _compute_signals(builder, tier=3).groupBy("request_id").agg(*aggregates)
    )
    return (
        filter_valid_requests(builder.requests)
        .join(builder.assignment, "user_id", "left")
        .join(coverage_df, "request_id", "left")
        .select("request_id", "user_id", "cluster_id", *count_exprs)
        .fillna(0, list(count_exprs))
    )


def movie_exposure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count how often each movie is retrieved, and how often it ranks on the first page in tiers 1 and 2."""
    builder = Build(spark, data_dir, output)
    exposure_df = (
        _compute_signals(builder, tier=2)
        .withColumn("rank", rank_in_tier(2))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_hits"),
            F.count_if(F.col("text_rank") <= PAGE_SIZE).alias("n_text_top10"),
            F.count_if(F.col("rank") <= PAGE_SIZE).alias("n_personal_top10"),
            F.min("rank").alias("best_rank"),
        )
    )
    all_movies_df = builder.movies.select("movie_id").join(
        exposure_df, "movie_id", "left"
    )
    return all_movies_df.fillna(0, ["n_hits", "n_text_top10", "n_personal_top10"])


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate percentiles of each tier 2 signal, to show which one dominates their unweighted sum."""
    probabilities = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    summary_exprs = [
        f"""struct('{name}' as component, count({name}) as n_values,
            percentile_approx({name}, array({probabilities}), {PERCENTILE_ACCURACY}) as estimates)"""
        for name in (*SIGNALS_BY_TIER[2], "final_score")
    ]
    return (
        _compute_signals(Build(spark, data_dir, output), tier=2)
        .withColumn("final_score", sum_signals(*SIGNALS_BY_TIER[2]))
        .agg(F.array(*map(F.expr, summary_exprs)).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "component",
            "n_values",
            F.posexplode("estimates").alias("place", "estimate"),
        )
        .select(
            "component",
            F.lit(list(PERCENTILES))[F.col("place")].alias("pct"),
            "n_values",
            "estimate",
        )
    )


def _compute_signals(builder: Build, tier: int) -> DataFrame:
    search, preferences = run_concurrently(
        builder.spark,
        lambda: run_search(builder, tier),
        lambda: (
            Tastes.clustered(builder.filled)
            if tier == 3
            else Tastes(builder.ratings, builder.means)
        ),
    )
    return search.signals(tier, preferences)
