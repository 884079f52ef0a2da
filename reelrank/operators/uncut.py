"""Rank tier 2 first pages over all matches, not just the top 1,000 by text score.

Movies that a user has not rated are ranked by text score plus mean rating, which is the same for all users.
Rated movies are searched in a per-user index. Both are top-k searches with a prior, so a request is never
scored against all of its matches, however many ratings its user has.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.scoring import score_sort_keys, sum_signals
from reelrank.functions.text import digest
from reelrank.operators.index import TextIndex, term_counts
from reelrank.operators.ranking import Tastes
from reelrank.operators.ratings import RATING_KEYS
from reelrank.operators.retrieval import Matcher, weight_query_terms
from reelrank.operators.skew import (
    salted_fan_out_join,
    semi_join,
    prepare_for_skew_join,
    add_global_row_number,
    repartition_if_large,
    top_k_per_group,
)
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize

_QUERY_USER_KEY = ["query_key", "user_id"]


def rank_all_matches(
    index: TextIndex, requests: DataFrame, tastes: Tastes, size: int
) -> DataFrame:
    """Return the top ``size`` matches per valid request. ``beyond_cut`` flags those outside its top text hits."""
    spark = requests.sparkSession
    matcher, query_users, ratings = run_concurrently(
        spark,
        lambda: Matcher.of(index, requests),
        lambda: materialize(requests.select(_QUERY_USER_KEY).distinct()),
        lambda: add_global_row_number(
            semi_join(tastes.ratings, requests, "user_id"), RATING_KEYS, "rating_no"
        )[0],
    )
    unrated, rated, hits = run_concurrently(
        spark,
        lambda: _top_unrated_matches(
            index, requests, matcher, query_users, ratings, tastes.means, size
        ),
        lambda: materialize(
            _top_rated_matches(
                index,
                weight_query_terms(index, requests),
                query_users,
                ratings,
                tastes.means,
                size,
            )
        ),
        lambda: materialize(
            matcher.top_hits().selectExpr("query_key", "movie_id", "true as is_hit")
        ),
    )
    candidates = (
        rated.unionByName(unrated, allowMissingColumns=True)
        .join(tastes.means, "movie_id", "left")
        .withColumn("final_score", sum_signals("bm25_score", "avg_rating", "rating"))
    )
    return (
        top_k_per_group(
            candidates,
            _QUERY_USER_KEY,
            score_sort_keys("final_score", "movie_id"),
            size,
        )
        .join(
            repartition_if_large(hits, hits.count(), "query_key", "movie_id"),
            ["query_key", "movie_id"],
            "left",
        )
        .join(requests, _QUERY_USER_KEY)
        .selectExpr(
            "request_id",
            "movie_id",
            "rank",
            "bm25_score",
            "final_score",
            "is_hit is null as beyond_cut",
        )
    )


def _top_unrated_matches(
    index: TextIndex,
    requests: DataFrame,
    matcher: Matcher,
    query_users: DataFrame,
    ratings: DataFrame,
    means: DataFrame,
    size: int,
) -> DataFrame:
    """Return the unrated matches that could appear on the first page.

    A user's own rating can only demote a top match if it is negative. Only the (query, user) pairs left with too
    few candidates after such demotions are retried with a greater search depth.
    """
    depth = size
    priors = means.selectExpr("movie_id", "avg_rating as prior")
    results = []
    while True:
        top_hits = materialize(matcher.top_hits(depth, priors).drop("rank"))
        candidates = salted_fan_out_join(
            query_users, top_hits, "query_key", asker_id="user_id"
        )
        demoted_counts = (
            candidates.join(ratings.filter("rating < 0"), RATING_KEYS)
            .groupBy(_QUERY_USER_KEY)
            .count()
        )
        query_users = materialize(
            demoted_counts.filter(F.col("count") > depth - size).select(_QUERY_USER_KEY)
        )
        results.append(candidates.join(query_users, _QUERY_USER_KEY, "left_anti"))
        if query_users.isEmpty():
            return reduce(DataFrame.union, results).join(
                ratings, RATING_KEYS, "left_anti"
            )
        depth = 4 * depth
        matcher = Matcher.of(index, semi_join(requests, query_users, "query_key"))


def _top_rated_matches(
    index: TextIndex,
    terms: DataFrame,
    query_users: DataFrame,
    ratings: DataFrame,
    means: DataFrame,
    size: int,
) -> DataFrame:
    """Return the top matches among the user's rated movies for each (query, user) pair.

    Each rating is indexed as a document whose terms are prefixed with the user id.
    """
    user_term = F.concat_ws(" ", "user_id", "term")
    rated_postings = semi_join(index.postings, terms, "term").join(ratings, "movie_id")
    postings = materialize(
        rated_postings.select(user_term.alias("term"), "rating_no", "tf", "dl")
    )
    documents = postings.select("rating_no", "dl").distinct()
    corpus = index.corpus.withColumns(
        dict.fromkeys(["n_docs", "sum_df"], F.lit(postings.count()))
    )
    user_index = TextIndex(
        "rating_no",
        documents,
        postings,
        prepare_for_skew_join(term_counts(postings)),
        corpus,
    )

    query_users = query_users.withColumn(
        "own_key", digest(F.concat_ws(" ", F.hex("query_key"), "user_id"))
    )
    user_query_terms = (
        query_users.join(prepare_for_skew_join(terms), "query_key")
        .select(F.col("own_key").alias("query_key"), user_term.alias("term"), "weight")
        .join(user_index.terms, "term")
    )
    priors = ratings.join(means, "movie_id").selectExpr(
        "rating_no", "avg_rating + rating as prior"
    )
    top_hits = (
        Matcher(user_index, user_query_terms)
        .top_hits(size, priors)
        .withColumnRenamed("query_key", "own_key")
    )
    rated = top_hits.join(query_users, "own_key").join(
        ratings.drop("user_id"), "rating_no"
    )
    return rated.select(*_QUERY_USER_KEY, "movie_id", "bm25_score", "rating")
