"""Test the random forest jobs against exact SQL counts, prediction invariants and holdout accuracy."""

from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from reelrank.operators import forests as forest_operators
from reelrank.operators import prediction_lists
from reelrank.operators.forests import ForestSettings, UserForests
from reelrank.operators.prediction_lists import PredictionLists
from reelrank.plans import features, search
from reelrank.plans.build import Build
from reelrank.plans.features_sql import ITEM_FEATURES
from reelrank.plans.ratings_sql import (
    CURRENT_RATINGS_CTE,
    HOLDOUT_RATINGS_CTE,
    MERGED_RATINGS_CTE,
)
from reelrank.plans.search_sql import rank_by_sql
from tests.support import assert_same_rows, run_sql, collect_tuples, write_tables

TRAINING_CTE = f"""
WITH {CURRENT_RATINGS_CTE}, {HOLDOUT_RATINGS_CTE}, {MERGED_RATINGS_CTE}, cells AS ({ITEM_FEATURES}),
vectors AS (
    SELECT movie_id, coalesce(list((feature, feature_value) ORDER BY feature) FILTER (residual <> 0), []) AS vector
    FROM movies LEFT JOIN cells USING (movie_id) GROUP BY movie_id
),
training AS (FROM current_ratings JOIN vectors USING (movie_id)),
classes AS (SELECT user_id, rating, count(*) AS n FROM training GROUP BY ALL),
learners AS (
    SELECT user_id, sum(n)::BIGINT AS n_train, count(*)::INT AS n_classes,
        first(rating ORDER BY n DESC, rating) AS baseline
    FROM classes GROUP BY user_id
),
searchers AS (SELECT DISTINCT request_id, try_cast(user_text AS BIGINT) AS user_id FROM search_requests)
"""


def query(data, sql, **found):
    return run_sql(data, TRAINING_CTE + sql, **found)


def assert_query_empty(data, sql, **found):
    assert collect_tuples(query(data, sql, **found)) == []


def assert_prediction_invariants(data, predictions):
    """Assert that ``predicted`` is one of the user's ratings and depends only on the movie's features.

    If several of a user's training rows share a feature vector and all have the same rating, the prediction
    for that vector must equal that rating.
    """
    with_vectors_sql = "FROM predictions JOIN vectors USING (movie_id)"
    unknown_class_sql = "FROM predictions p ANTI JOIN classes c ON p.user_id = c.user_id AND p.predicted = c.rating"
    inconsistent_sql = f"SELECT user_id {with_vectors_sql} GROUP BY user_id, vector HAVING min(predicted) < max(predicted)"
    duplicate_vectors_sql = """
        SELECT user_id, vector, min(rating) AS agreed FROM training
        GROUP BY ALL HAVING count(*) > 1 AND agreed = max(rating)"""
    for sql in (
        unknown_class_sql,
        inconsistent_sql,
        f"{with_vectors_sql} JOIN ({duplicate_vectors_sql}) USING (user_id, vector) WHERE predicted <> agreed",
    ):
        assert_query_empty(data, sql, predictions=predictions)


def error_ratio(predictions):
    def mean_absolute_error(column):
        return abs(
            predictions[column].to_numpy() - predictions["actual"].to_numpy()
        ).mean()

    return mean_absolute_error("predicted") / mean_absolute_error("baseline")


def test_tier_4_adds_valid_prediction_to_tier_3(results, data):
    actual = results.of(search.search_with_model, data)
    ranking_cols = ["rank", "final_score"]
    clustered = results.of(search.search_clustered, data)
    assert_same_rows(
        actual.drop_columns([*ranking_cols, "user_rating_after_rfc"]),
        clustered.drop_columns(ranking_cols),
    )
    actual = query(
        data, "FROM answers JOIN searchers USING (request_id)", answers=actual
    )
    violations_sql = f"""
        SELECT request_id, list_sum([bm25_score, avg_rating, user_rating_after_clustering, estimate]) AS total
        FROM (SELECT *, user_rating_after_rfc AS estimate FROM found)
        LEFT JOIN current_ratings USING (user_id, movie_id) LEFT JOIN learners USING (user_id)
        QUALIFY rank <> {rank_by_sql("total")} OR abs(final_score - total) > 1e-11
            OR estimate <> rating OR (estimate IS NULL) <> (rating IS NULL AND n_train IS NULL)"""
    assert_query_empty(data, violations_sql, found=actual)
    predictions_sql = """
        SELECT user_id, movie_id, user_rating_after_rfc AS predicted
        FROM found JOIN learners USING (user_id) ANTI JOIN current_ratings USING (user_id, movie_id)"""
    assert_prediction_invariants(data, query(data, predictions_sql, found=actual))


def test_class_codes_are_consistent_with_decoded_ratings(results, data):
    expected_sql = f"""
        , coded AS (
            SELECT answers.*,
                CASE WHEN rating IS NOT NULL THEN 'own' WHEN n_train > 0 THEN 'model' ELSE 'none' END AS source,
                if(source = 'model', (
                    SELECT count(*) FROM classes c
                    WHERE c.user_id = searchers.user_id AND c.rating < user_rating_after_rfc
                ), rating) AS model_term
            FROM answers JOIN searchers USING (request_id)
            LEFT JOIN current_ratings USING (user_id, movie_id) LEFT JOIN learners USING (user_id)
        ),
        summed AS (
            SELECT *, list_sum([bm25_score, avg_rating, user_rating_after_clustering, model_term]) AS total FROM coded
        ),
        ranked AS (SELECT *, ({rank_by_sql("total")})::INT AS coded_rank FROM summed)
        SELECT request_id, movie_id, coded_rank AS rank, title, bm25_score, avg_rating, user_rating_after_clustering,
            source, model_term, total AS final_score, user_rating_after_rfc AS decoded_rating,
            ranked.rank AS decoded_rank,
            count(*) FILTER (greatest(coded_rank, ranked.rank) <= 10) OVER (PARTITION BY request_id) AS top10_shared
        FROM ranked"""
    search_results = results.of(search.search_with_model, data)
    assert_same_rows(
        results.of(search.search_with_class_codes, data),
        query(data, expected_sql, answers=search_results),
    )


def assert_exported_trees_match_predictions(exported_nodes, item_features, predictions):
    nodes = {}
    roots = defaultdict(list)
    residuals = defaultdict(float)
    for node in exported_nodes.to_pylist():
        nodes[node["user_id"], node["tree_no"], node["node_id"]] = node
        if node["depth"] == 0:
            roots[node["user_id"]].append(node)
    for movie_id, feature, _, _, residual in collect_tuples(item_features):
        residuals[movie_id, feature] = residual
    assert {len(trees) for trees in roots.values()} == {100}
    for user_id, movie_id, rating in collect_tuples(predictions):
        votes = Counter()
        for node in roots[user_id]:
            while node["feature"]:
                child_key = (
                    "left_id"
                    if residuals[movie_id, node["feature"]] <= node["threshold"]
                    else "right_id"
                )
                node = nodes[user_id, node["tree_no"], node[child_key]]
            votes.update(dict(zip(node["ratings"], node["probabilities"])))
        assert (
            min((-round(weight, 9), label) for label, weight in votes.items())[1]
            == rating
        )


def test_forest_learns_synthetic_preference_when_training_rows_are_capped(
    spark, tmp_path, monkeypatch
):
    """User 1 rates comedies 5 and everything else 1. User 2 has more classes than fit in one byte."""
    other_genres = ["Drama", "Crime", "Space", "Music", "Family"]
    movies = [
        (
            movie_id,
            "",
            "|".join(
                genre
                for bit, genre in enumerate(["Comedy", *other_genres])
                if movie_id >> bit & 1
            ),
        )
        for movie_id in range(640)
    ]
    true_ratings = {movie_id: 5.0 if movie_id & 1 else 1.0 for movie_id in range(640)}
    ratings = [(1, movie_id, true_ratings[movie_id], None) for movie_id in range(600)]
    ratings += [
        (2, movie_id, 9.0 if movie_id % 64 == 63 else movie_id / 100, None)
        for movie_id in range(320)
    ]
    build = Build(spark, write_tables(tmp_path, movies=movies, ratings=ratings))
    store = build.forests_store(
        ForestSettings(samples_per_shard=1000, max_training_rows=320)
    )
    forests = UserForests.load(store)
    assert sorted(collect_tuples(forests.trees.groupBy("user_id").sum("n_trees"))) == [
        (1, 100),
        (2, 100),
    ]
    sample_counts_df = (
        forest_operators._cap_training_rows(
            build.ratings, ForestSettings(max_training_rows=320)
        )
        .groupBy("user_id")
        .count()
    )
    assert dict(collect_tuples(sample_counts_df)) == {
        1: pytest.approx(320, abs=40),
        2: 320,
    }
    pairs_df = build.movies.select(F.lit(1).cast("bigint").alias("user_id"), "movie_id")
    assert (
        dict(collect_tuples(forests.predict(pairs_df).drop("user_id"))) == true_ratings
    )
    class_codes_df = replace(forests, decode=False).predict(pairs_df).drop("user_id")
    assert dict(collect_tuples(class_codes_df)) == {
        movie_id: movie_id & 1 for movie_id in true_ratings
    }

    monkeypatch.setattr(prediction_lists, "VECTORS_PER_BLOCK", 20)
    predictions = PredictionLists.load(build.predictions_store(store, n_waves=2))
    assert sorted(collect_tuples(predictions.of_user(1))) == list(true_ratings.items())
    assert dict(collect_tuples(predictions.of_user(2)))[639] == 9.0
    assert sorted(collect_tuples(predictions.counts.filter("user_id = 1"))) == [
        (1, 1.0, 20),
        (1, 5.0, 20),
    ]
