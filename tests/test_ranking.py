"""Test the four ranking tiers on a six-movie dataset with hand-computed expected values."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelrank.functions.scoring import Bm25
from reelrank.operators.clusters import FilledRatings
from reelrank.operators.datasets import UserDatasets
from reelrank.operators.matrix import pivot_ratings, unpivot_ratings
from reelrank.operators.ranking import Search, Tastes
from reelrank.plans import clustering, search
from reelrank.plans.build import Build
from reelrank.sources.store import NotBuiltError
from tests.support import assert_same_rows, explain_plan, collect_tuples, write_tables

MOVIES = [
    (1, "Toy Story (1995)", "Animation|Comedy"),
    (2, "Toy Story 2 (1999)", "Animation|Comedy"),
    (3, "Story of a Story, The (2001)", "Drama"),
    (4, "Heat (1995)", "Action|Crime"),
    (5, "Léon's Toy (1994)", "Drama"),
    (6, "Unseen Story (2016)", "(no genres listed)"),
]
RATINGS = {
    1: {1: 5.0, 2: 4.0, 4: 1.0},
    2: {1: 4.5, 3: 2.0, 4: 1.5},
    3: {1: 1.0, 4: 5.0, 5: 4.0},
    4: {1: 1.5, 3: 4.5, 4: 4.5},
}


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    """Build a workspace for all tiers, with users 1 and 2 in one cluster and users 3 and 4 in the other."""
    ratings = [
        (user_id, movie_id, rating, None)
        for user_id, user_ratings in RATINGS.items()
        for movie_id, rating in user_ratings.items()
    ]
    requests = [(1, "toy story", "1", None), (2, "story", "x", None)]
    data = write_tables(
        tmp_path_factory.mktemp("six"),
        movies=MOVIES,
        ratings=ratings,
        search_requests=requests,
    )
    build = Build(spark, data)
    initial_assignments_df = spark.range(1, 5).selectExpr(
        "id as user_id", "id % 2 as cluster_id"
    )
    clustering.cluster_users_from_start(
        spark, data, build.workspace.folder, initial_assignments_df, iterations=2, k=2
    )
    build.save_clustering(build.workspace.store("user_clusters"))
    build.prepare(tier=2)
    build.forests_store()
    return build


@pytest.fixture(scope="module")
def filled(build):
    return FilledRatings.load(build.workspace.store("filled_ratings"))


@pytest.mark.parametrize(
    ("tier", "user", "expected"),
    [
        (1, None, {1: 1.205427, 2: 1.072312, 5: 0.736170, 3: 0.505890, 6: 0.469257}),
        (2, 1, {1: 9.205427, 2: 9.072312, 5: 4.736170, 3: 3.755890, 6: 0.469257}),
        (3, 1, {1: 9.205427, 2: 9.072312, 3: 5.755890, 5: 4.736170, 6: 0.469257}),
        (4, 99, {2: 5.072312, 5: 4.736170, 1: 4.205427, 3: 3.755890, 6: 0.469257}),
    ],
)
def test_scores_and_order(build, tier, user, expected):
    rows = search.answer_one(build.workspace, "Toy, STORY!", user, tier).collect()
    assert [(row.rank, row.movie_id) for row in rows] == list(enumerate(expected, 1))
    assert {row.total_hits for row in rows} == {5}
    scores = [row.final_score if tier > 1 else row.bm25_score for row in rows]
    assert scores == pytest.approx(list(expected.values()), abs=1e-6)


def test_tier_4_counts_user_rating_twice_in_single_and_batch_requests(spark, build):
    single_result = (
        search.answer_one(build.workspace, "toy story", 1, tier=4)
        .drop("total_hits")
        .toArrow()
    )
    assert single_result["final_score"].to_pylist()[:2] == pytest.approx(
        [14.205427, 13.072312], abs=1e-6
    )
    assert set(single_result["user_rating_after_rfc"].to_pylist()) <= set(
        RATINGS[1].values()
    )
    assert_same_rows(
        search.serve_requests(spark, build.data_dir, build.workspace.folder).drop(
            "request_id"
        ),
        single_result,
    )
    assert collect_tuples(
        build.workspace.store("tier_4_answers").read("quarantine")
    ) == [(2, "story", "x", None, "bad_user")]


def test_single_request_is_served_in_three_tiers_from_saved_clustering(spark, build):
    results_df = search.serve_one_request(
        spark, build.data_dir, "toy story", "01", build.workspace.folder
    )
    actual = sorted(
        collect_tuples(
            results_df.select(
                "movie_id",
                "text_rank",
                "clustered_rank",
                "clustered_score",
                "total_hits",
            )
        )
    )
    expected = [
        (1, 1, 1, 9.205427),
        (2, 2, 2, 9.072312),
        (3, 4, 3, 5.755890),
        (5, 3, 4, 4.736170),
        (6, 5, 5, 0.469257),
    ]
    assert actual == [pytest.approx((*row, 5), abs=1e-6) for row in expected]
    assert collect_tuples(
        results_df.filter("model_rank = 1").select("model_score")
    ) == [pytest.approx((14.205427,), abs=1e-6)]
    with pytest.raises(ValueError, match="digits only"):
        search.answer_one(build.workspace, "toy", "+1", tier=3)


def test_class_codes_replace_predictions_but_not_observed_ratings(spark, build):
    """User 1's ratings 1, 4 and 5 are encoded as classes 0, 1 and 2."""
    rows = search.search_with_class_codes(
        spark, build.data_dir, build.workspace.folder
    ).collect()
    assert {row.movie_id: row.model_term for row in rows if row.source == "own"} == {
        1: 5.0,
        2: 4.0,
    }
    predicted = [row for row in rows if row.source == "model"]
    assert len(predicted) == 3 and all(
        row.model_term == [1.0, 4.0, 5.0].index(row.decoded_rating) for row in predicted
    )
    assert {row.top10_shared for row in rows} == {5}


def test_query_without_tokens_returns_no_results(build):
    assert search.answer_one(build.workspace, "?!", 1, tier=2).isEmpty()


def test_untruncated_rerank_demotes_top_candidates_with_negative_user_ratings(
    spark, tmp_path
):
    movies = [(movie_id, "toy", None) for movie_id in range(9)]
    ratings = [
        (user_id, movie_id, 9.0 if user_id else -20.0, None)
        for movie_id in range(6)
        for user_id in range(9)
    ]
    data = write_tables(
        tmp_path,
        movies=movies,
        ratings=ratings,
        search_requests=[(1, "toy", "0", None)],
    )
    assert collect_tuples(
        search.search_rerank_uncut(spark, data, size=1).select("movie_id", "rank")
    ) == [(6, 1)]


def test_unscaled_scores_are_smaller_by_a_constant_factor(build):
    hits_df = Search.run(
        build.index, build.requests, size=1, bm25=Bm25(scaled=False)
    ).answers(1)
    assert hits_df.filter("request_id = 1").first().bm25_score == pytest.approx(
        1.205427 / 2.2, abs=1e-6
    )


def test_reranking_uses_no_python_udfs_or_cross_joins(build):
    plan = explain_plan(
        Search.run(build.index, build.requests).answers(
            3, Tastes.load(build.workspace, 3)
        )
    )
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]


def test_serving_error_names_missing_artefact(spark, build):
    partial_build = Build(spark, build.data_dir)
    partial_build.save_clustering(build.workspace.store("user_clusters"))
    with pytest.raises(NotBuiltError, match="forests"):
        search.answer_one(partial_build.workspace, "toy", 1, tier=4)
    with pytest.raises(NotBuiltError, match="index"):
        search.serve_requests(
            spark, build.data_dir, partial_build.workspace.folder, tier=3
        )


def test_ratings_that_cannot_be_imputed_stay_null(filled):
    assert [row.rating for row in filled.of_user(1).collect()] == [
        5.0,
        4.0,
        2.0,
        1.0,
        None,
    ]
    assert [row.rating for row in filled.of_user(3).collect()] == [
        1.0,
        None,
        4.5,
        5.0,
        4.0,
    ]
    assert filled.of_user(99).isEmpty()


@pytest.mark.parametrize("margin", [0, 200])
def test_recommendations_fall_back_when_shortlist_is_exhausted(build, filled, margin):
    recommendations_df = filled.recommend(build.movies, n=1, margin=margin).select(
        "user_id", "movie_id", "rank", "score"
    )
    assert sorted(collect_tuples(recommendations_df)) == [
        (1, 3, 1, 5.25),
        (2, 2, 1, 8.0),
        (3, 3, 1, 7.75),
        (4, 5, 1, 8.0),
    ]


def test_user_datasets_split_catalog_into_train_and_predict(build):
    datasets = UserDatasets.load(build.datasets_store())
    orphan_ratings_df = datasets.ratings.filter("movie_id = 1").withColumn(
        "movie_id", F.lit(9)
    )
    datasets = replace(datasets, ratings=datasets.ratings.union(orphan_ratings_df))
    train_rows = {row.movie_id: row for row in datasets.of_user(1, "train").collect()}
    predict_rows = {
        row.movie_id: row for row in datasets.of_user(1, "predict").collect()
    }
    assert {movie_id: row.label for movie_id, row in train_rows.items()} == RATINGS[
        1
    ] | {9: 5.0}
    assert train_rows[9].features is None
    assert {
        movie_id: row.label for movie_id, row in predict_rows.items()
    } == dict.fromkeys([3, 5, 6])
    assert predict_rows[3].features["Word_story"] == pytest.approx(0.810930, abs=1e-6)
    assert dict(collect_tuples(datasets.layout))["Word_story"] == pytest.approx(
        0.506831, abs=1e-6
    )
    assert datasets.of_user(99, "predict").isEmpty()


def test_unpivot_inverts_pivot_and_preserves_nulls(build):
    cells = collect_tuples(
        unpivot_ratings(pivot_ratings(build.ratings, [4, 1, 5]).coalesce(1))
    )
    assert cells == [
        (user_id, movie_id, user_ratings.get(movie_id))
        for user_id, user_ratings in RATINGS.items()
        for movie_id in (1, 4, 5)
    ]
