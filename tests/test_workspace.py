"""Tests that jobs sharing a workspace preserve and serve each other's saved or merged data."""

from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelrank import cli
from reelrank.plans import (
    clustering,
    clustering_sql,
    indexing,
    ratings,
    ratings_sql,
    search,
)
from reelrank.plans.build import Build
from reelrank.plans.search_sql import rank_by_sql
from reelrank.sources import store as stores
from reelrank.sources.store import NotBuiltError, Workspace
from reelrank.streaming import rating_events, results_sql
from reelrank.streaming.runner import Feed
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    collect_tuples,
    write_tables,
)

MERGING_JOBS = {
    rating_events.movie_means_stream: results_sql.MERGED_MOVIE_MEANS,
    rating_events.cluster_assign_stream: results_sql.ACTIVE_USER_CLUSTERS,
    ratings.ratings_merge: ratings_sql.MERGED_RATINGS,
    rating_events.cluster_means_stream: results_sql.MERGED_CLUSTER_MEANS,
}
UPDATED_CATALOG = """
    SELECT movie_id, title, genres FROM (FROM movies UNION ALL BY NAME FROM movie_arrivals) WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edited_at DESC NULLS LAST, arrival_id DESC) = 1"""
DAY = datetime(2025, 1, 1)


def test_clustered_and_model_tiers_use_fitted_clusters(results, data):
    expected_sql = f"""
        WITH {ratings_sql.CURRENT_RATINGS_CTE},
        means AS (
            SELECT cluster_id, movie_id, avg(rating) AS mean
            FROM current_ratings JOIN fitted USING (user_id) GROUP BY ALL
        ),
        searchers AS (SELECT DISTINCT request_id, try_cast(user_text AS BIGINT) AS user_id FROM search_requests),
        scored AS (
            SELECT personal.*, cluster_id, coalesce(user_rating, mean) AS filled, user_rating_after_rfc,
                list_sum([personal.bm25_score, personal.avg_rating, filled]) AS clustered_score,
                clustered_score + coalesce(user_rating_after_rfc, 0) AS model_score
            FROM personal JOIN modelled USING (request_id, movie_id)
            JOIN searchers USING (request_id)
            LEFT JOIN fitted USING (user_id) LEFT JOIN means USING (cluster_id, movie_id)
        )
        SELECT request_id, movie_id, title, bm25_score, avg_rating, user_rating, cluster_id,
            filled AS user_rating_after_clustering,
            clustered_score, ({rank_by_sql("clustered_score")})::INT AS clustered_rank,
            user_rating_after_rfc, model_score, ({rank_by_sql("model_score")})::INT AS model_rank
        FROM scored"""
    source_tables = {
        "fitted": results.of(clustering.cluster_users, data),
        "personal": results.of(search.search_personalized, data),
        "modelled": results.of(search.search_with_model, data),
    }
    assert_same_rows(
        results.of(search.search_fitted_clusters, data),
        run_sql(data, expected_sql, **source_tables),
    )


def test_tier_4_reuses_clustering_saved_by_tier_3(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    clustering.cluster_users(spark, awkward, output_dir)
    clustered_results = search.search_clustered(
        spark, awkward, output_dir, clusters_from=output_dir
    ).toArrow()
    with pytest.raises(NotBuiltError, match="forests"):
        search.search_with_model(spark, awkward, output_dir, prepare=False)
    clustering.cluster_movie_means(spark, awkward, output_dir)
    model_results = search.search_with_model(spark, awkward, output_dir).toArrow()
    ranking_cols = ["rank", "final_score"]
    assert_same_rows(
        model_results.drop_columns([*ranking_cols, "user_rating_after_rfc"]),
        clustered_results.drop_columns(ranking_cols),
    )
    assert_same_rows(search.serve_requests(spark, awkward, output_dir), model_results)
    assert Workspace(spark, output_dir).store("user_clusters").has("centroids")


def test_sequential_merge_jobs_produce_expected_results_on_bucketed_tables(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "BUCKET_BYTES", 1500)
    for job, expected_sql in MERGING_JOBS.items():
        assert_same_rows(
            job(spark, awkward, str(tmp_path)), run_sql(awkward, expected_sql)
        )
    clusters_df = clustering.cluster_users_from_start(spark, awkward, str(tmp_path))
    assert_same_rows(clusters_df, run_sql(awkward, clustering_sql.CLUSTERS_FROM_START))


class TestUpdatesToASmallCatalog:
    @pytest.fixture
    def folders(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path / "data",
            movies=[(1, "old toy", "Drama"), (2, "other toy", "Comedy")],
            ratings=[(1, 1, 4.0, None)],
            movie_arrivals=[(1, 1, 3, "new toy", "Drama", DAY)],
            rating_events=[(1, 2, 1, 1.0, DAY, DAY)],
        )
        Build(spark, data_dir, str(tmp_path / "workspace")).prepare(tier=4)
        return data_dir, str(tmp_path / "workspace")

    @staticmethod
    def answers(spark, output_dir, user_id, tier, signal_col):
        return dict(
            collect_tuples(
                search.answer_one(
                    Workspace(spark, output_dir), "toy", user_id, tier
                ).select("movie_id", signal_col)
            )
        )

    def test_tier_4_requires_refresh_after_new_movies_are_indexed(self, spark, folders):
        data_dir, output_dir = folders
        indexing.index_append(spark, data_dir, output_dir)
        assert self.answers(spark, output_dir, 1, 3, "avg_rating") == {
            1: 4.0,
            2: None,
            3: None,
        }
        with pytest.raises(NotBuiltError, match="refresh"):
            self.answers(spark, output_dir, 1, 4, "user_rating_after_rfc")
        cli.main(["refresh", "--data", data_dir, "--workspace", output_dir])
        assert self.answers(spark, output_dir, 1, 4, "user_rating_after_rfc") == {
            1: 4.0,
            2: 4.0,
            3: 4.0,
        }

    def test_rating_events_are_preserved_after_merge_and_history_reload(
        self, spark, folders, tmp_path
    ):
        data_dir, output_dir = folders
        (tmp_path / "inbox").mkdir()
        pq.write_table(
            make_arrow_table("rating_events", [(9, 3, 2, 5.0, DAY, DAY)]),
            tmp_path / "inbox" / "a.parquet",
        )
        rating_events.cluster_means_stream(
            spark, data_dir, output_dir, Feed(str(tmp_path / "inbox"))
        )
        ratings.ratings_merge(spark, data_dir, output_dir)
        assert self.answers(spark, output_dir, 1, 2, "avg_rating") == {1: 2.5, 2: 5.0}

        pq.write_table(
            make_arrow_table("ratings", [(1, 1, 2.0, None), (1, 2, 2.0, None)]),
            f"{data_dir}/ratings.parquet",
        )
        ratings.movie_rating_means(spark, data_dir, output_dir)
        with pytest.raises(NotBuiltError, match="refresh"):
            self.answers(spark, output_dir, 1, 2, "avg_rating")
        cli.main(["refresh", "--data", data_dir, "--workspace", output_dir])
        assert self.answers(spark, output_dir, 1, 2, "avg_rating") == {1: 1.5, 2: 3.5}
        assert self.answers(spark, output_dir, 3, 4, "user_rating_after_rfc") == {
            1: 5.0,
            2: 5.0,
        }

    def test_upserted_movies_are_preserved_after_catalog_reload(self, spark, folders):
        data_dir, output_dir = folders
        indexing.index_upsert(spark, data_dir, output_dir)
        pq.write_table(
            make_arrow_table("movies", [(7, "replaced", None)]),
            f"{data_dir}/movies.parquet",
        )
        pq.write_table(
            make_arrow_table("movie_arrivals", []), f"{data_dir}/movie_arrivals.parquet"
        )
        assert set(
            pc.unique(
                indexing.index_upsert(spark, data_dir, output_dir).toArrow()["movie_id"]
            ).to_pylist()
        ) == {3, 7}
