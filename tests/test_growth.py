"""Test that larger inputs increase task count rather than task size, and the largest intermediates are never shuffled."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import session
from reelrank.functions.arrays import pack, unpack
from reelrank.functions.hit_lists import Hits
from reelrank.operators import index, prediction_lists, ranking
from reelrank.operators.features import MovieVectors
from reelrank.operators.forests import ForestSettings, UserForests
from reelrank.operators.ranking import Search, Tastes
from reelrank.operators.ratings import RATING_KEYS
from reelrank.operators.retrieval import Matcher
from reelrank.operators.tiles import TilingConfig
from reelrank.plans import clustering, clustering_sql, search, search_sql
from reelrank.plans.build import Build
from reelrank.sources import sieve
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Workspace
from tests.support import (
    assert_same_rows,
    explain_plan,
    run_sql,
    setting,
    collect_tuples,
    write_tables,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    movies = [
        (movie_id, f"toy w{movie_id % 7}", f"g{movie_id % 3}|h{movie_id % 11}")
        for movie_id in range(60)
    ]
    ratings = [
        (user_id, movie_id, 1.0 + (movie_id + user_id) % 4, None)
        for user_id in range(4)
        for movie_id in range(2 + 15 * user_id)
    ]
    requests = [(i, f"toy w{i % 2}", str(i % 5), None) for i in range(150)]
    data_dir = tmp_path_factory.mktemp("growth")
    return Build(
        spark,
        write_tables(
            data_dir, movies=movies, ratings=ratings, search_requests=requests
        ),
    )


@pytest.fixture(scope="module")
def found(build):
    build.prepare(tier=4)
    return Search.run(build.index, build.requests)


def get_planned_shuffles(df: DataFrame) -> list[tuple[set[str], int]]:
    """Return the key columns and partition count of each hash shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z_]+,", plan)
    return [
        (set(re.findall(r"(\w+)#", key)), int(n_partitions))
        for key, n_partitions in exchanges
    ]


def max_shuffle_partitions(df: DataFrame, *key: str) -> int:
    return max(
        (
            n_partitions
            for key_cols, n_partitions in get_planned_shuffles(df)
            if key_cols == set(key)
        ),
        default=0,
    )


def measure_shuffle_bytes(df: DataFrame, by: str = "") -> int:
    """Execute ``df`` and return the shuffle bytes written, optionally only for shuffles partitioned on column ``by``."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        is_matching_exchange = (
            node.nodeName() == "Exchange" and by in node.outputPartitioning().toString()
        )
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if is_matching_exchange
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_hit_merge_partitions_scale_with_hit_count(spark, build, monkeypatch):
    matcher = Matcher.of(build.index, build.requests)
    expected = matcher.top_hits().toArrow()
    monkeypatch.setattr(
        session, "ROWS_PER_TASK", max(1, 100 // session.task_count(spark))
    )
    assert max_shuffle_partitions(matcher.top_hits(), "query_key") > session.task_count(
        spark
    )
    assert_same_rows(matcher.top_hits(), expected)


@pytest.mark.parametrize("tier", [2, 3, 4])
def test_request_hit_pairs_are_never_shuffled(spark, build, found, tier):
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        shuffle_keys = [
            key
            for key, _ in get_planned_shuffles(
                found.answers(tier, Tastes.load(build.workspace, tier))
            )
        ]
    assert shuffle_keys and not [
        key for key in shuffle_keys if "request_id" in key or key == set(RATING_KEYS)
    ]


def test_users_above_inline_value_limit_keep_all_ratings(build, found, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_CARRIED_VALUES", 17)
    expected = run_sql(build.data_dir, search_sql.CLUSTERED_RANKINGS)
    assert_same_rows(found.answers(3, Tastes.load(build.workspace, 3)), expected)


def test_shared_list_predictions_match_per_pair_predictions(spark, build, found):
    tastes = Tastes.load(build.workspace, 4)
    list_predictions = (
        found.signals(4, tastes).select(*RATING_KEYS, "predicted").distinct().toArrow()
    )
    assert_same_rows(
        list_predictions.drop_null(),
        tastes.forests.predict(spark.createDataFrame(list_predictions)),
    )


def test_integer_lists_round_trip_through_packing():
    int_lists = [
        [],
        [0, 0],
        [-1, 127, -128],
        [128, -300],
        [55_440],
        [2**31 - 1, -(2**31)],
        [],
    ]
    assert [
        values.tolist()
        for values in unpack(pack(pa.array(int_lists, pa.list_(pa.int32()))))
    ] == int_lists


def test_serialized_forest_uses_under_one_byte_per_node(build):
    nodes = build.forests_store().read("trees").toArrow()["nodes"]
    assert nodes.nbytes < sum(map(len, unpack(nodes)))


def test_prediction_partitions_scale_with_pair_count(spark, build, monkeypatch):
    forests = build.forests_of(build.ratings)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    assert max_shuffle_partitions(
        forests.predict(build.ratings), "user_id", "chunk"
    ) > session.task_count(spark)


def test_relevance_judgements_join_hits_without_shuffling_all_pairs(
    spark, build, found
):
    gains_df = build.ratings.selectExpr(*RATING_KEYS, "rating as gain")
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        judged_df = found.signals(1, per_pair=gains_df).select(
            "request_id", *RATING_KEYS, "gain"
        )
        assert not max_shuffle_partitions(judged_df, *RATING_KEYS)
    assert_same_rows(
        judged_df,
        found.signals(1).join(gains_df, RATING_KEYS, "left").select(judged_df.columns),
    )


def test_tier_comparison_requires_no_shuffle(spark, build):
    comparison_df = search.search_fitted_clusters(spark, build.data_dir)
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        assert not get_planned_shuffles(comparison_df)


def test_class_codes_are_decoded_and_compared_without_shuffling_results(
    spark, build, monkeypatch
):
    monkeypatch.setattr(
        Workspace, "publish", lambda workspace, artefact, rows, **side_tables: rows
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        results_df = search.search_with_class_codes(
            spark, build.data_dir, build.workspace.folder
        )
        assert not max_shuffle_partitions(
            results_df, "request_id"
        ) and not max_shuffle_partitions(results_df, "user_id")


def test_untruncated_rerank_partitions_scale_with_hit_count(spark, build, monkeypatch):
    monkeypatch.setattr(
        session, "ROWS_PER_TASK", max(1, 100 // session.task_count(spark))
    )
    pages_df = search.search_rerank_uncut(spark, build.data_dir, build.workspace.folder)
    assert max_shuffle_partitions(
        pages_df, "query_key", "movie_id"
    ) > session.task_count(spark)


def test_users_are_counted_per_genre_without_shuffling_user_genre_pairs(spark, build):
    genre_preferences_df = clustering.cluster_genre_tastes(
        spark, build.data_dir, build.workspace.folder
    )
    assert not max_shuffle_partitions(
        genre_preferences_df, "cluster_id", "genre", "user_id"
    )
    assert_same_rows(
        genre_preferences_df,
        run_sql(build.data_dir, clustering_sql.CLUSTER_GENRE_TASTES),
    )


def test_terms_above_broadcast_limit_keep_their_frequencies(build, monkeypatch):
    monkeypatch.setattr(index, "MAX_BROADCAST_TERMS", 3)
    expected_df = build.index.postings.join(build.index.terms, "term").select(
        "movie_id", "term", "tf", "df"
    )
    assert_same_rows(build.index.term_vectors(), expected_df)


def test_only_heavy_users_have_their_training_rows_shuffled_twice(build):
    unsharded = UserForests.train(build.ratings, build.vectors)
    sharded = UserForests.train(
        build.ratings, build.vectors, ForestSettings(samples_per_shard=2000)
    )
    assert not max_shuffle_partitions(unsharded.trees, "user_id", "first_tree")
    assert max_shuffle_partitions(sharded.trees, "user_id", "first_tree")
    assert_same_rows(sharded.predict(build.ratings), unsharded.predict(build.ratings))


def test_forests_of_users_without_requests_are_not_shuffled(spark, build, found):
    forests = UserForests.load(build.forests_store())
    replicated_trees_df = forests.trees.withColumn(
        "user_id", F.explode(F.expr("sequence(user_id, 2499, 10)"))
    )
    replicated_forests = UserForests(materialize(replicated_trees_df), forests.vectors)
    user_queries_df = found.requests.select("user_id", "query_no").distinct()
    hit_lists_df = found.hits.selectExpr("query_no", "text_rank as place", "movie_id")
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        baseline_df, scaled_df = (
            model.predict_lists(user_queries_df, hit_lists_df, "query_no", 0)
            for model in (forests, replicated_forests)
        )
        assert measure_shuffle_bytes(scaled_df) < 2 * measure_shuffle_bytes(baseline_df)
    assert_same_rows(scaled_df, baseline_df)


def test_undersized_bitmap_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_BITS", 512)
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        filtered_df = sieve.filter_by_key_bitmap(
            spark.range(-1000, 1000),
            spark.range(-200, 200).selectExpr("int(id) as id"),
            ["id"],
        )
    assert (
        set(range(-200, 200))
        <= {key for (key,) in collect_tuples(filtered_df)}
        < set(range(-1000, 1000))
    )


def test_forest_is_not_shuffled_once_per_catalog_block(build, monkeypatch):
    forests = UserForests.load(build.forests_store())

    def build_prediction_counts() -> DataFrame:
        layout_df, n_blocks = prediction_lists.lay_out(forests.vectors)
        return prediction_lists.count_predictions(
            replicated_forests, build.ratings, materialize(layout_df), n_blocks, 100
        )

    replicated_trees_df = forests.trees.withColumn(
        "user_id", F.explode(F.expr("sequence(user_id, 399, 4)"))
    )
    replicated_forests = UserForests(materialize(replicated_trees_df), forests.vectors)
    single_block_df = build_prediction_counts()
    monkeypatch.setattr(prediction_lists, "VECTORS_PER_BLOCK", 4)
    assert measure_shuffle_bytes(build_prediction_counts()) < 2 * measure_shuffle_bytes(
        single_block_df
    )
    monkeypatch.setattr(prediction_lists, "BLOCKS_PER_SPAN", 5)
    assert_same_rows(build_prediction_counts(), single_block_df)


@pytest.mark.parametrize("ids", [[], [7], [-(2**63), 2**63 - 1, -1, 0]])
def test_hits_round_trip_through_packing(ids):
    hits = Hits(
        np.arange(len(ids)) - 9.0, np.array(ids, np.int64), np.arange(len(ids)) / 3
    )
    assert [field.tolist() for field in Hits.unpack(hits.pack())] == [
        field.tolist() for field in hits
    ]


def test_hit_list_shuffle_writes_few_bytes_per_hit(spark, tmp_path):
    ids = np.random.default_rng(0).choice(10**6, 20_000, replace=False).tolist()
    movies = [(movie_id, f"w{i % 20}", None) for i, movie_id in enumerate(ids)]
    requests = [(i, f"w{i}", "1", None) for i in range(20)]
    build = Build(
        spark, write_tables(tmp_path, movies=movies, search_requests=requests)
    )
    matcher = Matcher.of(build.index, build.requests)
    assert 0 < measure_shuffle_bytes(matcher.top_hits(), by="query_key") < 3 * len(ids)


def test_ratings_of_users_without_requests_are_not_shuffled(
    spark, build, found, monkeypatch
):
    unrelated_ratings_df = spark.range(100, 200_000).selectExpr(
        "id as user_id", "id % 60 as movie_id", "double(id % 5) as rating"
    )
    expected_df = found.answers(2, Tastes(build.ratings, build.means))
    shuffle_bytes = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: shuffle_bytes.append(measure_shuffle_bytes(df)) or materialize(df),
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        results_df = found.answers(
            2,
            Tastes(
                build.ratings.select(unrelated_ratings_df.columns).union(
                    unrelated_ratings_df
                ),
                build.means,
            ),
        )
    assert 0 < sum(shuffle_bytes) < unrelated_ratings_df.count()
    assert_same_rows(results_df, expected_df)


def test_adding_query_numbers_does_not_shuffle_hits(spark, build, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        Search.run(build.index, build.requests)
        (hits_df,) = (df for df in materialized_dfs if "text_rank" in df.columns)
        plan_after_ranking, _, _ = explain_plan(hits_df).partition("MapInArrow")
    assert "Exchange" not in plan_after_ranking


def test_joining_signals_to_overlapping_hit_lists_shuffles_few_bytes_per_hit(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    ids = rng.choice(10**6, 1000, replace=False).tolist()
    movies = [(movie_id, f"toy w{i % 200}", None) for i, movie_id in enumerate(ids)]
    ratings = [(0, movie_id, rng.uniform(1, 5), None) for movie_id in ids]
    requests = [(i, f"toy w{i}", "1", None) for i in range(200)]
    build = Build(
        spark,
        write_tables(
            tmp_path, movies=movies, ratings=ratings, search_requests=requests
        ),
    )
    search_run = Search.run(build.index, build.requests)
    tastes = Tastes(build.ratings, build.means)
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        ranked_df = search_run.signals(2, tastes).withColumn(
            "rank", ranking.rank_in_tier(2)
        )
        assert (
            0
            < measure_shuffle_bytes(ranked_df.agg(F.sum("rank")))
            < 7 * len(ids) * len(requests)
        )
    assert_same_rows(
        search_run.answers(2, tastes),
        run_sql(build.data_dir, search_sql.PERSONAL_RANKINGS),
    )


def test_common_term_hits_outside_top_k_are_pruned_before_shuffle(spark, tmp_path):
    ids = np.random.default_rng(0).choice(10**12, 20_000, replace=False).tolist()
    movies = [(movie_id, f"the of a w{i % 20}", None) for i, movie_id in enumerate(ids)]
    requests = [(i, f"the of a w{i}", "1", None) for i in range(20)]
    build = Build(
        spark, write_tables(tmp_path, movies=movies, search_requests=requests)
    )
    hits_df = Matcher.of(build.index, build.requests).top_hits()
    assert 0 < measure_shuffle_bytes(hits_df, by="query_key") < 6 * len(ids)
    assert sorted(row.movie_id for row in hits_df.collect()) == sorted(ids)


def test_short_titles_do_not_increase_probe_fanout(spark, tmp_path):
    movies = [
        (movie_id, "toy " * 40 if movie_id < 20 else f"toy w{movie_id}", None)
        for movie_id in range(2000)
    ]
    build = Build(
        spark,
        write_tables(tmp_path, movies=movies, search_requests=[(1, "toy", "1", None)]),
    )
    matcher = Matcher.of(
        build.index, build.requests, tiling=TilingConfig(postings_per_cell=400)
    )
    assert matcher._probes.filter("shelf is not null").count() == 1
    assert matcher.hit_counts().first().total_hits == len(movies)


def test_documents_are_not_replicated_per_small_probe_batch(spark):
    n_cores = spark.sparkContext.defaultParallelism
    partition_exprs = (
        "string(null) as anchor",
        "bigint(null) as df",
        "id div 1000000 as shelf",
    )
    documents_df = spark.range(10).selectExpr(*partition_exprs, "id as kind")
    probes_df = spark.range(1000 * n_cores).selectExpr(
        *partition_exprs, "id as probe_key"
    )

    def measure_tile(documents: pa.Table, probes: pa.Table) -> pa.Table:
        return pa.table(
            {"copies": [len(documents)], "pairs": [len(documents) * len(probes)]}
        )

    tile_sizes_df = TilingConfig(probes_per_cell=100).apply(
        documents_df, probes_df, 10, measure_tile, "copies bigint, pairs bigint"
    )
    assert collect_tuples(tile_sizes_df.groupBy().sum()) == [
        (10 * n_cores, 10 * probes_df.count())
    ]


def test_single_heavy_user_does_not_reshuffle_all_ratings(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    movies = [(movie_id, "toy", None) for movie_id in range(5)]
    ratings = [
        (user_id, movie_id, rng.uniform(1, 5), None)
        for user_id in range(50)
        for movie_id in range(500 if user_id else 1001)
    ]
    requests = [(user_id, "toy", str(user_id), None) for user_id in range(50)]
    build = Build(
        spark,
        write_tables(
            tmp_path, movies=movies, ratings=ratings, search_requests=requests
        ),
    )
    search_run = Search.run(build.index, build.requests)
    shuffle_bytes = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: shuffle_bytes.append(measure_shuffle_bytes(df)) or materialize(df),
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        search_run.answers(2, Tastes(build.ratings.filter("user_id > 0"), build.means))
        baseline_bytes = shuffle_bytes[-1]
        results_df = search_run.answers(2, Tastes(build.ratings, build.means))
    assert shuffle_bytes[-1] < 1.5 * baseline_bytes
    assert_same_rows(results_df, run_sql(build.data_dir, search_sql.PERSONAL_RANKINGS))


def test_training_does_not_shuffle_unrated_movies(spark, build):
    replicated_df = build.vectors.rows.withColumn(
        "movie_id", F.explode(F.expr("sequence(movie_id, 59999, 60)"))
    )
    replicated_vectors = MovieVectors(
        materialize(replicated_df), build.vectors.n_features
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        baseline_df, scaled_df = (
            UserForests.train(build.ratings, vectors).trees
            for vectors in (build.vectors, replicated_vectors)
        )
        assert measure_shuffle_bytes(scaled_df) < 2 * measure_shuffle_bytes(baseline_df)
    assert sorted(scaled_df.collect()) == sorted(baseline_df.collect())


def test_varying_features_cover_all_ratings_when_training_rows_are_capped(build):
    def get_varying_features(settings):
        trees_df = UserForests.train(
            build.ratings, build.vectors, settings, with_varying=True
        ).trees
        return {
            (user_id, frozenset(features))
            for user_id, features in trees_df.select("user_id", "varying").collect()
        }

    uncapped = get_varying_features(ForestSettings())
    assert {user_id: len(features) for user_id, features in uncapped} == {
        0: 4,
        1: 14,
        2: 14,
        3: 14,
    }
    assert (
        get_varying_features(ForestSettings(max_training_rows=8, samples_per_shard=300))
        == uncapped
    )
