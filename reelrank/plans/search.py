"""Jobs that serve search requests.

The ``search_...`` jobs first build their tier's missing artefacts from the input tables, then serve from that build.
Later updates to the workspace are visible to ``serve_requests`` and ``answer_one``, which do not build artefacts.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.scoring import Bm25, sum_signals
from reelrank.operators.index import TextIndex
from reelrank.operators.ranking import (
    SIGNALS_BY_TIER,
    Search,
    Tastes,
    request_window,
    rank_by,
    rank_in_tier,
)
from reelrank.operators.requests import (
    filter_requests_for_tier,
    get_invalid_requests,
    create_single_request,
    user_id_from,
    filter_valid_requests,
)
from reelrank.operators.retrieval import Matcher, compute_term_scores
from reelrank.operators.skew import prepare_for_skew_join
from reelrank.operators.uncut import rank_all_matches
from reelrank.plans.build import Build, CsvArtefactBuilder
from reelrank.plans.serving import Served
from reelrank.session import run_concurrently
from reelrank.sources.store import Workspace
from reelrank.sources.tables import read_table

PAGE_SIZE = 10
EXAMPLE_QUERY = "The Vormel of Melfal"


def search_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tier 1: write the 1,000 most relevant titles for each request, without personalisation."""
    builder = Build(spark, data_dir, output)
    return _serve_from_workspace(builder, run_search(builder, tier=1), 1)


def search_personalized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tier 2: re-rank each valid request's hits using the movie's mean rating and the user's own rating."""
    builder = Build(spark, data_dir, output)
    return _serve_from_workspace(builder, _prepare_and_search(builder, tier=2), 2)


def search_clustered(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters_from: str | None = None,
) -> DataFrame:
    """Tier 3: impute missing ratings from the user's cluster, and save the clustering for tier 4.

    ``clusters_from`` names a workspace whose published cluster assignment replaces the deterministic default.
    """
    builder = Build(spark, data_dir, output)
    cluster_store = (
        Workspace(spark, clusters_from).store("user_clusters")
        if clusters_from
        else None
    )
    search, _ = run_concurrently(
        spark,
        lambda: run_search(builder, tier=3),
        lambda: builder.save_clustering(cluster_store),
    )
    return _serve_from_workspace(builder, search, 3)


def search_with_model(
    spark: SparkSession, data_dir: str, output: str | None = None, prepare: bool = True
) -> DataFrame:
    """Tier 4: add the prediction of the user's random forest, using the clustering saved by tier 3.

    If ``prepare`` is false, a missing index, clustering or forest store raises ``NotBuiltError``.
    """
    builder = Build(spark, data_dir, output)
    if prepare:
        return _serve_from_workspace(builder, _prepare_and_search(builder, tier=4), 4)
    snapshot = Served.as_built(builder.workspace, tier=4)
    return store_rankings(builder, snapshot.search(builder.requests), snapshot)


def search_fitted_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the best of ten k-means runs, then return its tier 3 and tier 4 rankings side by side."""
    builder = Build(spark, data_dir, output)
    search, *_ = run_concurrently(
        spark,
        lambda: run_search(builder, tier=3),
        lambda: builder.save_clustering(builder.fitted_clusters()),
        builder.forests_store,
    )
    # Tier 4 has every tier 3 signal, so compute the tier 3 rank there too and avoid joining the two largest tables.
    tier_3_columns = sum_signals(*SIGNALS_BY_TIER[3]).alias(
        "clustered_score"
    ), rank_in_tier(3).alias("clustered_rank")
    _, combined_df = run_concurrently(
        spark,
        lambda: _serve_from_workspace(builder, search, 3, "user_rating", "cluster_id"),
        lambda: _serve_from_workspace(
            builder, search, 4, "user_rating", "cluster_id", *tier_3_columns
        ),
    )
    cluster_columns = (
        "cluster_id",
        SIGNALS_BY_TIER[3][-1],
        "clustered_score",
        "clustered_rank",
    )
    return combined_df.selectExpr(
        "request_id",
        "movie_id",
        "title",
        *SIGNALS_BY_TIER[2],
        *cluster_columns,
        *_ranking_columns(4, "model"),
    )


def search_with_class_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank tier 4 using the predicted class index instead of its rating, alongside the correctly decoded ranking.

    This measures the impact of skipping label decoding: ``top10_shared`` counts the movies in the top 10 of both.
    """
    builder = Build(spark, data_dir, output)
    search = _prepare_and_search(builder, tier=4)
    preferences = Tastes.load(builder.workspace, 4)
    encoded_preferences = replace(
        preferences, forests=replace(preferences.forests, decode=False)
    )
    on_both_first_pages = F.greatest("rank", "decoded_rank") <= PAGE_SIZE
    rating_source = (
        F.when(F.isnotnull("user_rating"), "own")
        .when(F.isnotnull("predicted"), "model")
        .otherwise("none")
    )
    rankings_df = (
        search.signals(
            4,
            encoded_preferences,
            with_titles=True,
            per_user=preferences.forests.classes(),
        )
        .withColumn(
            "decoded_rating", F.expr("nvl(user_rating, classes[int(predicted)])")
        )
        .withColumn(
            "decoded_rank", rank_by(sum_signals(*SIGNALS_BY_TIER[3], "decoded_rating"))
        )
        .withColumn("rank", rank_in_tier(4))
        .select(
            "request_id",
            "movie_id",
            "rank",
            "title",
            *SIGNALS_BY_TIER[3],
            rating_source.alias("source"),
            F.col("user_rating_after_rfc").alias("model_term"),
            sum_signals(*SIGNALS_BY_TIER[4]).alias("final_score"),
            "decoded_rating",
            "decoded_rank",
            F.count_if(on_both_first_pages)
            .over(request_window())
            .alias("top10_shared"),
        )
    )
    return builder.workspace.publish(
        "class_code_answers",
        rankings_df,
        quarantine=get_invalid_requests(builder.requests),
    )


def serve_requests(
    spark: SparkSession, data_dir: str, output: str, tier: int = 4
) -> DataFrame:
    """Serve the requests table from the latest workspace state, including all updates, without building artefacts.

    Raises ``NotBuiltError`` if an artefact the tier requires is missing or needs a refresh.
    """
    builder = Build(spark, data_dir, output)
    snapshot = Served.latest(builder.workspace, tier)
    return store_rankings(builder, snapshot.search(builder.requests), snapshot)


def serve_one_request(
    spark: SparkSession,
    data_dir: str,
    query: str = EXAMPLE_QUERY,
    user: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Prepare all tiers, then serve one request in tiers 1, 3 and 4. ``user`` defaults to the most active user."""
    user_id = None if user is None else user_id_from(user)
    builder = Build(spark, data_dir, output)
    builder.prepare(tier=4)
    if user_id is None:
        user_id = _find_most_active_user(builder.ratings)
    tier_searches = (
        partial(Served.as_built(builder.workspace, tier).answer_one, query, user_id)
        for tier in (1, 3, 4)
    )
    text_ranking_df, clustered_ranking_df, model_ranking_df = run_concurrently(
        spark, *tier_searches
    )
    return (
        text_ranking_df.selectExpr(
            "movie_id", "title", "bm25_score", "rank as text_rank"
        )
        .join(
            clustered_ranking_df.selectExpr(
                "movie_id", "avg_rating", *_ranking_columns(3, "clustered")
            ),
            "movie_id",
        )
        .join(
            model_ranking_df.selectExpr(
                "movie_id", *_ranking_columns(4, "model"), "total_hits"
            ),
            "movie_id",
        )
    )


def search_one_request(
    spark: SparkSession,
    data_dir: str | None,
    query: str = EXAMPLE_QUERY,
    user: str | None = None,
    output: str | None = None,
    movies_csv: str | None = None,
    ratings_csv: str | None = None,
) -> DataFrame:
    """Build tier 2 from CSV input and return the ranking for one query. ``user`` defaults to the most active user."""
    user_id = None if user is None else user_id_from(user)
    builder = CsvArtefactBuilder(spark, data_dir, output, movies_csv, ratings_csv)
    _, user_id = run_concurrently(
        spark,
        lambda: builder.prepare(tier=2),
        lambda: _find_most_active_user(builder.ratings) if user is None else user_id,
    )
    return Served.as_built(builder.workspace, tier=2).answer_one(query, user_id)


def answer_one(
    workspace: Workspace, query: str, user: int | str | None, tier: int
) -> DataFrame:
    """Serve one query from the latest workspace state, ordered by rank. A string ``user`` must be all digits."""
    return Served.latest(workspace, tier).answer_one(
        query, user_id_from(user) if isinstance(user, str) else user
    )


def bm25_all_matches(
    spark: SparkSession,
    data_dir: str,
    query: str = "The VORMEL, vormel of Dracly (2023)",
    k1: float = Bm25.k1,
    b: float = Bm25.b,
) -> DataFrame:
    """Return each query term's contribution to the BM25 score of every matching title."""
    request_df = create_single_request(spark, query)
    index = TextIndex.of(read_table(spark, data_dir, "movies")).only(
        request_df.first().words or []
    )
    total_score = F.sum("term_score").over(Window.partitionBy("movie_id"))
    return compute_term_scores(index, request_df, Bm25(k1, b)).select(
        "movie_id",
        "term",
        "query_tf",
        "tf",
        "dl",
        "df",
        "term_score",
        total_score.alias("bm25_score"),
    )


def approx_top_hits(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``size`` hits per request. A small limit prunes well enough that no approximation is needed."""
    builder = Build(spark, data_dir, output)
    index, requests_df = run_concurrently(
        spark, lambda: builder.index, lambda: builder.requests
    )
    hits_df = prepare_for_skew_join(Matcher.of(index, requests_df).top_hits(size))
    return requests_df.join(hits_df, "query_key").select(
        "request_id", "rank", "movie_id", "bm25_score"
    )


def search_rerank_uncut(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each request's first tier 2 page over all matches, flagging titles that the 1,000-hit limit would drop."""
    builder = Build(spark, data_dir, output)
    requests_df, _ = run_concurrently(
        spark,
        lambda: filter_valid_requests(builder.requests),
        lambda: builder.prepare(tier=2),
    )
    return rank_all_matches(
        builder.index, requests_df, Tastes.load(builder.workspace, 2), size
    )


def run_search(builder: Build, tier: int) -> Search:
    """Search the stored index for the requests that ``tier`` can serve."""
    index, requests_df = run_concurrently(
        builder.spark, lambda: builder.index, lambda: builder.requests
    )
    return Search.run(index, filter_requests_for_tier(requests_df, tier))


def store_rankings(
    builder: Build, search: Search, snapshot: Served, *extra_columns: Column | str
) -> DataFrame:
    """Rank the hits and write the tier's results. Tiers 2 and above also quarantine invalid requests."""
    quarantine_tables = (
        {"quarantine": get_invalid_requests(builder.requests)}
        if snapshot.tier > 1
        else {}
    )
    rankings_df = search.answers(snapshot.tier, snapshot.tastes, *extra_columns)
    return builder.workspace.publish(
        f"tier_{snapshot.tier}_answers", rankings_df, **quarantine_tables
    )


def _prepare_and_search(builder: Build, tier: int) -> Search:
    """Run the search while the tier's other artefacts are being built, since retrieval needs only the index."""
    return run_concurrently(
        builder.spark, lambda: run_search(builder, tier), lambda: builder.prepare(tier)
    )[0]


def _serve_from_workspace(
    builder: Build, search: Search, tier: int, *extra_columns: Column | str
) -> DataFrame:
    return store_rankings(
        builder, search, Served.as_built(builder.workspace, tier), *extra_columns
    )


def _ranking_columns(tier: int, prefix: str) -> list[str]:
    return [
        SIGNALS_BY_TIER[tier][-1],
        f"final_score as {prefix}_score",
        f"rank as {prefix}_rank",
    ]


def _find_most_active_user(ratings: DataFrame) -> int:
    """Return the user with the most ratings, breaking ties by lowest id, or user 1 if there is none.

    Negative ids are excluded because they are not valid in a request.
    """
    top_user = (
        ratings.filter("user_id >= 0")
        .groupBy("user_id")
        .count()
        .orderBy(F.desc("count"), "user_id")
        .first()
    )
    return top_user.user_id if top_user else 1
