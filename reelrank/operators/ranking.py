"""The four ranking tiers. Each adds a signal to the same top-k hits, which are selected by BM25 alone.

1. the BM25 score of the title
2. tier 1 plus the movie's mean rating and the user's own rating
3. tier 2, with a missing user rating imputed from the mean in the user's cluster
4. tier 3 plus the user's rating again, falling back to the prediction of the user's random forest
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelrank.functions.scoring import Bm25, score_sort_keys, sum_signals
from reelrank.operators.clusters import FilledRatings
from reelrank.operators.forests import UserForests
from reelrank.operators.index import TextIndex
from reelrank.operators.ratings import RATING_KEYS
from reelrank.operators.retrieval import MAX_HITS, Matcher, compute_term_scores
from reelrank.operators.skew import (
    salted_fan_out_join,
    global_top_k,
    copartition_by_task,
    prefilter_by_keys,
    repartition_if_large,
)
from reelrank.session import ROWS_PER_TASK, run_concurrently, task_count
from reelrank.sources.scratch import materialize
from reelrank.sources.sieve import filter_by_key_bitmap
from reelrank.sources.store import Workspace

SIGNALS_BY_TIER = {
    1: ["bm25_score"],
    2: ["bm25_score", "avg_rating", "user_rating"],
    3: ["bm25_score", "avg_rating", "user_rating_after_clustering"],
    4: [
        "bm25_score",
        "avg_rating",
        "user_rating_after_clustering",
        "user_rating_after_rfc",
    ],
}
# Users with at most this many ratings have all of them attached to each of their requests.
MAX_CARRIED_VALUES = 1000

_REQUEST_KEYS = ["user_id", "query_no"]
_HIT_COLUMNS = ["text_rank", "movie_id", "bm25_score"]
_BATCH_KEYS = ["task", "query_no", "salt"]


@dataclass(frozen=True)
class Tastes:
    """User preference data for ranking. Tier 3 also requires ``filled``; tier 4 requires ``filled`` and ``forests``."""

    ratings: DataFrame
    means: DataFrame
    filled: FilledRatings | None = None
    forests: UserForests | None = None

    @classmethod
    def clustered(
        cls, filled: FilledRatings, forests: UserForests | None = None
    ) -> "Tastes":
        return cls(filled.ratings, filled.means, filled, forests)

    @classmethod
    def load(cls, workspace: Workspace, tier: int) -> "Tastes | None":
        """Load the artefacts that ``tier`` requires. Raises ``NotBuiltError`` if any of them has not been built."""
        if tier == 1:
            return None
        if tier == 2:
            store = workspace.store("movie_means")
            return cls(store.read("ratings"), store.read("movie_means"))
        filled = FilledRatings.load(workspace.store("filled_ratings"))
        return cls.clustered(
            filled, UserForests.load(workspace.store("forests")) if tier == 4 else None
        )

    def of_user(self, user_id: int | None) -> "Tastes":
        """Filter to one user, with a predicate that is pushed down to the scans."""
        is_user = F.col("user_id") == user_id
        filled = self.filled and replace(
            self.filled, assignment=self.filled.assignment.filter(is_user)
        )
        return Tastes(
            self.ratings.filter(is_user),
            self.means,
            filled,
            self.forests and self.forests.of_user(user_id),
        )


@dataclass(frozen=True)
class Search:
    """A batch of parsed ``requests`` and the top ``size`` ``hits`` of each distinct query.

    Both identify a query by ``query_no``, which is much cheaper to shuffle than its key. ``lists`` stores the hits as
    one row per query: arrays of ``movie_id``, ``bm25_score`` and ``text_rank``, plus the list's MinHash in ``family``.
    """

    index: TextIndex
    requests: DataFrame
    lists: DataFrame
    size: int = MAX_HITS

    @classmethod
    def run(
        cls,
        index: TextIndex,
        requests: DataFrame,
        size: int = MAX_HITS,
        bm25: Bm25 = Bm25(),
    ) -> "Search":
        queries = (
            requests.select("query_key")
            .distinct()
            .withColumn("query_no", F.monotonically_increasing_id())
        )
        spark = requests.sparkSession
        queries, matcher = run_concurrently(
            spark,
            partial(materialize, queries),
            lambda: Matcher.of(index, requests, bm25),
        )
        lists = matcher.top_lists(size, numbers=queries).withColumnRenamed(
            "rank", "text_rank"
        )
        numbered_dfs = requests.join(queries, "query_key"), _with_minhash(lists)
        return cls(
            index,
            *run_concurrently(
                spark, *(partial(materialize, df) for df in numbered_dfs)
            ),
            size,
        )

    @classmethod
    def run_one(
        cls, index: TextIndex, request: DataFrame, size: int = MAX_HITS
    ) -> tuple["Search", Column]:
        """Run a single request without batch optimisations. Also return its match count before the top-k limit."""
        scores = compute_term_scores(index, request).groupBy("query_key", "movie_id")
        matches = materialize(scores.agg(F.sum("term_score").alias("bm25_score")))
        hits = global_top_k(
            matches, score_sort_keys("bm25_score", "movie_id"), size
        ).withColumnRenamed("rank", "text_rank")
        request, hits = (
            df.withColumn("query_no", F.xxhash64("query_key")) for df in (request, hits)
        )
        ranked = hits.groupBy("query_no").agg(
            F.sort_array(F.collect_list(F.struct(*_HIT_COLUMNS))).alias("hits")
        )
        lists = materialize(
            _with_minhash(
                ranked.select("query_no", *(f"hits.{name}" for name in _HIT_COLUMNS))
            )
        )
        return cls(index, request, lists, size), matches.agg(F.count("*")).scalar()

    @property
    def hits(self) -> DataFrame:
        """The hit lists exploded to one row per distinct query and hit."""
        return self.lists.select("query_no", F.inline(F.arrays_zip(*_HIT_COLUMNS)))

    def signals(
        self,
        tier: int,
        preferences: Tastes | None = None,
        with_titles: bool = False,
        per_user: DataFrame | None = None,
        per_pair: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per request and hit, with the signals of all tiers up to ``tier``.

        The output is much larger than any input, so it is never shuffled: each signal is joined to the hits or the
        requests before the fan-out join. So are the columns of ``per_user`` and the one value column of ``per_pair``.
        """
        if tier not in SIGNALS_BY_TIER:
            raise ValueError(
                f"There is no tier {tier}; choose from {sorted(SIGNALS_BY_TIER)}"
            )

        def prefilter_movies(df: DataFrame) -> DataFrame:
            return (
                prefilter_by_keys(df, self.hits, ["movie_id"])
                if self._most_rows <= ROWS_PER_TASK
                else df
            )

        def prefilter_users(df: DataFrame) -> DataFrame:
            return prefilter_by_keys(df, self.requests, ["user_id"])

        requests = self.requests.select("request_id", *_REQUEST_KEYS).join(
            self.lists.select("query_no", "family"), "query_no"
        )
        movie_tables, lookup_exprs = [], {}
        if with_titles:
            movie_tables.append(
                prefilter_movies(self.index.documents.select("movie_id", "title"))
            )
        if per_user is not None:
            requests = requests.join(prefilter_users(per_user), "user_id", "left")
        if per_pair is not None:
            (value_col,) = per_pair.drop(*RATING_KEYS).columns
            requests = self._with_map(requests, prefilter_users(per_pair), value_col)
            lookup_exprs[value_col] = F.try_element_at(value_col, "movie_id")
        if tier >= 2:
            movie_tables.append(
                prefilter_movies(preferences.means.select("movie_id", "avg_rating"))
            )
            user_ratings = prefilter_users(
                preferences.ratings.selectExpr(*RATING_KEYS, "rating as user_rating")
            )
            requests = self._with_map(requests, user_ratings, "user_rating")
            lookup_exprs["user_rating"] = F.try_element_at("user_rating", "movie_id")
        if tier >= 3:
            cluster_means = (
                prefilter_movies(preferences.filled.cluster_means)
                .filter("cluster_id is not null")
                .groupBy("movie_id")
            )
            movie_tables.append(
                cluster_means.agg(
                    _collect_map("cluster_id", "avg_rating").alias("cluster_rating")
                )
            )
            requests = requests.join(
                prefilter_users(
                    preferences.filled.assignment.select("user_id", "cluster_id")
                ),
                "user_id",
                "left",
            )
            lookup_exprs["cluster_rating"] = F.try_element_at(
                "cluster_rating", "cluster_id"
            )
        if tier >= 4:
            requests = requests.join(
                self._predictions(preferences.forests), _REQUEST_KEYS, "left"
            )
            lookup_exprs["predicted"] = F.try_element_at("predicted", "text_rank")
        requests = materialize(requests) if lookup_exprs else requests
        signals_df = self._with_hits(requests, movie_tables).withColumns(lookup_exprs)
        if tier >= 3:
            signals_df = signals_df.withColumn(
                "user_rating_after_clustering",
                F.coalesce("user_rating", "cluster_rating"),
            )
        if tier >= 4:
            signals_df = signals_df.withColumn(
                "user_rating_after_rfc", F.coalesce("user_rating", "predicted")
            )
        return signals_df

    def answers(
        self, tier: int, preferences: Tastes | None = None, *extra_cols: Column | str
    ) -> DataFrame:
        """Return each request's ranked hits with titles, the tier's signals and, from tier 2 onwards, their sum.

        ``extra_cols`` are additional columns from ``signals``, such as ``user_rating``, or expressions over them.
        """
        signals_df = self.signals(tier, preferences, with_titles=True)
        rank = rank_in_tier(tier).alias("rank")
        final_score = (
            [sum_signals(*SIGNALS_BY_TIER[tier]).alias("final_score")]
            if tier > 1
            else []
        )
        return signals_df.select(
            "request_id",
            "movie_id",
            rank,
            "title",
            *SIGNALS_BY_TIER[tier],
            *final_score,
            *extra_cols,
        )

    @cached_property
    def _most_rows(self) -> int:
        return self.requests.count() * min(self.size, self.index.totals.n_docs)

    def _with_hits(
        self, requests: DataFrame, movie_tables: list[DataFrame]
    ) -> DataFrame:
        """Return one row per request and hit, enriched with the columns of ``movie_tables``.

        Hit lists are shuffled as arrays. Overlapping lists usually share a task, which looks up each movie only once.
        """
        n_tasks = task_count(requests.sparkSession, self._most_rows)
        requests, lists = copartition_by_task(
            requests, self.lists, "query_no", "request_id", "family", n_tasks
        )
        hits = lists.selectExpr(
            *_BATCH_KEYS, "posexplode(arrays_zip(movie_id, bm25_score)) as (place, hit)"
        )
        # There are no nulls: dropna() makes both uses of the hits read the same columns, so Spark reuses the shuffle.
        hits = hits.selectExpr(*_BATCH_KEYS, "hit.*", "place + 1 as text_rank").dropna()
        if movie_tables:
            movies = repartition_if_large(
                hits.select("task", "movie_id").distinct(), self._most_rows, "movie_id"
            )
            for table in movie_tables:
                movies = movies.join(table, "movie_id", "left")
            hits = hits.join(
                movies.repartitionById(n_tasks, "task").hint("shuffle_hash"),
                ["task", "movie_id"],
                "left",
            )
        return hits.join(requests.hint("shuffle_hash"), _BATCH_KEYS)

    def _with_map(
        self, requests: DataFrame, values: DataFrame, value_col: str
    ) -> DataFrame:
        """Attach the user's ``values`` to each request as a map from ``movie_id`` to ``value_col``.

        For users with many values, only the request's hits are included, which bounds the map size.
        """
        values = materialize(filter_by_key_bitmap(values, self.requests, ["user_id"]))
        heavy_users = materialize(
            values.groupBy("user_id")
            .count()
            .filter(F.col("count") > MAX_CARRIED_VALUES)
        )
        map_agg = _collect_map("movie_id", value_col)
        full_maps = (
            values.join(heavy_users, "user_id", "left_anti")
            .groupBy("user_id")
            .agg(map_agg.alias(value_col))
        )
        if heavy_users.isEmpty():
            return requests.join(full_maps, "user_id", "left")
        heavy_requests = materialize(
            self.requests.join(heavy_users, "user_id").select(_REQUEST_KEYS).distinct()
        )
        hits = prefilter_by_keys(self.hits, heavy_requests, ["query_no"])
        pairs = salted_fan_out_join(
            heavy_requests, hits, "query_no", asker_id="user_id"
        )
        pairs = repartition_if_large(
            pairs,
            heavy_requests.count() * min(self.size, self.index.totals.n_docs),
            *RATING_KEYS,
        )
        hit_values = pairs.join(
            filter_by_key_bitmap(values, heavy_users, ["user_id"]), RATING_KEYS
        )
        requests = requests.join(
            hit_values.groupBy(_REQUEST_KEYS).agg(map_agg.alias("of_hits")),
            _REQUEST_KEYS,
            "left",
        )
        # The full maps are most of the data, so join them last; later joins on user_id then reuse the partitioning.
        return (
            requests.join(full_maps, "user_id", "left")
            .withColumn(value_col, F.coalesce(value_col, "of_hits"))
            .drop("of_hits")
        )

    def _predictions(self, forests: UserForests) -> DataFrame:
        """Return a ``predicted`` array per user and query, with one rating per hit in text rank order."""
        user_queries = self.requests.select(_REQUEST_KEYS).distinct()
        lists = repartition_if_large(
            self.hits.selectExpr("query_no", "text_rank as place", "movie_id"),
            self._most_rows,
            "movie_id",
        )
        return forests.narrowed_to(self.requests).predict_lists(
            user_queries, lists, "query_no", self._most_rows
        )


def request_window() -> WindowSpec:
    """Return a per-request window over ``Search.signals``, where each request's rows are already colocated."""
    return Window.partitionBy(*_BATCH_KEYS, "request_id")


def rank_by(score: Column) -> Column:
    """Rank the rows of ``Search.signals`` by ``score`` within each request. The top-k limit bounds the window size."""
    return F.row_number().over(
        request_window().orderBy(*score_sort_keys(score, "movie_id"))
    )


def rank_in_tier(tier: int) -> Column:
    return (
        F.col("text_rank")
        if tier == 1
        else rank_by(sum_signals(*SIGNALS_BY_TIER[tier]))
    )


def _with_minhash(lists: DataFrame) -> DataFrame:
    """Add the MinHash of each list's movies as ``family``. The more two lists overlap, the likelier they share it."""
    return lists.withColumn(
        "family", F.expr("array_min(transform(movie_id, movie -> xxhash64(movie)))")
    )


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))
