"""Streaming jobs that consume search requests.

Duplicates can arrive at any time and late requests are never dropped, so no watermark could expire the deduplication
state. Seen request ids are therefore kept in a stored table, committed with the results, rather than in streaming state.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import array_size_or_zero, tokenize
from reelrank.operators.requests import get_invalid_requests, parse_requests
from reelrank.operators.skew import prefilter_by_keys
from reelrank.plans.build import Build
from reelrank.plans.serving import Served
from reelrank.session import run_concurrently
from reelrank.sources.store import Store
from reelrank.sources.tables import SCHEMAS
from reelrank.streaming.runner import Feed, consume_stream

_REQUEST_OUTCOMES = ("invalid", "no_tokens", "no_match", "answered")
_COUNT_COLUMNS = ("n_requests", *(f"n_{outcome}" for outcome in _REQUEST_OUTCOMES))


def search_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tier: int = 2,
    feed: Feed = Feed(),
) -> DataFrame:
    """Build the artefacts for ``tier``, answer requests in micro-batches, and return all answers written."""
    builder = Build(spark, data_dir, output)
    builder.prepare(tier)
    return serve(builder, Served.as_built(builder.workspace, tier), feed)


def serve(builder: Build, snapshot: Served, feed: Feed) -> DataFrame:
    """Answer a request stream from a fixed snapshot, pushing each batch's terms, users and hits down as scan filters."""

    def answer_batch(store: Store, batch_df: DataFrame) -> None:
        requests_df = _log_new_requests(store, batch_df)
        search = replace(
            snapshot, index=snapshot.index.narrowed_to(requests_df)
        ).search(requests_df)
        run_concurrently(
            builder.spark,
            lambda: store.append(
                "answers", search.answers(snapshot.tier, snapshot.tastes)
            ),
            lambda: store.append(
                "quarantine",
                get_invalid_requests(requests_df).filter(F.lit(snapshot.tier > 1)),
            ),
        )

    return _consume_requests(
        builder, feed, f"tier_{snapshot.tier}_stream", answer_batch, "answers"
    )


def request_health_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain daily request counts by outcome: invalid, no tokens, no match or answered."""
    builder = Build(spark, data_dir, output)
    terms_df = (
        builder.movies.select(F.explode(tokenize("title")).alias("term"))
        .distinct()
        .sortWithinPartitions("term")
    )
    vocabulary_store = builder.ensure(
        "vocabulary",
        [builder.catalog_version],
        lambda store: store.write("terms", terms_df),
    )

    def update_daily_counts(store: Store, batch_df: DataFrame) -> None:
        counts_df = _count_daily_outcomes(
            _log_new_requests(store, batch_df), vocabulary_store.read("terms")
        )
        if store.has("daily_counts"):
            grouped_by_date = counts_df.unionByName(store.read("daily_counts")).groupBy(
                "request_date"
            )
            counts_df = grouped_by_date.agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        store.write("daily_counts", counts_df)

    return _consume_requests(
        builder, feed, "request_health", update_daily_counts, "daily_counts"
    )


def _count_daily_outcomes(requests_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    query_terms_df = requests_df.select("request_id", F.explode("words").alias("term"))
    known_terms_df = prefilter_by_keys(vocabulary, query_terms_df, ["term"])
    matched_df = (
        query_terms_df.join(known_terms_df, "term")
        .selectExpr("request_id", "true as matched")
        .distinct()
    )
    outcome = (
        F.when(F.isnull("user_id"), "invalid")
        .when(array_size_or_zero("words") == 0, "no_tokens")
        .when(F.isnull("matched"), "no_match")
        .otherwise("answered")
    )
    return (
        requests_df.join(matched_df, "request_id", "left")
        .groupBy(F.to_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("n_requests"),
            *(
                F.count_if(outcome == name).alias(f"n_{name}")
                for name in _REQUEST_OUTCOMES
            ),
        )
    )


def _consume_requests(
    builder: Build,
    feed: Feed,
    artefact: str,
    process_batch: Callable[[Store, DataFrame], None],
    result_table: str,
) -> DataFrame:
    """Consume the request stream until it ends and return ``result_table``, which is empty if no requests arrived."""
    store = consume_stream(
        builder,
        "search_requests",
        feed,
        builder.workspace.store(artefact),
        process_batch,
    )
    if not store.has(result_table):
        process_batch(
            store, builder.spark.createDataFrame([], SCHEMAS["search_requests"])
        )
    return store.read(result_table)


def _log_new_requests(store: Store, batch_df: DataFrame) -> DataFrame:
    """Deduplicate against earlier batches, append the new requests to the ``requests`` table, and return them parsed."""
    if not store.has("requests"):
        first_batch_df = store.append("requests", parse_requests(batch_df))
        store.bucket("requests", ["request_id"])
        return first_batch_df
    seen_ids_df = prefilter_by_keys(
        store.read("requests", around=batch_df).select("request_id"),
        batch_df,
        ["request_id"],
    )
    return store.append(
        "requests",
        parse_requests(batch_df.join(seen_ids_df, "request_id", "left_anti")),
    )
