"""Streaming jobs that consume rating events.

All three jobs merge into the workspace's single live ratings table, and differ only in the derived tables they add.
Every batch updates all of those tables, and jobs that read the same inbox share a checkpoint. The jobs can
therefore run in any order, and each event is applied exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.merged_ratings import merge_events
from reelrank.operators.ratings import get_invalid_ratings
from reelrank.plans.build import Build
from reelrank.plans.live import Live
from reelrank.session import run_concurrently
from reelrank.sources.store import Store
from reelrank.streaming.runner import Feed, consume_stream


def movie_means_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Incrementally update the ratings and movie means that serve tier 2, and return the movie means."""
    live = Live(Build(spark, data_dir, output))
    return _consume_events(live, live.hold_ratings, feed).read("movie_means")


def cluster_means_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Incrementally update the tier 3 serving tables with the clusters frozen, and return the cluster means."""
    live = Live(Build(spark, data_dir, output))
    return _consume_events(live, live.hold_cluster_means, feed).read(
        "frozen_cluster_means"
    )


def cluster_assign_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Assign every user who submits a rating to the nearest frozen centroid, and return the assignments.

    Searches only use the new assignments after the next refresh.
    """
    live = Live(Build(spark, data_dir, output))
    return _consume_events(live, live.hold_placements, feed).read("placements")


def _consume_events(
    live: Live, ensure_tables: Callable[[Store], None], feed: Feed
) -> Store:
    def merge_batch(store: Store, events_df: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda: merge_events(store, events_df),
            lambda: store.append("quarantined_events", get_invalid_ratings(events_df)),
        )

    return consume_stream(
        live.build, "rating_events", feed, live.update(ensure_tables), merge_batch
    )
