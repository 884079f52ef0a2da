"""Exactly-once micro-batch processing of a Parquet file stream into a store."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from reelrank.plans.build import Build
from reelrank.sources.scratch import materialize, short_lived_results
from reelrank.sources.store import Store, get_folder_lock
from reelrank.sources.tables import SCHEMAS

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """Source and trigger settings for a stream.

    ``inbox`` is the landing folder for Parquet files. If unset, the input table is replayed in a few
    batches, as in a backfill. With a trigger ``interval`` such as ``"10 seconds"`` the job runs until it is stopped;
    otherwise it exits after processing all available data.
    """

    inbox: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None


def consume_stream(
    builder: Build,
    table_name: str,
    feed: Feed,
    store: Store,
    process_batch: Callable[[Store, DataFrame], None],
) -> Store:
    """Call ``process_batch`` on each new micro-batch, read with the schema of ``table_name``, and return the updated store.

    A batch's writes are committed atomically with its batch id. If the job stops after that commit but before
    Spark checkpoints the batch, the replayed batch is detected and skipped.
    """
    spark = builder.spark
    source_id = feed.inbox or builder.stamp(table_name)
    state_key = f"stream of {source_id}"

    def register_stream(latest_store: Store) -> None:
        if state_key not in latest_store.notes:
            latest_store.notes[state_key] = _open_stream(
                builder, table_name, feed, f"{store.folder}/streams/{uuid4().hex}"
            )

    stream_state = (
        store if state_key in store.notes else store.update(register_stream)
    ).notes[state_key]

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_if_new(latest_store: Store) -> None:
            if batch_id > latest_store.notes[state_key]["last_batch"]:
                with short_lived_results(spark):
                    process_batch(latest_store, materialize(batch_df, into=spark))
                latest_store.notes[state_key] = stream_state | {"last_batch": batch_id}

        store.update(apply_if_new)

    stream_df = (
        spark.readStream.schema(SCHEMAS[table_name])
        .option(
            "maxFilesPerTrigger",
            feed.files_per_batch or stream_state["files_per_batch"],
        )
        .parquet(stream_state["inbox"])
    )
    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", stream_state["checkpoint"]
    )
    with get_folder_lock(stream_state["checkpoint"]):
        writer.trigger(**trigger).start().awaitTermination()
    return Store(spark, store.folder)


def _open_stream(builder: Build, table_name: str, feed: Feed, folder: str) -> dict:
    stream_state = {
        "inbox": feed.inbox,
        "files_per_batch": 1000,
        "checkpoint": f"{folder}/checkpoint",
        "last_batch": -1,
    }
    if feed.inbox is None:
        source_df = builder.table(table_name)
        stream_state |= {
            "inbox": f"{folder}/inbox",
            "files_per_batch": max(1, source_df.rdd.getNumPartitions()),
        }
        source_df.repartition(
            REPLAY_BATCHES * stream_state["files_per_batch"]
        ).write.parquet(stream_state["inbox"])
    return stream_state
