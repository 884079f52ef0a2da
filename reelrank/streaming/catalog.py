"""Streaming ingestion of new and corrected catalog records."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.scoring import bm25_idf
from reelrank.operators.index import TextIndex, get_null_key_records
from reelrank.plans.build import Build
from reelrank.plans.live import Live, change_catalog
from reelrank.session import run_concurrently
from reelrank.sources.store import Store
from reelrank.streaming.runner import Feed, consume_stream


def index_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Upsert ``movie_arrivals`` into the live index, which stays searchable throughout, and return its vocabulary."""
    live = Live(Build(spark, data_dir, output))

    def upsert_batch(store: Store, arrivals_df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: change_catalog(store, arrivals_df),
            lambda: store.append(
                "quarantined_arrivals", get_null_key_records(arrivals_df)
            ),
        )

    index = TextIndex.load(
        consume_stream(
            live.build,
            "movie_arrivals",
            feed,
            live.update(live.hold_index),
            upsert_batch,
        )
    )
    return index.terms.withColumn("bm25_idf", bm25_idf(index.totals.n_docs))
