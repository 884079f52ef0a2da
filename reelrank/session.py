"""Helpers for creating a Spark session and running independent steps concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Without this, AQE skips skew join optimisation whenever it would introduce an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The jobs run many short queries, so per-query planning and codegen overhead matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    # Let Python workers reuse the memory of temporary NumPy arrays instead of calling mmap for each one.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 * 2**20),
}
# Approximate cap on narrow rows per task, low enough to sort or aggregate without spilling.
ROWS_PER_TASK = 2_000_000


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("reelrank").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the number of tasks for a stage that is expensive relative to its input size.

    AQE sizes partitions by input bytes, so it would coalesce such a stage into a few long-running tasks.
    The count scales with ``n_rows``, the most rows the stage is expected to hold, to keep task size bounded.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
        -(-n_rows // ROWS_PER_TASK),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so that one step's straggler tasks overlap with other work."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
