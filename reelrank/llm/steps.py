"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.ragged import chunk_by_size
from reelrank.sources.scratch import (
    NO_SUCCESS_MARKER_OPTIONS,
    materialize,
    new_scratch_path,
    ship_package,
    short_lived_results,
)

# A task processes about this many bytes at a time, which keeps its arrays small regardless of Spark's batch size.
CHUNK_BYTES = 2**19
ROW_OVERHEAD_BYTES = 256
SUM_CHUNK = 2**13
SUM_FAN_IN = 1024
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[pa.Array | np.ndarray | list]


def map_chunks(
    df: DataFrame,
    schema: StructType | str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``func`` once per partition, passing its rows in chunks of about ``chunk_bytes``."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in chunk_by_size(_estimate_row_bytes(batch), chunk_bytes)
        )
        for columns in func(chunks):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def replace_last_column(
    df: DataFrame, columns_ddl: str, func: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Replace the last column with the columns in ``columns_ddl``, which ``func`` derives from it row for row."""
    schema = StructType(
        [*df.schema.fields[:-1], *StructType.fromDDL(columns_ddl).fields]
    )
    return map_chunks(
        df,
        schema,
        lambda batches: ([*b.columns[:-1], *func(b.columns[-1])] for b in batches),
    )


def tree_sum(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Sum all rows into an array of fixed ``shape``; ``add_batch`` adds one batch to its partition's total in place.

    The partial sums are merged chunk by chunk in a two-level tree aggregation, so only the final sum is collected.
    """
    n_chunks = -(-prod(shape) // SUM_CHUNK)
    schema = "chunk int, total binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = np.zeros((n_chunks, SUM_CHUNK))
        for batch in batches:
            add_batch(batch, chunks.ravel()[: prod(shape)].reshape(shape))
        nonzero_chunks = np.flatnonzero(chunks.any(axis=1))
        yield nonzero_chunks, [chunks[chunk].tobytes() for chunk in nonzero_chunks]

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(value)
            for batch in batches
            for value in batch["total"].to_pylist()
        )
        yield pa.record_batch({"chunk": pa.array([key[0]]), "total": [total.tobytes()]})

    partials = map_chunks(df, schema, sum_partition).withColumn(
        "tasks", F.floor(F.spark_partition_id() / SUM_FAN_IN)
    )
    merged = (
        partials.groupBy("chunk", "tasks")
        .applyInArrow(merge, schema)
        .groupBy("chunk")
        .applyInArrow(merge, schema)
    )
    result = np.zeros((n_chunks, SUM_CHUNK))
    for chunk, total in merged.collect():
        result[chunk] = np.frombuffer(total)
    return result.ravel()[: prod(shape)].reshape(shape)


def row_key(df: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Only duplicate rows share a key."""
    return F.struct(
        df[id_column].alias("id"), F.xxhash64(df[text_column]).alias("text_hash")
    )


def prepare_for_skew_join(aggregated: DataFrame, key: str) -> DataFrame:
    """Prepare a table that was grouped by the integer ``key`` for a join with rows whose keys may be skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Recomputing the
    key forces that shuffle and is cheaper than materializing the table.
    """
    return aggregated.withColumn(key, F.col(key) + 0)


def materialize_ids(df: DataFrame) -> DataFrame:
    """Materialize a narrow table, such as links, as one file per core instead of one per shuffle partition."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


@contextmanager
def working_files(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up intermediate files so that a multi-step job needs only the disk space of its largest step.

    Within the context, shuffle files are deleted when their step ends, and materialized tables are deleted on exit.
    Yields a function that saves the job's result so that it outlives the context.
    """

    def save_result(df: DataFrame) -> DataFrame:
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            path := new_scratch_path(spark)
        )
        return spark.read.schema(df.schema).parquet(path)

    cleanup_was_enabled = spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_results(spark):
            yield save_result
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "false")


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            sizes += lengths * column.nbytes // max(1, lengths.sum())
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes
