"""Read CSV files as numbered lines, so that every rejected record can be traced to its file and line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.scratch import materialize


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the UTF-8 files in ``input_dir`` as ``(line_id, file_name, line_no, line_text)``.

    ``line_no`` starts at 1 in each file, and ``line_id`` runs across all files in name order. Large
    files are read in parallel splits; only one summary row per split is sorted in a single partition.
    """
    lines_df = materialize(
        spark.read.schema("line_text string")
        .text(input_dir)
        .select(
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_order"),
            "line_text",
        )
    )
    split_keys = ["file_path", "split_start"]
    preceding_splits = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_offset(window: Window):
        return (
            F.coalesce(F.sum("n_lines").over(window), F.lit(0))
            - F.col("first_read")
            + 1
        )

    offsets_df = (
        lines_df.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.min("read_order").alias("first_read"))
        .select(
            *split_keys,
            compute_offset(preceding_splits).alias("id_shift"),
            compute_offset(preceding_splits.partitionBy("file_path")).alias("no_shift")
        )
    )
    return lines_df.join(offsets_df, split_keys).select(
        (F.col("read_order") + F.col("id_shift")).alias("line_id"),
        "file_name",
        (F.col("read_order") + F.col("no_shift")).alias("line_no"),
        "line_text",
    )
