"""Validate raw CSV lines and parse them into typed records.

Both validators take ``(line_id, file_name, line_no, line_text)`` and return every line with its
typed fields and an ``outcome``: ``header``, ``accepted``, or the first check that it failed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import csv_field, is_csv_record, parse_id, parse_rating
from reelrank.sources.scratch import materialize

# The expected fields of each file type, in order.
CATALOG_FIELDS = ("movie_id", "title", "genres")
RATING_FIELDS = ("user_id", "movie_id", "rating", "timestamp")


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Flag ``malformed``, ``bad_id`` and ``repeated`` records, accepting the first valid record per movie."""
    records = _split_csv_fields(lines, CATALOG_FIELDS).withColumn(
        "movie_id", parse_id(F.col("movie_id"))
    )
    reject_reason = _structural_reject_reason(CATALOG_FIELDS).when(
        F.col("movie_id").isNull(), "bad_id"
    )
    return _settle(
        records.withColumn("fault", reject_reason),
        ["movie_id"],
        winner=F.min("line_id"),
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Flag ``malformed``, ``bad_id``, ``bad_rating`` and ``repeated`` records, accepting the last valid one per pair."""
    typed_cols = {name: parse_id(F.col(name)) for name in ("user_id", "movie_id")}
    typed_cols["rating"] = parse_rating(F.col("rating"))
    records = (
        _split_csv_fields(lines, RATING_FIELDS)
        .drop("timestamp")
        .withColumns(typed_cols)
    )
    reject_reason = (
        _structural_reject_reason(RATING_FIELDS)
        .when(F.col("user_id").isNull() | F.col("movie_id").isNull(), "bad_id")
        .when(F.col("rating").isNull(), "bad_rating")
    )
    return _settle(
        records.withColumn("fault", reject_reason),
        ["user_id", "movie_id"],
        winner=F.max("line_id"),
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed fields of the accepted records."""
    return validated_df.filter("outcome = 'accepted'").drop(
        "line_id", "file_name", "line_no", "line_text", "outcome"
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records as ``(file_name, line_no, line_text, reason)``."""
    return validated_df.filter("outcome not in ('accepted', 'header')").select(
        "file_name", "line_no", "line_text", F.col("outcome").alias("reason")
    )


def count_outcomes(validated_df: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and outcome."""
    return validated_df.groupBy("file_name", "outcome").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def _split_csv_fields(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    line = F.col("line_text")
    return lines.withColumns(
        {name: csv_field(line, len(fields), i) for i, name in enumerate(fields)}
    )


def _structural_reject_reason(fields: tuple[str, ...]) -> Column:
    return F.when(F.col("line_no") == 1, "header").when(
        ~is_csv_record(F.col("line_text"), len(fields)), "malformed"
    )


def _settle(records: DataFrame, key: list[str], winner: Column) -> DataFrame:
    """Accept one valid line per key and flag its duplicates. Joining back on the unique line id avoids skew."""
    records = materialize(records)
    accepted_lines = (
        records.filter("fault is null").groupBy(key).agg(winner.alias("line_id"))
    )
    return (
        records.join(
            accepted_lines.select("line_id", F.lit("accepted").alias("won")),
            "line_id",
            "left",
        )
        .withColumn("outcome", F.coalesce("fault", "won", F.lit("repeated")))
        .drop("fault", "won")
    )
