"""Input tables and their schemas. Timestamps have no time zone and are interpreted as UTC."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "movie_arrivals": (
        "arrival_id bigint, load_no int, movie_id bigint, title string, genres string, edited_at timestamp_ntz"
    ),
    "search_requests": "request_id bigint, query_text string, user_text string, requested_at timestamp_ntz",
    "candidate_pairs": "user_id bigint, movie_id bigint",
    "movie_lines": _LINES_SCHEMA,
    "rating_lines": _LINES_SCHEMA,
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
