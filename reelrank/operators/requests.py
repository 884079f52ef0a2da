"""Validate search requests and normalise their queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import parse_id
from reelrank.functions.text import digest, tokenize


def with_query_key(df: DataFrame, text: Column | str) -> DataFrame:
    """Add the query's sorted tokens as ``words`` and their hash as ``query_key``.

    Queries that differ only in case, punctuation or word order share a key and are searched once.
    """
    return df.withColumn("words", F.sort_array(tokenize(text))).withColumn(
        "query_key", digest(F.concat_ws(" ", "words"))
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse their query and ``user_id``, which is null for invalid requests.

    Rows with the same ``request_id`` are assumed to be exact duplicates.
    """
    return with_query_key(requests.distinct(), "query_text").withColumn(
        "user_id", parse_id(F.col("user_text"))
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("user_id is not null")


def filter_requests_for_tier(requests: DataFrame, tier: int) -> DataFrame:
    """Return the requests that ``tier`` can serve. Tier 1 ignores the user, so it also serves invalid requests."""
    return requests if tier == 1 else filter_valid_requests(requests)


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that cannot be personalised, with their original columns and a ``reason``."""
    invalid_df = requests.filter("user_id is null").drop(
        "words", "query_key", "user_id"
    )
    return invalid_df.withColumn("reason", F.lit("bad_user"))


def create_single_request(
    spark: SparkSession, query: str, user_id: int | None = None
) -> DataFrame:
    """Create one parsed request. The row is materialized because joins on literals would become cross joins."""
    request_df = (
        spark.range(0, 1, numPartitions=1)
        .toDF("request_id")
        .withColumn("user_id", F.lit(user_id).cast("bigint"))
    )
    return spark.createDataFrame(
        with_query_key(request_df, F.lit(query).cast("string")).toArrow()
    )


def user_id_from(text: str) -> int:
    """Parse a user id string using the same rule that ``parse_requests`` applies to DataFrames."""
    digits = text.lstrip("0") or "0"
    if (
        not (text.isascii() and text.isdigit())
        or len(digits) > 19
        or int(digits) >= 2**63
    ):
        raise ValueError(
            f"A user id consists of digits only and fits 64 bits; got {text!r}"
        )
    return int(digits)
