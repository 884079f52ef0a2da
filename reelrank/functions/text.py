"""Tokenisation of titles and queries, and parsing of genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a sequence of words and numbers. Words may contain apostrophes, periods and colons between
# letters; numbers may contain apostrophes, periods, commas and semicolons between digits. Possessive
# quantifiers match the same text as greedy ones here, but avoid stack overflows on very long tokens.
TOKEN_PATTERN = (
    r"(?:[\p{L}\p{M}_]++(?:['’.:][\p{L}\p{M}]++)*+|\p{Nd}++(?:['’.,;]\p{Nd}++)*+)++"
)


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order. Return null for null input.

    No stop-word removal, stemming or accent folding is applied.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def array_size_or_zero(array_col: Column | str) -> Column:
    """Return the size of an array as a bigint, or 0 if the array is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")


def parse_genres(genres: Column | str) -> Column:
    """Split a ``|``-delimited string into distinct non-empty genre names, without trimming or changing case."""
    return F.array_distinct(F.array_remove(F.split(genres, r"\|"), ""))


def digest(text: Column) -> Column:
    """Hash text of any length to a 128-bit join or grouping key (truncated SHA-256)."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
