"""Strict parsing of typed values and CSV fields. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one CSV field: quoted (inner quotes escaped by doubling), unquoted (no leading quote), or empty.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",][^,]*+|)'


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def parse_id(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null if it is malformed or overflows."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_rating(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double. Return null if malformed or not finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z") & is_finite(value), value)


def _record_pattern(n_fields: int) -> str:
    return r"\A" + ",".join([_CSV_FIELD_PATTERN] * n_fields) + r"\z"


def is_csv_record(line: Column, n_fields: int) -> Column:
    """Check that a line has exactly ``n_fields`` fields with valid quoting.

    Spark's CSV reader silently repairs invalid quoting, so it cannot detect these malformed records.
    """
    return line.rlike(_record_pattern(n_fields))


def csv_field(line: Column, n_fields: int, position: int) -> Column:
    """Extract and unquote the field at zero-based ``position``. Return null if it is empty or the line is malformed."""
    raw = F.regexp_extract(line, _record_pattern(n_fields), position + 1)
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )
