"""Bitmap pre-filter that drops most non-matching rows of a large table before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most about 500,000 64-bit words. The false positive rate is roughly 3% per million keys.
SIEVE_BITS = 2**25


def filter_by_key_bitmap(
    table: DataFrame, keys_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus false positives that a later join must drop.

    The keys are broadcast as a bitmap of their hashes, so the broadcast size is bounded regardless of the key count.
    """
    bit_position = F.pmod(
        F.xxhash64(*(F.col(name).cast(table.schema[name].dataType) for name in key)),
        F.lit(SIEVE_BITS),
    )
    word_index = F.shiftright(bit_position, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_position % 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return table.join(
        F.broadcast(bitmap_df),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )
