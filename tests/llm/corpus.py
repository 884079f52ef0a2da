"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "id key row bucket component hash count block host path ids secrets score kept verdict digest a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "İ ß é e\u0301 漢字 😀 \x00 ▁",
    "w" * 70_000,
    "la " * 30_000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic words with Zipf-like frequencies."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ri so tu va wy".split()
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Replace a random ``fraction`` of the words in ``text`` with new words."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), round(fraction * len(words))):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows, columns: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that test for name collisions."""
    df = spark.createDataFrame(list(rows), columns).coalesce(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
