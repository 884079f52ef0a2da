"""Column expressions for relevance scoring, ranking and deterministic sampling."""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bm25:
    """Okapi BM25 (Robertson and Zaragoza, 2009). Each term contributes ``bm25_idf * impact``.

    Set ``scaled=False`` to omit the constant factor ``k1 + 1``, as some search engines do. This does not affect
    text-only ranking, but it changes the weight of the text score relative to ratings.
    """

    k1: float = 1.2
    b: float = 0.75
    scaled: bool = True

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 1:
            raise ValueError("BM25 needs k1 >= 0 and 0 <= b <= 1")

    def impact(self, avgdl: float | None) -> Column:
        """Return the BM25 term-frequency component for a posting's ``tf``, normalised by document length ``dl``."""
        length_norm = 1 - self.b + self.b * F.col("dl") / F.lit(avgdl).cast("double")
        return (
            (self.k1 + 1 if self.scaled else 1.0)
            * F.col("tf")
            / (F.col("tf") + self.k1 * length_norm)
        )


def bm25_idf(n_docs: int) -> Column:
    """Return the inverse document frequency of a term found in ``df`` of ``n_docs`` documents. Always positive."""
    return F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))


def idf(n_records: int) -> Column:
    """Return the unsmoothed inverse document frequency used by TF-IDF."""
    return F.log(n_records / F.col("df"))


def sum_signals(*signals: str) -> Column:
    """Return the unweighted sum of the signal columns, treating nulls as zero."""
    return reduce(add, (F.coalesce(signal, F.lit(0.0)) for signal in signals))


def score_sort_keys(
    score: Column | str, tiebreaker_col: str, decimals: int = 6
) -> list[Column]:
    """Return sort keys for descending score. Scores are rounded so floating-point summation order cannot break ties."""
    score = F.col(score) if isinstance(score, str) else score
    return [-F.rint(score * 10.0**decimals), F.col(tiebreaker_col)]


def hash_uniform(seed: int, *key: str) -> Column:
    """Hash the seed and key columns to a deterministic pseudo-random number between 0 and 1."""
    return F.xxhash64(F.lit(seed), *key) / 2.0**64 + 0.5
