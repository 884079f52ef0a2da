"""Data selection by importance resampling (DSIR; Xie et al., 2023), to find text that resembles a target corpus.

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and keeping the
top k samples k documents without replacement, in proportion to their weights.
"""

from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.scoring import hash_uniform
from reelrank.llm.ragged import Ragged
from reelrank.llm.steps import Columns, replace_last_column, row_key, tree_sum
from reelrank.llm.words import HASH_MULTIPLIER, mix64, words_and_signs
from reelrank.operators.skew import add_global_row_number
from reelrank.sources.scratch import materialize, short_lived_results

PSEUDO_COUNT = 3
_DITTO, _START = np.uint64(1), np.uint64(2)


@dataclass(frozen=True)
class ResamplingConfig:
    """The raw model is fitted on all documents, the target model on a hash-based sample of up to ``max_examples``.

    The examples have an incidental mix of topics and languages, which would dominate the quality signal in long
    texts. The target model is therefore shrunk towards the raw model: in each bucket, only the part of the frequency
    ratio that exceeds a factor of ``tolerance`` is retained.

    ``size`` is the sample size k. It defaults to the number of documents with a log weight of at least
    ``min_log_weight``, which removes about as many documents as are clearly unlike the target.
    """

    size: int | None = None
    min_log_weight: float = -10.0
    n_buckets: int = 10_000
    tolerance: float = 2.0
    max_examples: int = 250_000
    seed: int = 1

    def features(self, texts: pa.Array) -> Ragged:
        """Return the hash buckets of the unigram and the bigram that end at each token.

        A token equal to the previous one is replaced by a sentinel, so all such repeats map to the same feature.
        """
        tokens = words_and_signs(texts)
        unigrams = np.where(tokens.run_starts(), tokens.values, _DITTO)
        previous = np.roll(unigrams, 1)
        previous[tokens.firsts] = _START
        ngrams = np.stack(
            [unigrams, mix64(previous * HASH_MULTIPLIER + unigrams)], axis=1
        ).ravel()
        return Ragged(
            (((ngrams >> 32) * np.uint64(self.n_buckets)) >> 32).view(np.int64),
            2 * tokens.bounds,
        )


def resample(
    documents: DataFrame,
    target_ids: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_features``, ``log_weight``, ``gumbel_key`` and ``selected`` for each input row.

    ``target_ids`` lists the target examples in ``id_column``; null, duplicate and unknown ids are tolerated. With no
    examples, all weights are equal. A text that is null or has no tokens gets a null weight and key, and is never
    selected. Duplicate rows get the same key, and all rows tied with the k-th are selected. Texts are not truncated,
    and other columns are ignored.
    """
    selection = _compute_selection(
        documents, target_ids, config, id_column, text_column
    )
    return selection.select(F.col("key.id").alias(id_column), *selection.columns[1:])


def filter_resampled(
    documents: DataFrame,
    target_ids: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows selected by ``resample``, with all their columns."""
    rejected = _compute_selection(
        documents, target_ids, config, id_column, text_column
    ).filter("not selected")
    return documents.join(
        rejected,
        row_key(documents, id_column, text_column) == rejected["key"],
        "left_anti",
    )


def _compute_selection(
    documents: DataFrame,
    target_ids: DataFrame,
    config: ResamplingConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    texts = documents.select(
        row_key(documents, id_column, text_column), text_column
    ).toDF("key", "text")
    log_ratios = _compute_log_ratios(
        texts, target_ids.select(id_column).toDF("example"), config
    )

    def compute_log_weights(column: pa.Array) -> Columns:
        features = config.features(column)
        log_weights = features.holding(log_ratios[features.values]).sums()
        return features.lengths, pa.array(log_weights, mask=features.lengths == 0)

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "key"), 12) + 0.5
    ) / 2.0**52
    weighted = replace_last_column(
        texts, "n_features bigint, log_weight double", compute_log_weights
    )
    scored = materialize(
        weighted.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform)))
    )
    sample_size = config.size
    if sample_size is None:
        sample_size = scored.filter(
            F.col("log_weight") >= config.min_log_weight
        ).count()
    threshold = _kth_largest(scored.select("gumbel_key").dropna(), sample_size)
    return scored.withColumn(
        "selected", F.coalesce(F.col("gumbel_key") >= threshold, F.lit(False))
    )


def _compute_log_ratios(
    texts: DataFrame, target_ids: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket. Both models are fitted in a single scan."""
    sample_key = hash_uniform(config.seed, "example")
    distinct_ids = target_ids.dropna().distinct()
    presampled = distinct_ids.filter(
        sample_key * distinct_ids.count() < 2 * config.max_examples + 100
    )
    examples = presampled.orderBy(sample_key, "example").limit(config.max_examples)
    labeled = texts.join(
        F.broadcast(materialize(examples)), F.col("key.id") == F.col("example"), "left"
    )

    def accumulate_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        features = config.features(batch["text"])
        offsets = np.repeat(
            batch[0].to_numpy(zero_copy_only=False) * config.n_buckets, features.lengths
        )
        counts += np.bincount(features.values + offsets, minlength=counts.size).reshape(
            counts.shape
        )

    other_counts, target_counts = tree_sum(
        labeled.select(F.col("example").isNotNull(), "text"),
        (2, config.n_buckets),
        accumulate_counts,
    )
    raw_model = (raw_counts := other_counts + target_counts + 1) / raw_counts.sum()
    observed_log_ratios = np.log(
        (target_counts + PSEUDO_COUNT)
        / (target_counts.sum() * raw_model + PSEUDO_COUNT)
    )
    log_tolerance = np.log(config.tolerance)
    target_model = raw_model * np.exp(
        observed_log_ratios - observed_log_ratios.clip(-log_tolerance, log_tolerance)
    )
    return np.log(target_model / target_model.sum() / raw_model)


def _kth_largest(values: DataFrame, k: int) -> float:
    """Return the exact k-th largest value by a range-partitioned sort, or the minimum with fewer than ``k`` values."""
    with short_lived_results(values.sparkSession):
        numbered, n_values = add_global_row_number(values, values.columns, "place")
        rows = numbered.filter(F.col("place") == max(0, n_values - k)).collect()
    return rows[0][0] if rows else inf
