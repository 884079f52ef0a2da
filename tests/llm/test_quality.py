"""Tests for importance resampling: weights against a direct computation, sampling distribution and held-out accuracy."""

from collections import Counter
from math import exp, log, sumprod

import pyarrow as pa
import pytest

from reelrank.llm import jobs
from reelrank.llm.quality import ResamplingConfig, filter_resampled, resample
from reelrank.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_tuples


def make_doc_ids_df(spark, doc_ids):
    return documents(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def test_weights_are_likelihood_ratios_and_top_gumbel_keys_are_selected(spark):
    texts = [
        *(generate_text(seed, 40) for seed in range(30)),
        *(generate_text(seed, 40).replace(" ", " | ") for seed in range(9)),
    ]
    texts += EDGE_CASE_TEXTS
    config = ResamplingConfig(size=25, n_buckets=500)
    features = config.features(pa.array(texts)).to_lists().to_pylist()
    raw_counts = Counter(sum(features, []))
    target_counts = Counter(sum(features[:20], []))

    raw_probs = [
        (raw_counts[bucket] + 1) / (raw_counts.total() + 500) for bucket in range(500)
    ]
    ratios = [
        (target_counts[bucket] + 3) / (target_counts.total() * prob + 3)
        for bucket, prob in enumerate(raw_probs)
    ]
    shrunk_ratios = [min(max(1, ratio / 2), ratio * 2) for ratio in ratios]
    normalizer = sumprod(raw_probs, shrunk_ratios)

    def log_ratio(bucket):
        return log(shrunk_ratios[bucket] / normalizer)

    examples_df = make_doc_ids_df(spark, [*range(20), 3, None, 999])
    rows = sorted(
        resample(documents(spark, enumerate(texts)), examples_df, config).collect()
    )
    expected = [
        sum(map(log_ratio, doc_features)) if doc_features else None
        for doc_features in features
    ]
    assert [row.log_weight for row in rows] == pytest.approx(expected)
    ranked_rows = sorted(
        (row for row in rows if row.n_features), key=lambda row: -row.gumbel_key
    )
    assert {row for row in rows if row.selected} == set(ranked_rows[:25])


def test_small_sample_is_drawn_in_proportion_to_weights(spark):
    input_df = documents(
        spark, ((doc_id, "yes" if doc_id % 2 else "no") for doc_id in range(40_000))
    )
    examples_df = make_doc_ids_df(spark, [*range(1, 6000, 2), *range(0, 800, 2)])
    sampled_df = resample(
        input_df, examples_df, ResamplingConfig(size=1500, n_buckets=64)
    ).filter("selected")
    (low_log_weight, n_low), (high_log_weight, n_high) = sorted(
        collect_tuples(sampled_df.groupBy("log_weight").count())
    )
    assert n_low + n_high == 1500 and n_high > 1.5 * n_low
    assert n_high / n_low == pytest.approx(
        exp(high_log_weight - low_log_weight), rel=0.15
    )


def test_selection_predicts_held_out_labels(spark, sample):
    labels_df = read_corpus_table(spark, sample, "labels")
    selection_df = resample(
        read_corpus_table(spark, sample, "documents"),
        labels_df.filter("quality = 1 and doc_id % 3 > 0"),
    )
    confusion_matrix = Counter(
        collect_tuples(
            selection_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").select(
                "quality", "selected"
            )
        )
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.9 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_job_scores_every_document_and_selects_positive_examples(spark, sample):
    selection_df = jobs.quality_selection(spark, sample)
    assert selection_df.count() == read_corpus_table(spark, sample, "documents").count()
    assert (
        selection_df.join(jobs.good_examples(spark, sample), "doc_id")
        .filter("not selected")
        .isEmpty()
    )


def test_filter_without_examples_keeps_all_documents_with_tokens(spark):
    input_df = documents(
        spark, [(None, "a b"), (None, None), (1, "c"), (1, "c"), (1, ""), (2, " ")]
    )
    filtered_df = filter_resampled(input_df, make_doc_ids_df(spark, []))
    assert filtered_df.columns == input_df.columns
    assert sorted(collect_tuples(filtered_df.select("doc_id", "text")), key=str) == [
        (1, "c"),
        (1, "c"),
        (None, "a b"),
    ]


@pytest.mark.parametrize(("size", "n_selected"), [(0, 0), (1, 3), (99, 3)])
def test_duplicate_rows_tie_and_are_selected_together(spark, size, n_selected):
    selection_df = resample(
        documents(spark, [(1, "a")] * 3),
        make_doc_ids_df(spark, [1]),
        ResamplingConfig(size=size),
    )
    assert selection_df.filter("selected").count() == n_selected


def test_empty_input_returns_empty_selection(spark):
    assert resample(documents(spark, []), make_doc_ids_df(spark, [1])).isEmpty()
