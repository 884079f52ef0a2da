"""Tests for the DataFrame backoff scores against an in-memory reference model."""

from collections import Counter
from math import log10

import pytest

from reelrank.llm import jobs
from reelrank.llm.backoff import BackoffConfig, compute_backoff_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import run_sql, collect_tuples


def reference_scores(rows, order=3, penalty=0.4):
    def count_ngrams(words):
        return Counter(
            words[start : start + n]
            for n in range(order + 1)
            for start in range(len(words) - max(n, 1) + 1)
        )

    def score_ngram(ngram, doc_counts):
        if count := corpus_counts[ngram] - doc_counts[ngram]:
            return count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
        return (
            penalty * score_ngram(ngram[1:], doc_counts)
            if len(ngram) > 1
            else 1 / (1 + corpus_counts[()] - doc_counts[()])
        )

    tokenized_docs = [
        (doc_id, tuple((text or "").encode().lower().split())) for doc_id, text in rows
    ]
    corpus_counts = Counter()
    for _, words in tokenized_docs:
        corpus_counts.update(count_ngrams(words))
    for doc_id, words in tokenized_docs:
        doc_counts = count_ngrams(words)
        log10_score = sum(
            log10(score_ngram(words[max(0, end - order) : end], doc_counts))
            for end in range(1, len(words) + 1)
        )
        yield doc_id, len(words), log10_score, (
            10 ** (-log10_score / len(words)) if words else None
        )


def assert_scores_close(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[1]))
        for rows in (collect_tuples(actual), expected)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_score_matches_hand_computed_value(spark):
    scores_df = compute_backoff_scores(
        documents(spark, enumerate(["a b c z", "A b d", "b c"]))
    )
    a, b, c, z = 1 / 5, 1 / 1, 0.4 * 1 / 2, 0.4**2 / 6
    assert scores_df.filter("doc_id = 0").first().log10_score == pytest.approx(
        log10(a * b * c * z)
    )


@pytest.mark.parametrize(
    "backoff",
    [
        BackoffConfig(),
        BackoffConfig(order=5, penalty=0.2, block_bytes=3000, shard_words=1000),
    ],
)
def test_edge_cases_match_reference_across_block_and_shard_sizes(spark, backoff):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, seed, vocabulary=30) for seed in range(80)),
            ]
        )
    )
    rows += [rows[-1], (None, "ka lo"), (None, None)]
    assert_scores_close(
        compute_backoff_scores(documents(spark, rows), backoff),
        reference_scores(rows, backoff.order, backoff.penalty),
    )


def test_sample_corpus_matches_reference(spark, sample):
    rows = collect_tuples(run_sql(sample, "SELECT doc_id, text FROM documents"))
    assert_scores_close(
        jobs.language_model_scores(spark, sample), reference_scores(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_empty_and_single_document_corpora_match_reference(spark, rows):
    assert_scores_close(
        compute_backoff_scores(documents(spark, rows)), reference_scores(rows)
    )
