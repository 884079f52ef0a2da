"""Test that probe-based retrieval matches brute-force scoring regardless of the tiling configuration."""

import math
import random
from collections import Counter

import pytest

from reelrank.functions.scoring import Bm25
from reelrank.operators import retrieval
from reelrank.operators.index import TextIndex
from reelrank.operators.requests import create_single_request, with_query_key
from reelrank.operators.retrieval import Matcher
from reelrank.operators.tiles import TilingConfig
from reelrank.sources.scratch import materialize
from tests.support import collect_tuples

_RNG = random.Random(3)
_WORDS = [f"w{rank}" for rank in range(1, 40) for _ in range(40 // rank)]
TITLES = [
    _RNG.choices(_WORDS, k=_RNG.choice([0, 1, 2, 2, 3, 3, 4, 12])) for _ in range(400)
]
QUERIES = [
    _RNG.choices([*_WORDS, "unknown"], k=_RNG.choice([0, 1, 2, 2, 3, 4, 15]))
    for _ in range(80)
]
PRIORS = {movie_id: _RNG.uniform(-1, 3) for movie_id in range(0, 400, 2)}
TOP_K = 7

TILING_CONFIGS = {
    "default": TilingConfig(),
    "tiny cells": TilingConfig(
        short_query_terms=3,
        short_document_terms=3,
        documents_per_cell=25,
        probes_per_cell=6,
    ),
    "long queries": TilingConfig(short_query_terms=0, postings_per_cell=300),
    "all long": TilingConfig(
        short_query_terms=0, short_document_terms=0, postings_per_cell=8000
    ),
}


def brute_force_bm25(query, k1=1.2, b=0.75):
    n_docs = sum(map(bool, TITLES))
    avgdl = sum(map(len, TITLES)) / n_docs
    doc_freq = Counter(term for title in TITLES for term in set(title))

    def score_term(term, title):
        tf = title.count(term)
        idf = math.log(1 + (n_docs - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return idf * (k1 + 1) * tf / (tf + k1 * (1 - b + b * len(title) / avgdl))

    matches = (
        (movie_id, title)
        for movie_id, title in enumerate(TITLES)
        if set(title) & set(query)
    )
    return {
        movie_id: sum(score_term(term, title) for term in query)
        for movie_id, title in matches
    }


def assert_top_hits(hits_df, priors, **bm25_params):
    expected = []
    for query_no, query in enumerate(QUERIES):
        scores = brute_force_bm25(query, **bm25_params)
        ranking = sorted(
            (-round(score + priors.get(movie_id, 0), 6), movie_id)
            for movie_id, score in scores.items()
        )
        for rank, (_, movie_id) in enumerate(ranking[:TOP_K], 1):
            expected.append((query_no, rank, movie_id, pytest.approx(scores[movie_id])))
    assert (
        sorted(
            collect_tuples(hits_df.select("number", "rank", "movie_id", "bm25_score"))
        )
        == expected
    )


@pytest.fixture(scope="module")
def index(spark):
    return TextIndex.of(
        spark.createDataFrame(
            enumerate(map(" ".join, TITLES)), "movie_id bigint, title string"
        )
    )


@pytest.fixture(scope="module")
def queries(spark):
    texts_df = spark.createDataFrame(
        enumerate(map(" ".join, QUERIES)), "number int, text string"
    )
    return materialize(with_query_key(texts_df, "text"))


@pytest.mark.parametrize("tiling", TILING_CONFIGS)
def test_hits_and_counts_are_exact(index, queries, tiling, monkeypatch):
    monkeypatch.setattr(retrieval, "_MERGE_WIDTH", 4)
    matcher = Matcher.of(index, queries, tiling=TILING_CONFIGS[tiling])
    assert_top_hits(matcher.top_hits(TOP_K).join(queries, "query_key"), {})
    expected_counts = {
        query_no: len(brute_force_bm25(query)) for query_no, query in enumerate(QUERIES)
    }
    hit_counts_df = (
        matcher.hit_counts().join(queries, "query_key").select("number", "total_hits")
    )
    assert dict(collect_tuples(hit_counts_df)) == {
        query_no: count for query_no, count in expected_counts.items() if count
    }


@pytest.mark.parametrize("tiling", ["tiny cells", "all long"])
def test_hits_are_exact_with_priors_and_custom_bm25_parameters(
    spark, index, queries, tiling
):
    priors_df = spark.createDataFrame(PRIORS.items(), "movie_id bigint, prior double")
    hits_df = Matcher.of(
        index, queries, Bm25(k1=2.0, b=0.3), TILING_CONFIGS[tiling]
    ).top_hits(TOP_K, priors_df)
    assert_top_hits(hits_df.join(queries, "query_key"), PRIORS, k1=2.0, b=0.3)


def count_scores_computed(spark, titles, query, tiling=TilingConfig()):
    index = TextIndex.of(
        spark.createDataFrame(enumerate(titles), "movie_id bigint, title string")
    )
    return (
        Matcher.of(index, create_single_request(spark, query), tiling=tiling)
        .work(TOP_K)
        .first()
        .n_scored
    )


def test_common_term_cost_for_long_query_is_independent_of_catalog_size(spark):
    query = "the the of " + " ".join(f"own{i}" for i in range(20))
    title_templates = ["the own{}", "the own{} of it", "of own{}", "the the own{}"]
    catalogs = (
        [title_templates[i % 4].format(i) for i in range(n_titles)]
        for n_titles in (200, 20_000)
    )
    assert [count_scores_computed(spark, titles, query) for titles in catalogs] == [
        3 + 2 + 20
    ] * 2


def test_short_query_scores_only_long_documents_containing_its_term(spark):
    titles = [f"own{i % 100} " + "filler " * 40 for i in range(300)]
    assert (
        count_scores_computed(spark, titles, "own7", TilingConfig(postings_per_cell=50))
        == 3
    )


def test_long_query_skips_long_documents_matching_only_common_terms(spark):
    titles = [f"own{i} " + "the of " * 20 for i in range(1000)]
    assert (
        count_scores_computed(
            spark, titles, "the of " + " ".join(f"own{i}" for i in range(30))
        )
        == 30
    )


def test_rejects_bm25_parameters_that_allow_negative_scores():
    with pytest.raises(ValueError, match="BM25"):
        Bm25(b=1.5)
