"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import jobs, near_duplicates
from reelrank.llm.components import connected_components
from reelrank.llm.minhash import MinHash, Sketches
from reelrank.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import run_sql, collect_tuples


def shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def reference_connected_components(node_ids, edges):
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}

    def is_near_duplicate(left_id, right_id):
        n_shared = len(shingle_sets[left_id] & shingle_sets[right_id])
        return n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_shared
        )

    component_ids = reference_connected_components(
        shingle_sets,
        (pair for pair in combinations(shingle_sets, 2) if is_near_duplicate(*pair)),
    )
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 300) for leaf in range(100, 200)),
        (2**40, 2**40),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 7)], "a bigint, b bigint")
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample):
    expected = brute_force_near_duplicates(
        collect_tuples(run_sql(sample, "SELECT doc_id, text FROM documents")), 2
    )
    assert (
        sorted(collect_tuples(jobs.near_duplicate_documents(spark, sample))) == expected
    )


def test_finds_all_borderline_duplicates_in_skewed_buckets(spark, monkeypatch):
    """Use small tiles and a low candidate limit so that finding every edge requires bucket splitting and multiple rounds."""
    monkeypatch.setattr(near_duplicates, "FIRST_ALLOWANCE", 1)
    words = [f"w{n}" for n in range(400)]
    passage = generate_text(1, 80)
    texts = [
        replace_random_words(passage, fraction, seed)
        for fraction in (0.01, 0.04, 0.07)
        for seed in range(40)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 190)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 11)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage.upper(),
        "a b c d e",
        "A b c d e f",
        "p q r s",
        "p q r s t",
    ]
    rows = list(enumerate(random.Random(2).sample(texts, len(texts))))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), MinHash(shingle_words=2), tile_side=16
    )
    assert sorted(collect_tuples(clusters_df)) == brute_force_near_duplicates(rows, 2)


def test_large_duplicate_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_confirm = near_duplicates._DuplicateClusterer._confirmed

    def count_and_confirm(clusterer, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_confirm(clusterer, candidates_df)

    monkeypatch.setattr(
        near_duplicates._DuplicateClusterer, "_confirmed", count_and_confirm
    )
    rows = [
        (doc_id, replace_random_words(generate_text(3, 300), 0.003, doc_id))
        for doc_id in range(1500)
    ]
    assert collect_tuples(
        cluster_near_duplicates(documents(spark, rows))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(4, 200)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 0.01, 1)),
        (8, None),
        (9, None),
        (None, text),
        (3, "b"),
        (3, "a"),
    ]
    input_df = documents(spark, [*rows, (4, "B")])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(collect_tuples(deduplicated_df.select("doc_id", "text"))) == [
        (3, "a"),
        (5, text),
        (8, None),
        (9, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("share", [0.02, 0.1, 0.3])
def test_minhash_signatures_approximate_jaccard_similarity(share):
    texts = generate_text(5, 2000), replace_random_words(
        generate_text(5, 2000), share, 1
    )
    left, right = (shingles(text, 5) for text in texts)
    signatures = Sketches.of(MinHash().sketch(pa.array(texts))[2]).signatures
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        len(left & right) / len(left | right), abs=0.1
    )
