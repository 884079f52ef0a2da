"""Tests for phrase parsing against a scalar reference, its local consistency, and fingerprint similarity estimates."""

from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.llm.fingerprints import (
    N_COIN_TOSS_ROUNDS,
    fingerprint,
    estimate_similarity,
    parse_phrase_levels,
    extract_phrases,
)
from reelrank.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_tuples


def phrase_starts(symbols):
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    colours = [
        (symbol + (length - 1) * 0x9E3779B97F4A7C15) % 2**64 for symbol, length in runs
    ]
    for _ in range(N_COIN_TOSS_ROUNDS):
        bit_positions = [
            0,
            *(
                ((left ^ colour) & -(left ^ colour)).bit_length() - 1
                for left, colour in pairwise(colours)
            ),
        ]
        colours = [
            2 * bit + (colour >> bit & 1) for bit, colour in zip(bit_positions, colours)
        ]
    assert max(colours) < 6 and all(
        left != colour for left, colour in pairwise(colours)
    )
    local_maxima = [
        i
        for i in range(2, len(runs) - 1)
        if colours[i - 1] < colours[i] > colours[i + 1]
    ]
    return [sum(length for _, length in runs[:i]) for i in [0, *local_maxima]]


@settings(deadline=None)
@given(st.lists(st.text("abc é", max_size=200), min_size=1, max_size=4))
def test_batch_parse_matches_scalar_reference(texts):
    symbols = Ragged.of_bytes(pa.array(texts))
    for level, (phrase_hashes, start_offsets) in enumerate(
        parse_phrase_levels(symbols)
    ):
        for row in range(len(texts)):
            expected = (
                phrase_starts(symbols[row].tolist())
                if len(symbols[row]) > min(level, 1)
                else []
            )
            assert (
                phrase_hashes.holding(start_offsets)[row] - symbols.bounds[row]
            ).tolist() == expected
        symbols = phrase_hashes
    assert symbols.lengths.max() <= 1


def test_interior_phrases_are_shift_invariant(spark):
    passage = generate_text(1, 1000)
    texts = [
        generate_text(seed, 200)[:seed] + passage + generate_text(-seed, 9)
        for seed in (0, 1, 2, 7, 500)
    ]
    interior_phrases = [set() for _ in texts]
    text_by_hash = {}
    for row in extract_phrases(
        documents(spark, enumerate(texts)), min_level=1
    ).collect():
        phrase_text = texts[row.doc_id][row.start : row.end]
        offset = texts[row.doc_id].index(passage)
        assert text_by_hash.setdefault(row.name, phrase_text) == phrase_text
        if row.level <= 3 and 300 < row.start - offset < len(passage) - 300:
            interior_phrases[row.doc_id].add((row.level, row.start - offset, row.name))
    assert len(interior_phrases[0]) > 1000 and all(
        phrases == interior_phrases[0] for phrases in interior_phrases
    )


def test_fingerprints_match_only_for_identical_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "w" * 70_001, "la " * 30_001, "ab", "ba"]
    docs_df = documents(spark, [(None, text) for text in texts + texts[::-1]])
    actual = {
        (text or "", signature)
        for text, signature in collect_tuples(
            docs_df.select("text", fingerprint(spark, F.col("text")))
        )
    }
    assert len(actual) == len({signature for _, signature in actual}) == len(texts) - 1


def test_similarity_approximates_phrase_jaccard_index(spark):
    text = generate_text(1, 3000, vocabulary=10**6)
    candidates = [
        text,
        replace_random_words(text, 0.02, 1),
        replace_random_words(text, 0.2, 1),
        text[len(text) // 2 :],
    ]
    candidates += [generate_text(2, 3000, vocabulary=10**6), "", None]
    docs_df = documents(spark, enumerate(candidates))
    phrase_sets = [set() for _ in candidates]
    for row in extract_phrases(docs_df, min_level=2).collect():
        phrase_sets[row.doc_id].add(row.name)
    fingerprint_cols = (
        fingerprint(spark, column, size=512) for column in (F.lit(text), F.col("text"))
    )
    actual = [
        value
        for (value,) in collect_tuples(
            docs_df.select(estimate_similarity(*fingerprint_cols, size=512))
        )
    ]
    assert actual == pytest.approx(
        [
            len(phrases & phrase_sets[0]) / len(phrases | phrase_sets[0])
            for phrases in phrase_sets
        ],
        abs=0.07,
    )
    assert (actual[0], actual[-1]) == (1, 0)


def test_empty_input_yields_no_phrases(spark):
    assert (
        extract_phrases(documents(spark, [])).isEmpty()
        and extract_phrases(documents(spark, [(1, None), (2, "")]), 1).isEmpty()
    )
