"""Test batch tokenization and hashing against regex-based reference tokenizers."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.ragged import Ragged, chunk_by_size
from reelrank.llm.steps import SHUFFLE_CLEANUP_CONF, tree_sum, working_files
from reelrank.llm.words import bare_words, spaced_words, words_and_signs
from reelrank.sources.scratch import materialize

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb1 \t\n\x0b\x00é É.-", max_size=40), min_size=1, max_size=6
)
LOWERCASE_TABLE = str.maketrans("A", "a")
REFERENCE_TOKENIZERS = {
    spaced_words: lambda text: re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(LOWERCASE_TABLE)
    ),
    words_and_signs: lambda text: re.findall(r"\w+|[\x00.-]+", text),
    bare_words: lambda text: re.findall(r"\w+", text.lower()),
}


@pytest.mark.parametrize("split", REFERENCE_TOKENIZERS)
@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_token_hashes_are_consistent_and_collision_free(split, texts):
    hashes = split(pa.array(["before", *texts], pa.string())[1:])
    expected_tokens = [REFERENCE_TOKENIZERS[split](text or "") for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected_tokens))
    token_hash_pairs = set(zip(sum(expected_tokens, []), hashes.values.tolist()))
    assert (
        len(token_hash_pairs)
        == len(dict(token_hash_pairs))
        == len(set(hashes.values.tolist()))
    )


def test_long_word_hashes_depend_on_every_byte_and_byte_order():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 999 + "b",
        "a" * 1000,
        "a" * 1001,
    ]
    assert len(set(spaced_words(pa.array(words)).values)) == len(words)


def test_bare_words_strips_unicode_punctuation_and_splits_ideographs():
    punctuated = pa.array(["«Qué»\u00a0tal—“bien”… 漢字。"])
    plain = pa.array(["qué tal bien 漢 字"])
    assert bare_words(punctuated).values.tolist() == bare_words(plain).values.tolist()


def test_ragged_array_supports_empty_rows_at_any_position():
    ragged = Ragged.of_lengths(np.array([3, 1, 3, 3, 2]), np.array([0, 3, 0, 2, 0]))
    assert ragged.sums().tolist() == [0, 7, 0, 5, 0]
    assert ragged.distinct().to_lists().to_pylist() == [[], [1, 3], [], [2, 3], []]
    assert chunk_by_size(np.array([1, 1, 9, 1]), 2) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_tree_sum_aggregates_all_partitions_and_chunks(spark):
    def accumulate_counts(batch, totals):
        np.add.at(totals, batch["id"].to_numpy() % len(totals), 1)

    assert (
        tree_sum(
            spark.range(40_000, numPartitions=5), (20_000,), accumulate_counts
        ).tolist()
        == [2] * 20_000
    )


def test_working_files_keeps_result_deletes_intermediates_and_restores_conf(spark):
    with working_files(spark) as persist_result:
        result_df = persist_result(
            (intermediate_df := materialize(spark.range(5))).groupBy().count()
        )
    assert result_df.first()[0] == 5
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        intermediate_df.collect()
