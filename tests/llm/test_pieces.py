"""Test token ids, spans and decoded text against sentencepiece, with and without a normalization character map."""

from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from reelrank.llm import jobs, pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import run_sql, collect_tuples

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ae the   ▁\t\n\x00\x01\u0301\u0308\u0323ﬁ①Ａ㍿¨\u00a0\u200b\u3000ｶﾞ각漢😀<s>",
    max_size=30,
)
TEXTS_STRATEGY = st.lists(
    EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), min_size=1, max_size=5
)


@cache
def model_with(rule: str | None, removes_extra_spaces: bool = False):
    """Load the public model as a BpeModel and a SentencePieceProcessor, adding the compiled map for ``rule`` if given."""
    model_proto = Path(jobs.default_tokenizer_path()).read_bytes()
    if rule:
        flags = {
            "add_dummy_prefix": True,
            "escape_whitespaces": True,
            "remove_extra_whitespaces": removes_extra_spaces,
        }
        spec = SentencePieceNormalizer(
            rule_name=rule, **flags
        ).serialized_normalizer_spec()
        model_proto += (
            bytes(
                [
                    0x1A,
                    len(spec) & 0x7F | 0x80,
                    len(spec) >> 7 & 0x7F | 0x80,
                    len(spec) >> 14,
                ]
            )
            + spec
        )
    return pieces.BpeModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.mark.parametrize(
    "variant", [(None,), ("nmt_nfkc", True), ("nmt_nfkc_cf", False)], ids=str
)
@settings(max_examples=400, deadline=None)
@given(TEXTS_STRATEGY)
@example(["e", "\u0301 e\u0301", "", "  ", " a  ▁ ", "\x01"])
def test_ids_spans_and_decoded_text_match_sentencepiece(variant, texts):
    tokenizer, reference = model_with(*variant)
    columns = tokenizer.encode(pa.array(texts))
    (decoded,) = tokenizer.decode(columns[0])
    for text, ids, starts, ends, decoded_text in zip(
        texts, *(column.to_pylist() for column in (*columns, decoded))
    ):
        assert ids == reference.encode(text, add_eos=True)
        assert (
            list(zip(starts, ends))[:-1]
            == reference.encode_as_offset_mapping(text.encode())["offsets"]
        )
        assert decoded_text == reference.decode(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8))
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    tokenizer, reference = model_with(None)
    (decoded,) = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))
    assert pa.array(decoded).to_pylist() == [reference.decode(ids) if ids else ""]


def test_spans_cover_edge_case_texts_and_decoding_round_trips(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    encoded_df = pieces.encode(documents(spark, rows), jobs.default_tokenizer_path())
    for (doc_id, text), row in zip(rows, encoded_df.collect(), strict=True):
        text_bytes = (text or "").encode()
        assert (
            row.doc_id,
            b"".join(text_bytes[start:end] for start, end in zip(row.starts, row.ends)),
        ) == (doc_id, text_bytes)
    expected = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    assert (
        collect_tuples(pieces.decode(encoded_df, jobs.default_tokenizer_path()))
        == expected
    )


def test_handles_empty_input_and_null_id_arrays(spark):
    assert pieces.encode(documents(spark, []), jobs.default_tokenizer_path()).isEmpty()
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id bigint, ids array<int>")
    assert collect_tuples(
        pieces.decode(null_ids_df, jobs.default_tokenizer_path())
    ) == [(1, "")]


def test_sample_corpus_digests_match_sentencepiece(spark, sample):
    _, reference = model_with(None)

    def compute_digests(ids):
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        )

    rows = collect_tuples(
        run_sql(sample, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    expected = [
        (doc_id, *compute_digests(reference.encode(text, add_eos=True)))
        for doc_id, text in rows
    ]
    assert sorted(collect_tuples(jobs.token_digests(spark, sample))) == expected
