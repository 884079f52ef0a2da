"""Test tokenization, ID parsing and CSV parsing against plain Python reference implementations."""

import itertools
import random

import pytest
import regex
from pyspark.sql import functions as F

from reelrank.functions.parsing import csv_field, is_csv_record, parse_id
from reelrank.functions.text import tokenize
from reelrank.operators.requests import user_id_from

GREEDY_TOKEN_PATTERN = regex.compile(
    r"(?:[\p{L}\p{M}_]+(?:['’.:][\p{L}\p{M}]+)*|\p{Nd}+(?:['’.,;]\p{Nd}+)*)+"
)


def evaluate_columns(spark, texts, *columns):
    return (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", *columns)
        .collect()
    )


def reference_csv_split(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, pos = [], 0
    while True:
        if line[pos : pos + 1] == '"':
            field, pos = "", pos + 1
            while line[pos : pos + 1] != '"' or line[pos : pos + 2] == '""':
                if pos >= len(line):
                    return None
                field = field + line[pos]
                pos = pos + (2 if line[pos] == '"' else 1)
            pos += 1
        else:
            field = line[pos:].split(",")[0]
            pos += len(field)
        fields.append(field or None)
        if pos == len(line):
            return fields
        if line[pos] != ",":
            return None
        pos += 1


def test_tokenizes_known_titles(spark):
    expected = {
        "Q.V. Zun-Kal's 21,000 Vol.2": ["q.v", "zun", "kal's", "21,000", "vol", "2"],
        "Se7en 千と千尋 🎬": ["se7en", "千と千尋"],
        "LÉON Léon": ["léon", "léon"],
        "ΟΔΟΣ": ["οδος"],
        "!!!": [],
        None: None,
    }
    assert dict(evaluate_columns(spark, expected, tokenize("text"))) == expected


def test_tokenizer_matches_greedy_regex_on_random_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aBé́_19٣'’.:,; -", k=rng.randint(0, 14)))
        for _ in range(5000)
    ]
    for text, tokens in evaluate_columns(spark, texts, tokenize("text")):
        assert tokens == GREEDY_TOKEN_PATTERN.findall(text.lower()), text


def test_very_long_token_is_not_split(spark):
    for text, tokens in evaluate_columns(
        spark, ["a1" * 100_000, "a." * 100_000 + "a"], tokenize("text")
    ):
        assert tokens == [text]


def test_csv_parsing_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(9)
        for chars in itertools.product('a,"', repeat=length)
    ]
    line_col = F.col("text")
    columns = [
        is_csv_record(line_col, 3),
        *(csv_field(line_col, 3, position) for position in range(3)),
    ]
    for text, is_record, *fields in evaluate_columns(spark, lines, *columns):
        expected = reference_csv_split(text)
        assert is_record == (expected is not None and len(expected) == 3), text
        assert fields == (expected if is_record else [None] * 3), text


def test_id_parsing_is_consistent_for_columns_and_arguments(spark):
    valid_ids = {"0": 0, "007": 7, "0" * 5000 + "1": 1, str(2**63 - 1): 2**63 - 1}
    invalid_ids = [
        "",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "１",
        "1_0",
        str(2**63),
        "9" * 5000,
    ]
    assert dict(
        evaluate_columns(spark, [*valid_ids, *invalid_ids], parse_id(F.col("text")))
    ) == valid_ids | dict.fromkeys(invalid_ids)
    assert {text: user_id_from(text) for text in valid_ids} == valid_ids
    for text in invalid_ids:
        with pytest.raises(ValueError, match="digits only"):
            user_id_from(text)
