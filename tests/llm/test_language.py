"""Tests for language identification, including a finite-difference gradient check and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest

from reelrank.llm import jobs
from reelrank.llm.gru import PADDING, Network
from reelrank.llm.language import TrainingConfig, fit_language_model
from reelrank.llm.tables import read_corpus_table
from tests.llm.corpus import documents, generate_text
from tests.support import collect_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
FAST_TRAINING = TrainingConfig(n_steps=40, batch_windows=32)
EXAMPLES = [(seed, generate_text(seed, 50), "lower") for seed in range(20)]
EXAMPLES += [(seed, generate_text(seed, 50).upper(), "upper") for seed in range(20)]
EXAMPLES += [
    (None, None, "ghost"),
    (1, "12 34", "ghost"),
    (2, "unlabelled", None),
    EXAMPLES[0],
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, EXAMPLES, LABELLED_SCHEMA), FAST_TRAINING
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(weights.astype(np.float64) for weights in Network.random(3, 2, rng))
    )
    windows = rng.integers(0, 4, (6, 5))
    labels = rng.integers(0, 2, 5)
    windows[4:, 0] = PADDING
    _, gradient = network.gradient(windows, labels)
    for name, weights in network._asdict().items():
        step = 1e-6 * rng.standard_normal(weights.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weights + delta}).gradient(windows, labels)[0]
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(getattr(gradient, name) * step), rel=1e-4
        )


def test_prediction_uses_bidirectional_context():
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    middle_byte_probs = Network.random(4, 2, np.random.default_rng(1)).probabilities(
        windows
    )[1, 0]
    assert len(set(middle_byte_probs)) == 3


def test_identifies_language_of_held_out_documents(spark, sample):
    labelled_df = read_corpus_table(spark, sample, "documents")
    rows = jobs.document_languages(spark, sample).join(labelled_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_identify_pools_full_text_and_returns_und_without_letters(spark, model):
    mostly_upper = f"{generate_text(1, 10_000)} {generate_text(2, 30_000).upper()}"
    rows = [
        (1, None),
        (2, ""),
        (3, "1 + 1 😀"),
        (None, "kalo"),
        (5, mostly_upper),
        (5, mostly_upper),
    ]
    predictions = collect_tuples(model.identify(documents(spark, rows)))
    assert model.languages == ["lower", "upper"]
    assert predictions[:3] == [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
    ] and predictions[3][:2] == (None, "lower")
    assert predictions[4:] == [(5, "upper", pytest.approx(0.75, abs=0.03))] * 2


def test_segment_detects_language_boundary(spark, model):
    lower_text = generate_text(1, 40)
    upper_text = generate_text(2, 40).upper()
    mixed_row, null_row = model.segment(
        documents(spark, [(1, lower_text + upper_text), (2, None)])
    ).collect()
    boundary = pytest.approx(len(lower_text), abs=8)
    assert mixed_row.segments == [
        (0, boundary, "lower"),
        (boundary, len(lower_text + upper_text), "upper"),
    ]
    assert null_row.segments == []


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = fit_language_model(
        documents(spark, EXAMPLES[::-1], LABELLED_SCHEMA), FAST_TRAINING
    )
    assert all(
        np.array_equal(actual, expected)
        for actual, expected in zip(retrained_model.network, model.network)
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert model.identify(documents(spark, [])).isEmpty()
    untrained_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        untrained_model.identify(documents(spark, [(1, "word")]))
    ) == [(1, "und", 0.0)]
