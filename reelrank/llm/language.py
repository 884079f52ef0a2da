"""Language identification with a byte-level recurrent network.

The network processes a text in consecutive windows and predicts language probabilities for every byte. These are
mean-pooled per document, so they also estimate each language's proportion of a multilingual text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.gru import PADDING, Network, train
from reelrank.llm.ragged import Ragged
from reelrank.llm.steps import Columns, replace_last_column
from reelrank.operators.skew import prepare_for_skew_join, top_k_per_group

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 128
WINDOWS_PER_STEP = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a bounded, hash-based sample of texts, with one excerpt per text.

    The sample has up to ``examples_per_language`` distinct texts per language, and up to ``max_examples`` in total.
    """

    examples_per_language: int = 1000
    max_examples: int = 50_000
    excerpt_characters: int = 512
    n_units: int = 12
    n_steps: int = 300
    batch_windows: int = 96
    window_bytes: int = 48
    learning_rate: float = 0.04
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier fitted by ``fit_language_model``. It is picklable and a few hundred kilobytes in size."""

    languages: list[str]
    network: Network

    def identify(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per input row: the id, the top language ``lang_pred`` and its pooled probability ``score``.

        Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model had no
        training data. Ties are broken alphabetically. Texts are not truncated, and other columns are ignored.
        """
        texts = documents.select(id_column, text_column)
        return replace_last_column(
            texts, "lang_pred string, score double", self._pooled
        )

    def segment(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per input row: the id and ``segments``, the runs of bytes with the same predicted language."""
        schema = "segments array<struct<start: bigint, end: bigint, lang: string>>"
        return replace_last_column(
            documents.select(id_column, text_column), schema, self._segments
        )

    def _pooled(self, texts: pa.Array) -> Columns:
        data = Ragged.of_bytes(texts)
        pooled = np.zeros((len(data), len(self.languages)))
        for rows, is_text, probabilities in self._read(data):
            np.add.at(pooled, rows, (probabilities * is_text[:, None]).sum(axis=0).T)
        top_langs = pa.array(self.languages).take(pooled.argmax(axis=1))
        predicted = pc.if_else(
            pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False),
            top_langs,
            UNDETERMINED,
        )
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1e-9)
        return predicted, pc.if_else(pc.equal(predicted, UNDETERMINED), 0.0, scores)

    def _segments(self, texts: pa.Array) -> Columns:
        data = Ragged.of_bytes(texts)
        batch_labels = [
            probabilities.argmax(axis=1).T[is_text.T]
            for _, is_text, probabilities in self._read(data)
        ]
        labels = data.holding(np.concatenate([np.empty(0, np.int64), *batch_labels]))
        run_starts = np.flatnonzero(labels.run_starts())
        runs = labels.at(run_starts)
        starts = labels.places[run_starts]
        fields = (
            starts,
            starts + np.diff(run_starts, append=len(labels.values)),
            pa.array(self.languages).take(runs.values),
        )
        return [
            runs.to_lists(pa.StructArray.from_arrays(fields, ["start", "end", "lang"]))
        ]

    def _read(
        self, data: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run inference on batches of windows, yielding their row indices, non-padding mask and probabilities."""
        window_indices = Ragged.of_ranges(0, -(-data.lengths // WINDOW_BYTES))
        for batch_start in range(0, len(window_indices.values), WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + WINDOWS_PER_STEP)
            rows = window_indices.owners[batch]
            starts = data.bounds[rows] + WINDOW_BYTES * window_indices.values[batch]
            windows = _extract_windows(
                data.values, starts, data.bounds[rows + 1], WINDOW_BYTES
            )
            yield rows, windows != PADDING, self.network.probabilities(windows)


def fit_language_model(
    examples: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model to labelled texts. Rows with no label or no letters are ignored, and row order does not matter."""
    valid = (
        examples.select(label_column, text_column)
        .toDF("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(LETTER_PATTERN))
    )
    text_hash = F.xxhash64(F.lit(config.seed), "text")
    excerpt_length = config.excerpt_characters
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length("text") - excerpt_length, F.lit(1))
    ).cast("int")
    # Downsample each language first, so that its single ranking task does not receive rows from every partition.
    fraction = (2 * config.examples_per_language + 100) / F.col("count")
    downsampled = valid.join(
        prepare_for_skew_join(valid.groupBy("lang").count()), "lang"
    ).filter(text_hash / 2.0**64 + 0.5 < fraction)
    excerpts = downsampled.select(
        "lang",
        text_hash.alias("draw"),
        F.substring("text", start, excerpt_length).alias("text"),
    )
    balanced = top_k_per_group(
        excerpts.distinct(), ["lang"], [F.col("draw")], config.examples_per_language
    )
    sample = balanced.orderBy("rank", "lang").limit(config.max_examples).toArrow()
    rng = np.random.default_rng(config.seed)
    if not len(sample):
        return LanguageModel([UNDETERMINED], Network.random(1, 1, rng))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    batches = _iter_training_batches(
        Ragged.of_bytes(sample["text"].combine_chunks()), labels, config, rng
    )
    learning_rates = np.linspace(
        config.learning_rate, 0, config.n_steps, endpoint=False
    )
    network = train(
        Network.random(config.n_units, len(languages), rng), batches, learning_rates
    )
    return LanguageModel(languages.tolist(), network)


def _iter_training_batches(
    data: Ragged, labels: np.ndarray, config: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely. Some are truncated so the network also learns very short texts."""
    while True:
        rows = rng.integers(len(data), size=config.batch_windows)
        lengths = rng.integers(1, 3 * config.window_bytes, len(rows)).clip(
            max=config.window_bytes
        )
        lengths = np.minimum(lengths, data.lengths[rows])
        starts = data.bounds[rows] + rng.integers(data.lengths[rows] - lengths + 1)
        yield _extract_windows(
            data.values, starts, starts + lengths, config.window_bytes
        ), labels[rows]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    indices = starts + np.arange(width)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PADDING))
