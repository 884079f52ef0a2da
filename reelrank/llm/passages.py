"""TF-IDF vectors for overlapping text passages, and their latent space fitted by randomised SVD."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.ragged import Ragged
from reelrank.llm.steps import tree_sum
from reelrank.llm.words import bare_words

# Passages are sliding windows of 2 * STRIDE words that start every STRIDE words.
STRIDE = 16
N_TERMS = 2**18
PADDING_TERM = N_TERMS
PASSAGES_PER_STEP = 1024
STRIDES_PER_READ = 32
SVD_OVERSAMPLES = 16


@dataclass(frozen=True)
class Passages:
    """Hashed terms grouped into ``strides``, with each passage's text row, word offset and first stride index."""

    strides: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, words: Ragged) -> "Passages":
        n_passages = np.maximum(-(-words.lengths // STRIDE) - 1, words.lengths > 0)
        stride_offsets = np.cumulative_sum(n_passages + 1, include_initial=True)
        strides = np.full((stride_offsets[-1], STRIDE), PADDING_TERM, np.int32)
        word_indices = Ragged.of_ranges(
            STRIDE * stride_offsets[:-1], words.lengths
        ).values
        strides.ravel()[word_indices] = words.values & (N_TERMS - 1)
        first_strides = Ragged.of_ranges(stride_offsets[:-1], n_passages)
        return cls(
            strides,
            first_strides.owners,
            STRIDE * first_strides.places,
            first_strides.values,
        )

    def __len__(self) -> int:
        return len(self.rows)

    def term_counts(
        self, chunk: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage-term matrix in COO format: passage index within ``chunk``, term and frequency."""
        terms = np.sort(
            np.hstack(
                [self.strides[self.firsts[chunk]], self.strides[self.firsts[chunk] + 1]]
            ),
            axis=1,
        )
        run_starts = np.flatnonzero(np.diff(terms, axis=1, prepend=np.int32(-1)) != 0)
        return (
            run_starts // (2 * STRIDE),
            terms.ravel()[run_starts],
            np.diff(run_starts, append=terms.size),
        )

    def steps(self) -> list[slice]:
        return [
            slice(start, start + PASSAGES_PER_STEP)
            for start in range(0, len(self), PASSAGES_PER_STEP)
        ]


@dataclass(frozen=True)
class LatentSpace:
    """A latent semantic space. ``term_rows`` maps each term to its row in ``loadings``, whose last row is zero."""

    idf: np.ndarray
    term_rows: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        terms: np.ndarray,
        idf: np.ndarray,
        rank: int,
        n_iterations: int = 2,
        seed: int = 1,
    ) -> "LatentSpace":
        """Fit the top right singular vectors of the passage matrix of ``(weight, text)`` rows, limited to ``terms``.

        Uses randomised subspace iteration (Halko et al., 2011). The passage matrix stays distributed; only
        ``terms``-by-``rank`` matrix products are collected to the driver.
        """
        term_rows = np.full(N_TERMS + 1, len(terms), np.int32)
        term_rows[terms] = np.arange(len(terms))

        def build_space(basis: np.ndarray) -> LatentSpace:
            return cls(
                idf,
                term_rows,
                np.pad(basis * idf[terms, None], [(0, 1), (0, 0)]).astype(np.float32),
            )

        product = np.random.default_rng(seed).standard_normal(
            (len(terms), rank + SVD_OVERSAMPLES)
        )
        for _ in range(n_iterations + 1):
            basis, _ = np.linalg.qr(product)
            product = build_space(basis)._times_gram_matrix(texts)[:-1]
        _, eigenvectors = np.linalg.eigh(basis.T @ product)
        return build_space(basis @ eigenvectors[:, ::-1][:, :rank])

    def embed(self, passages: Passages, chunk: slice) -> np.ndarray:
        """Embed a chunk of passages. The projection is linear, so overlapping passages reuse each stride's vector."""
        first_strides = passages.firsts[chunk]
        rows = self.term_rows[
            passages.strides[first_strides[0] : first_strides[-1] + 2]
        ].T
        stride_vectors = np.empty((rows.shape[1], self.loadings.shape[1]), np.float32)
        for block in (
            slice(start, start + STRIDES_PER_READ)
            for start in range(0, len(stride_vectors), STRIDES_PER_READ)
        ):
            self.loadings.take(rows[:, block], axis=0).sum(
                axis=0, out=stride_vectors[block]
            )
        return (stride_vectors[:-1] + stride_vectors[1:]).take(
            first_strides - first_strides[0], axis=0
        )

    def _times_gram_matrix(self, texts: DataFrame) -> np.ndarray:
        """Multiply the basis by the weighted Gram matrix of the L2-normalised passage vectors."""
        broadcast_space = texts.sparkSession.sparkContext.broadcast(self)

        def accumulate_product(batch: pa.RecordBatch, product: np.ndarray) -> None:
            space = broadcast_space.value
            passages = Passages.of(bare_words(batch["text"]))
            for chunk in passages.steps():
                passage_indices, terms, frequencies = passages.term_counts(chunk)
                tfidf = frequencies * space.idf[terms]
                scales = batch["weight"].to_numpy()[passages.rows[chunk]] / np.bincount(
                    passage_indices, tfidf**2
                )
                unique_rows, inverse_indices = np.unique(
                    space.term_rows[terms], return_inverse=True
                )
                term_passage_matrix = np.zeros(
                    (len(unique_rows), len(scales)), np.float32
                )
                term_passage_matrix[inverse_indices, passage_indices] = (
                    tfidf * scales[passage_indices]
                )
                product[unique_rows] += term_passage_matrix @ space.embed(
                    passages, chunk
                )

        product = tree_sum(texts, self.loadings.shape, accumulate_product)
        broadcast_space.destroy()
        return product


def count_passage_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term, and the total passage count, for the ``text`` column."""

    def accumulate_counts(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        passages = Passages.of(bare_words(batch["text"]))
        np.add.at(totals, passages.term_counts()[1], 1.0)
        totals[-1] += len(passages)

    totals = tree_sum(texts.select("text"), (N_TERMS + 2,), accumulate_counts)
    return totals[:N_TERMS], int(totals[-1])


def smoothed_idf(frequencies: np.ndarray, n_passages: int) -> np.ndarray:
    """Return IDF weights, smoothed to be positive for every term. ``PADDING_TERM`` has zero weight."""
    return np.append(np.log1p((n_passages + 1) / (frequencies + 1)), 0).astype(
        np.float32
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.sqrt(np.vecdot(matrix, matrix)), 1e-12)[:, None]
