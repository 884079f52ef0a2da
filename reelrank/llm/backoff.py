"""Stupid-backoff language model scores (Brants et al., 2007), computed with joins.

Documents are exploded into n-grams, which are aggregated into count tables partitioned by order and hash. The counts
are joined back to the n-grams, and the log scores are summed per document. The model is never collected on one node.

One row per n-gram would shuffle many times the corpus size. Instead, documents are batched into blocks, n-grams are
pre-aggregated within each block, and each block emits one row of packed columns per partition. This also prevents
skew: the most frequent n-gram adds no more load to its partition than any other n-gram that occurs in every block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.llm.ragged import Ragged
from reelrank.llm.steps import Columns, map_chunks, working_files
from reelrank.llm.words import HASH_MULTIPLIER, mix64, spaced_words
from reelrank.session import task_count
from reelrank.sources.scratch import materialize

_PARTITION_KEYS = ["n", "shard"]
_BLOCKS_SCHEMA = (
    "ids array<bigint>, n_words bigint, lengths binary, vocabulary binary, words binary"
)
_NGRAMS_SCHEMA = "block bigint, n bigint, shard bigint, hashes binary, counts binary"
_MATCHED_SCHEMA = "block bigint, n bigint, shard bigint, counts binary"
_SCORES_SCHEMA = "id bigint, n_words bigint, log10_score double"


@dataclass(frozen=True)
class BackoffConfig:
    """Scoring settings: ``order`` is the maximum n-gram length, and each backoff step multiplies the score by ``penalty``.

    ``block_bytes`` and ``shard_words`` bound memory use per task and do not affect the scores.
    """

    order: int = 3
    penalty: float = 0.4
    block_bytes: int = 2**23
    shard_words: int = 2**20


def compute_backoff_scores(
    documents: DataFrame,
    config: BackoffConfig = BackoffConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row with a leave-one-out model. Return the integer ID, ``n_words``, ``log10_score`` and ``perplexity``.

    A document's own n-grams are excluded from the counts; otherwise they would always match and never back off.
    Text is tokenized on ASCII whitespace, with A-Z lowercased. The first words of a text use their shorter context
    without a penalty. A word that occurs in no other row scores ``1 / (1 + total words in the other rows)``.

    A null or blank text gets a word count of 0, a score of 0 and a null perplexity. IDs may be null or duplicated, and
    duplicate rows contribute to each other's counts. Texts are not truncated, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(documents[id_column].cast("bigint"), text_column).toDF(
        "id", "text"
    )
    with working_files(spark) as persist_result:
        packed = map_chunks(texts, _BLOCKS_SCHEMA, _build_blocks, config.block_bytes)
        blocks = materialize(
            packed.select(F.monotonically_increasing_id().alias("block"), "*")
        )
        n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
        n_shards = max(task_count(spark), -(-n_words // config.shard_words))
        exploded = map_chunks(
            blocks.drop("ids"),
            _NGRAMS_SCHEMA,
            partial(_explode_ngrams, config.order, n_shards),
        )
        # Each count table partition is co-located with its n-grams, so the join needs no extra shuffle.
        matched = _group_without_coalescing(exploded, *_PARTITION_KEYS).applyInArrow(
            lambda ngrams: _join_corpus_counts(ngrams, *_count_ngrams(ngrams)),
            _MATCHED_SCHEMA,
        )
        by_block = _group_without_coalescing(blocks, "block").cogroup(
            _group_without_coalescing(materialize(matched), "block")
        )
        scores = by_block.applyInArrow(
            lambda block, counts: _sum_scores(config, n_words, block, counts),
            _SCORES_SCHEMA,
        )
        perplexity = F.pow(10, -F.try_divide("log10_score", "n_words")).alias(
            "perplexity"
        )
        return persist_result(
            scores.select(
                F.col("id").alias(id_column), "n_words", "log10_score", perplexity
            )
        )


def _group_without_coalescing(df: DataFrame, *key: str) -> GroupedData:
    """Group with a fixed partition count to prevent AQE coalescing: packed rows take far more work than their size suggests."""
    return df.repartition(task_count(df.sparkSession), *key).groupBy(*key)


def _build_blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield one row per block, with words dictionary-encoded against a vocabulary sorted by descending frequency."""
    for batch in parts:
        words = spaced_words(batch["text"])
        encoded = pa.array(words.values).dictionary_encode()
        codes = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.to_numpy()
        frequency_order = np.lexsort((vocabulary, -np.bincount(codes)))
        packed = (
            _pack(words.lengths),
            _pack_deltas(vocabulary[frequency_order]),
            _pack(np.argsort(frequency_order)[codes]),
        )
        yield [batch["id"].to_pylist()], [len(codes)], *([column] for column in packed)


def _explode_ngrams(
    order: int, n_shards: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield n-gram counts per block, length and shard. Shards are hash ranges, so each is one slice of the sorted hashes."""
    shard_starts = np.arange(n_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_shards
    )
    for block in (row for batch in parts for row in batch.to_pylist()):
        for n, _, hashes in _iter_ngram_hashes(_decode_block_words(block), order):
            hashes, counts = np.unique(hashes, return_counts=True)
            offsets = np.append(np.searchsorted(hashes, shard_starts), len(hashes))
            shards = np.flatnonzero(np.diff(offsets))
            shard_slices = [slice(*bounds) for bounds in pairwise(np.unique(offsets))]
            packed = [
                _pack_deltas(hashes[shard_slice]) for shard_slice in shard_slices
            ], [_pack(counts[shard_slice]) for shard_slice in shard_slices]
            yield np.full(len(shards), block["block"]), np.full(
                len(shards), n
            ), shards, *packed


def _count_ngrams(ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build one partition of the count table as sorted hashes and their counts, omitting n-grams that occur once."""
    hashes = np.concatenate(
        [_unpack(packed).cumsum() for packed in ngrams["hashes"].to_pylist()]
    )
    counts = np.concatenate(
        [_unpack(packed) for packed in ngrams["counts"].to_pylist()]
    )
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(_is_run_start(hashes := hashes[order]))
    totals = np.add.reduceat(counts[order], starts)
    return hashes[starts[totals > 1]], totals[totals > 1]


def _join_corpus_counts(
    ngrams: pa.Table, hashes: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Look up the corpus count of each n-gram in one partition, preserving each block's n-gram order."""
    hashes, totals = np.append(hashes, np.iinfo(np.uint64).max), np.append(
        totals, np.uint64(1)
    )

    def lookup_counts(packed_hashes: bytes) -> bytes:
        positions = np.searchsorted(
            hashes, query_hashes := _unpack(packed_hashes).cumsum()
        )
        return _pack(np.where(hashes[positions] == query_hashes, totals[positions], 1))

    corpus_counts = pa.array(
        map(lookup_counts, ngrams["hashes"].to_pylist()), pa.binary()
    )
    return ngrams.select(["block", *_PARTITION_KEYS]).append_column(
        "counts", corpus_counts
    )


def _sum_scores(
    config: BackoffConfig, n_corpus_words: int, blocks: pa.Table, matched: pa.Table
) -> pa.Table:
    (block,) = blocks.to_pylist()
    words = _decode_block_words(block)
    count_rows = matched.sort_by("shard").to_pylist()
    context_counts = n_corpus_words - words.lengths[words.owners]
    scores = 1 / (1 + context_counts)
    for n, is_ngram_end, hashes in _iter_ngram_hashes(words, config.order):
        totals = np.concatenate(
            [_unpack(row["counts"]) for row in count_rows if row["n"] == n]
        )
        counts = np.zeros(len(scores), np.int64)
        counts[is_ngram_end] = _leave_one_out_counts(
            hashes, words.owners[is_ngram_end], totals.view(np.int64)
        )
        if n > 1:
            scores[is_ngram_end] *= config.penalty
        np.divide(
            counts,
            context_counts,
            out=scores,
            where=(counts > 0) & (context_counts > 0),
        )
        context_counts = np.roll(counts, 1)
    doc_scores = words.holding(np.log10(scores)).sums()
    return pa.table(
        {
            "id": pa.array(block["ids"], pa.int64()),
            "n_words": words.lengths,
            "log10_score": doc_scores,
        }
    )


def _leave_one_out_counts(
    hashes: np.ndarray, doc_idx: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Count each n-gram's occurrences outside its document, given the ``totals`` of the distinct n-grams in hash order."""
    order = np.argsort(hashes, kind="stable")
    is_new_hash = _is_run_start(hashes[order])
    run_starts = np.flatnonzero(is_new_hash | _is_run_start(doc_idx[order]))
    in_doc_counts = np.diff(run_starts, append=len(order))
    counts = np.empty(len(order), np.int64)
    counts[order] = np.repeat(
        totals[np.cumsum(is_new_hash[run_starts]) - 1] - in_doc_counts, in_doc_counts
    )
    return counts


def _iter_ngram_hashes(
    words: Ragged, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n-gram length present, yield the length, a mask of the words that end such an n-gram, and the hashes."""
    hashes = words.values
    for n in range(1, min(order, words.lengths.max()) + 1):
        is_ngram_end = words.places >= n - 1
        yield n, is_ngram_end, hashes[is_ngram_end]
        hashes = mix64(np.roll(hashes, 1) * HASH_MULTIPLIER + words.values)


def _decode_block_words(block: dict) -> Ragged:
    vocabulary = _unpack(block["vocabulary"]).cumsum()
    return Ragged.of_lengths(
        vocabulary[_unpack(block["words"])], _unpack(block["lengths"])
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so that small values compress well."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and compress mostly ascending values. Decode with ``_unpack`` followed by a cumulative sum."""
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packed), np.uint8
    ).reshape(8, -1)
    return np.stack(planes, axis=1).ravel().view(np.uint64)
