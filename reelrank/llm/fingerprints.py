"""Document fingerprints from locally consistent parsing (Sahinalp and Vishkin, 1994; Mehlhorn et al., 1997).

The bytes of a text are grouped into phrases, which are grouped recursively up to a single root. Phrase boundaries are
chosen by deterministic coin tossing (Cole and Vishkin, 1986) and depend only on a few neighbouring symbols. The
interior of a passage therefore gets the same boundaries and phrase hashes at any offset in any text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.llm.ragged import Ragged, chunk_by_size
from reelrank.llm.steps import ROW_OVERHEAD_BYTES, Columns, map_chunks
from reelrank.llm.words import HASH_MULTIPLIER, mix64
from reelrank.sources.scratch import ship_package

# Four rounds reduce 64-bit hashes to six colours, which limits a phrase to 12 symbols.
N_COIN_TOSS_ROUNDS = 4
CHUNK_BYTES = 2**17


def fingerprint(
    spark: SparkSession, text: Column, size: int = 64, min_level: int = 2
) -> Column:
    """Return a space-separated hex string: the root hash, then the ``size`` smallest 32-bit phrase hashes.

    Only phrases at ``min_level`` or above are sampled. Level 2 phrases span about ten bytes, and each level triples
    that. The fingerprint covers the whole text and depends on no other data, so equal texts have equal fingerprints.
    Null text is treated as empty.
    """
    ship_package(spark)
    hash_chunk = partial(_compute_fingerprints, size, min_level)

    @F.arrow_udf("string")
    def parsed_fingerprint(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            Ragged.of_bytes(texts).lengths + ROW_OVERHEAD_BYTES, CHUNK_BYTES
        )
        return pa.array(
            [
                fp
                for chunk in chunks
                for fp in hash_chunk(Ragged.of_bytes(texts[chunk]))
            ],
            pa.string(),
        )

    return parsed_fingerprint(text)


def estimate_similarity(left: Column, right: Column, size: int = 64) -> Column:
    """Estimate the Jaccard similarity of phrase sets from two fingerprints of ``size``. Equal texts score 1."""
    left_hashes, right_hashes = (
        F.slice(F.split(side, " "), 2, size) for side in (left, right)
    )
    bottom_k = F.slice(F.sort_array(F.array_union(left_hashes, right_hashes)), 1, size)
    shared = F.array_intersect(F.array_intersect(left_hashes, right_hashes), bottom_k)
    return F.when(left == right, 1.0).otherwise(
        F.size(shared) / F.greatest(F.size(bottom_k), F.lit(1))
    )


def extract_phrases(
    documents: DataFrame,
    min_level: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per phrase at ``min_level`` or above: the id, ``level``, ``start``, ``end`` and ``name``.

    ``start`` and ``end`` are byte offsets. ``name`` is the phrase hash; group by it to find passages shared between
    documents. Null and empty texts produce no rows, duplicate input rows produce duplicate phrases, and other columns
    are ignored.
    """
    texts = documents.select(id_column, text_column)
    phrase_schema = StructType.fromDDL(
        "level int, start bigint, end bigint, name bigint"
    )

    def iter_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ids, column in (batch.columns for batch in batches):
            data = Ragged.of_bytes(column)
            starts = data.places
            for level, (hashes, start_indices) in enumerate(
                parse_phrase_levels(data), start=1
            ):
                starts = starts[start_indices]
                ends = np.roll(starts, -1)
                ends[hashes.lasts] = data.lengths[hashes.lengths > 0]
                if level >= min_level:
                    yield ids.take(hashes.owners), np.full(
                        len(starts), level
                    ), starts, ends, hashes.values.view(np.int64)

    return map_chunks(
        texts,
        StructType([texts.schema[0], *phrase_schema.fields]),
        iter_phrases,
        CHUNK_BYTES,
    )


def parse_phrase_levels(data: Ragged) -> Iterator[tuple[Ragged, np.ndarray]]:
    """For each level from 1 up, yield every text's phrase hashes and their start indices in the previous level.

    A text has no phrases above the level of its root.
    """
    symbols = data.holding(data.values.astype(np.uint64))
    is_parsed = np.zeros(len(data), bool)
    while True:
        is_run_start = symbols.run_starts()
        repeat_indices = np.flatnonzero(~is_run_start)
        is_run_start[symbols.bounds[:-1][is_parsed]] = False
        run_starts = np.flatnonzero(is_run_start)
        if not len(run_starts):
            return
        # Coin tossing requires adjacent symbols to differ, so first collapse each run into a single symbol.
        runs = symbols.at(run_starts)
        np.add.at(
            runs.values,
            np.searchsorted(run_starts, repeat_indices) - 1,
            HASH_MULTIPLIER,
        )
        phrase_starts = np.flatnonzero(_is_phrase_start(runs))
        symbols = Ragged(
            _hash_phrases(runs.values, phrase_starts),
            np.searchsorted(phrase_starts, runs.bounds),
        )
        is_parsed = symbols.lengths == 1
        yield symbols, run_starts[phrase_starts]


def _is_phrase_start(symbols: Ragged) -> np.ndarray:
    """Colour the symbols so that neighbours differ, and mark each local maximum as a phrase start."""
    colours = symbols.values
    for _ in range(N_COIN_TOSS_ROUNDS):
        diff_bits = np.empty_like(colours)
        np.bitwise_xor(colours[1:], colours[:-1], out=diff_bits[1:])
        diff_bits[symbols.firsts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    is_peak = np.zeros(len(colours), bool)
    is_peak[1:-1] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    # Avoid single-symbol phrases at either end of a text, so that every level at least halves its length.
    is_peak[symbols.lasts] = is_peak[np.minimum(symbols.firsts + 1, symbols.lasts)] = (
        False
    )
    is_peak[symbols.firsts] = True
    return is_peak


def _hash_phrases(symbols: np.ndarray, phrase_starts: np.ndarray) -> np.ndarray:
    """Hash each phrase's symbols using position-dependent multipliers."""
    lengths = np.diff(phrase_starts, append=len(symbols))
    position_deltas = np.ones(len(symbols), np.int64)
    position_deltas[0], position_deltas[phrase_starts[1:]] = 0, 1 - lengths[:-1]
    multipliers = mix64(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | 1
    prefix_sums = np.cumsum((symbols + 1) * multipliers[np.cumsum(position_deltas)])
    return mix64(
        np.diff(prefix_sums[phrase_starts + lengths - 1], prepend=np.uint64(0))
    )


def _compute_fingerprints(size: int, min_level: int, data: Ragged) -> list[str]:
    roots = np.zeros(len(data), np.uint64)
    packed_keys = [np.empty(0, np.uint64)]
    for level, (hashes, _) in enumerate(parse_phrase_levels(data), start=1):
        roots[hashes.lengths > 0] = hashes.values[hashes.firsts]
        if level >= min_level:
            packed_keys.append(
                hashes.owners.view(np.uint64) << 32 | hashes.values >> 32
            )
    keys = np.sort(np.concatenate(packed_keys))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    hashes32 = Ragged(
        keys.astype(">u4"),
        np.searchsorted(keys, np.arange(len(data) + 1, dtype=np.uint64) << 32),
    )
    return [
        f"{root:016x} {hashes32[row][:size].tobytes().hex(' ', 4)}".rstrip()
        for row, root in enumerate(roots)
    ]
