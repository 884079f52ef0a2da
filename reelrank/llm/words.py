"""Tokenize batches of texts, representing each token by a 64-bit hash of its bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.ragged import Ragged

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_GAP, _LETTER, _SIGN = range(3)
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Each lookup table maps a byte to a class. A token is a run of bytes of the same class, other than _GAP (separators).
_NON_SPACE_TABLE = bytes(
    _GAP if byte in _WHITE_SPACE else _LETTER for byte in range(256)
)
_LETTER_TABLE = bytes(
    _LETTER if byte >= 0x80 or chr(byte).isalnum() else _GAP for byte in range(256)
)
_LETTER_OR_SYMBOL_TABLE = bytes(
    letter or (non_space and _SIGN)
    for letter, non_space in zip(_LETTER_TABLE, _NON_SPACE_TABLE)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def spaced_words(texts: pa.Array) -> Ragged:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    data = Ragged.of_bytes(pc.ascii_lower(texts))
    return _hash_tokens(data, _classify_bytes(data, _NON_SPACE_TABLE))


def words_and_signs(texts: pa.Array) -> Ragged:
    """Tokenize into runs of letters and digits and runs of ASCII punctuation, preserving case."""
    data = Ragged.of_bytes(texts)
    return _hash_tokens(data, _classify_bytes(data, _LETTER_OR_SYMBOL_TABLE))


def bare_words(texts: pa.Array) -> Ragged:
    """Tokenize into lowercase words, dropping punctuation. Each Han or kana character is a separate token."""
    data = Ragged.of_bytes(pc.utf8_lower(texts))
    classes = _classify_bytes(data, _LETTER_TABLE).copy()
    lead_offsets = np.flatnonzero(data.values >= 0xC2)
    first_byte = data.values[lead_offsets]
    second_byte = data.values[lead_offsets + 1]
    cjk_offsets = lead_offsets[(first_byte >= 0xE3) & (first_byte <= 0xE9)]
    classes[cjk_offsets[:, None] + np.arange(3)] = (
        _SIGN + np.arange(len(cjk_offsets)) % 2
    )[:, None]
    # Treat Unicode spaces, quotes and dashes as separators: U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    classes[lead_offsets[first_byte == 0xC2, None] + np.arange(2)] = _GAP
    classes[
        lead_offsets[
            ((first_byte == 0xE2) | (first_byte == 0xE3)) & (second_byte == 0x80), None
        ]
        + np.arange(3)
    ] = _GAP
    return _hash_tokens(data, classes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _classify_bytes(data: Ragged, table: bytes) -> np.ndarray:
    return np.frombuffer(data.values.tobytes().translate(table), np.uint8)


def _hash_tokens(data: Ragged, classes: np.ndarray) -> Ragged:
    run_bounds = np.append(
        np.flatnonzero(data.holding(classes).run_starts()), len(classes)
    )
    token_runs = np.flatnonzero(classes[run_bounds[:-1]] != _GAP)
    starts = run_bounds[token_runs]
    return Ragged(
        _hash_spans(data.values, starts, run_bounds[token_runs + 1] - starts),
        np.searchsorted(starts, data.bounds),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in 8-byte blocks, so most tokens need only one read."""
    windows = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_indices = Ragged.of_ranges(1, (lengths[long_spans] - 1) // 8)
    span = long_spans[tail_indices.owners]
    offset = 8 * tail_indices.values
    tail_blocks = (
        windows[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += tail_indices.holding(
        mix64(tail_blocks + offset.view(np.uint64) * HASH_MULTIPLIER)
    ).sums()
    return mix64(hashes + lengths.view(np.uint64))
