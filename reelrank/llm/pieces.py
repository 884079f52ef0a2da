"""SentencePiece encoding and decoding, with byte offsets into the original text for every token.

This module normalises texts, tracks their alignment and splits them into words. The sentencepiece library only runs
the BPE merges for each distinct word, and the results are cached per worker. Token byte lengths then give offsets in
the normalised text, which the alignment maps back to the source.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from reelrank.llm.normalizer import SPACE, SPACE_MARK, CharacterMap, Normalizer
from reelrank.llm.ragged import Ragged
from reelrank.llm.steps import Columns, replace_last_column

MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_BYTES = 64
# Protobuf field numbers in the model file.
_NORMALIZER = 3
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_EXTRA_SPACES = 4
# Appending these bytes to a model overrides the three settings above, which disables the library's normaliser.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(
    documents: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each row, returning the ``keep`` columns, the token ``ids``, and their ``starts`` and ``ends``.

    The ids match the library's, followed by the EOS id. Spans are byte offsets into the UTF-8 text. The added leading
    space and EOS have empty spans. If a character is split into several tokens, only the last one spans it. A null
    text is treated as empty and yields only EOS. Texts are not truncated, and other columns are ignored.
    """
    output_schema = "ids array<int>, starts array<int>, ends array<int>"
    return _apply_model(
        documents.select(*keep, text_column), output_schema, model_path, BpeModel.encode
    )


def decode(
    df: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids as the library would, returning the ``keep`` columns and the ``decoded`` text.

    A null list is treated as empty. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    return _apply_model(
        df.select(*keep, ids_column), "decoded string", model_path, BpeModel.decode
    )


def round_trip(
    documents: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, returning the ``keep`` columns, the token ``ids`` and the ``decoded`` text.

    Chaining ``encode`` and ``decode`` would run two Python workers per core, each with its own model and batches.
    """
    return _apply_model(
        documents.select(*keep, text_column),
        "ids array<int>, decoded string",
        model_path,
        _encode_and_decode,
    )


class BpeModel:
    """A BPE model with byte fallback whose tokens do not cross word boundaries, as in nearly all language models."""

    def __init__(self, model: bytes):
        settings = dict(
            chain.from_iterable(
                _iter_protobuf_fields(value)
                for field, value in _iter_protobuf_fields(model)
                if field == _NORMALIZER
            )
        )
        compiled_map = settings.get(_CHARACTER_MAP)
        flags = (
            bool(settings.get(field, True)) for field in (_LEADING_SPACE, _EXTRA_SPACES)
        )
        self.normalizer = Normalizer(
            CharacterMap(compiled_map) if compiled_map else None, *flags
        )
        self._merger = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
        pieces = self._merger.id_to_piece(list(range(self._merger.vocab_size())))
        if "<0x00>" not in pieces or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        ):
            raise ValueError(
                "The model needs byte fallback, and pieces that have spaces only at their start"
            )
        self._spellings = Ragged.of_bytes(
            pa.array([self._spelling(*piece) for piece in enumerate(pieces)])
        )
        self._opens_word = np.array([piece.startswith(SPACE_MARK) for piece in pieces])
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Columns:
        normalized = self.normalizer.normalize(Ragged.of_bytes(texts))
        is_space = normalized.data.holding(normalized.data.values == SPACE)
        is_word_start = is_space.values & is_space.run_starts()
        is_word_start[normalized.data.firsts] = True
        word_bounds = np.append(np.flatnonzero(is_word_start), len(is_word_start))
        words = (
            Ragged(normalized.data.values, word_bounds).to_binary().dictionary_encode()
        )
        ids_by_word = self._merged(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).rows(words.indices.to_numpy())
        ids = Ragged(
            ids_by_word.values,
            ids_by_word.bounds[np.searchsorted(word_bounds, normalized.data.bounds)],
        )
        token_lengths = self._spellings.lengths[ids.values]
        starts = np.insert(
            normalized.sources[np.cumsum(token_lengths) - token_lengths],
            ids.bounds[1:],
            normalized.ends,
        )
        ids_with_eos = Ragged.of_lengths(
            np.insert(ids.values, ids.bounds[1:], self._merger.eos_id()),
            ids.lengths + 1,
        )
        ends = np.roll(starts, -1)
        ends[ids_with_eos.lasts] = normalized.ends
        return [
            ids_with_eos.holding(values).to_lists()
            for values in (ids_with_eos.values, starts, ends)
        ]

    def decode(self, id_lists: pa.Array) -> Columns:
        ids = Ragged.of_lists(id_lists)
        ids = ids.at(np.flatnonzero(self._spellings.lengths[ids.values] > 0))
        token_bytes = Ragged.of_bytes(self._spellings.to_binary().take(ids.values))
        data = Ragged(token_bytes.values, token_bytes.bounds[ids.bounds])
        if self.normalizer.adds_leading_space or self.normalizer.removes_extra_spaces:
            leading_spaces = data.firsts[self._opens_word[ids.values[ids.firsts]]]
            data = Ragged(
                np.delete(data.values, leading_spaces),
                data.bounds - np.searchsorted(leading_spaces, data.bounds),
            )
        try:
            return [data.to_binary().cast(pa.string())]
        except pa.ArrowInvalid:
            texts = (
                raw.decode(errors="surrogateescape")
                for raw in data.to_binary().to_pylist()
            )
            return [[text.translate(_INVALID_BYTE_REPLACEMENTS) for text in texts]]

    def _spelling(self, token_id: int, piece: str) -> bytes:
        if self._merger.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        if self._merger.is_control(token_id) or self._merger.is_unknown(token_id):
            return self._merger.decode([token_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()

    def _merged(self, words: list[bytes]) -> Ragged:
        """Return the token ids of each word. Frequent words are seen early, so the cache needs no eviction."""
        packed_ids = list(map(self._remembered.get, words))
        if cache_misses := [
            index for index, ids in enumerate(packed_ids) if ids is None
        ]:
            encoded = self._merger.encode(
                [words[index].decode() for index in cache_misses], num_threads=1
            )
            ids = Ragged.of_lists(pa.array(encoded, pa.list_(pa.int32())))
            id_bytes = (
                Ragged(ids.values.view(np.uint8), 4 * ids.bounds)
                .to_binary()
                .to_numpy(zero_copy_only=False)
            )
            has_capacity = len(self._remembered) < MAX_CACHED_WORDS
            for index, value in zip(cache_misses, id_bytes):
                packed_ids[index] = value
                if has_capacity and len(words[index]) <= MAX_CACHED_WORD_BYTES:
                    self._remembered[words[index]] = value
        return Ragged.of_lengths(
            np.frombuffer(b"".join(packed_ids), np.int32),
            np.fromiter(map(len, packed_ids), int) // 4,
        )


def _encode_and_decode(model: BpeModel, texts: pa.Array) -> Columns:
    ids = model.encode(texts)[0]
    return [ids, *model.decode(ids)]


@lru_cache(maxsize=2)
def _load_model(model: bytes) -> BpeModel:
    return BpeModel(model)


def _apply_model(
    df: DataFrame, output_schema: str, model_path: str, method: Callable[..., Columns]
) -> DataFrame:
    """Apply ``method`` to the last column. Spark reads and broadcasts the model, so workers need no local copy."""
    spark = df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        bytes(spark.read.format("binaryFile").load(model_path).first()["content"])
    )
    return replace_last_column(
        df,
        output_schema,
        lambda column: method(_load_model(broadcast_model.value), column),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's field numbers and values. Assumes all fields are varints or length-delimited."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        value, offset = _read_varint(message, offset)
        if tag & 7 == 2:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = next(end for end in range(offset, len(message)) if message[end] < 0x80) + 1
    return (
        sum((byte & 0x7F) << (7 * i) for i, byte in enumerate(message[offset:end])),
        end,
    )
