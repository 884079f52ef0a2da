"""SentencePiece text normalisation that tracks the source offset of every byte."""

from dataclasses import dataclass, replace

import numpy as np

from reelrank.llm.ragged import Ragged

SPACE = ord(" ")
# SentencePiece escapes spaces with this symbol, so it also treats the symbol as a space in its input.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Aligned:
    """Text bytes, each aligned to the source offset of its original character.

    For each text, ``ends`` is the source end offset and ``first_deleted`` the offset of the first character that was
    replaced by an empty string.
    """

    data: Ragged
    sources: np.ndarray
    ends: np.ndarray
    first_deleted: np.ndarray

    @classmethod
    def of(cls, data: Ragged) -> "Aligned":
        sources = data.places.astype(np.int32)
        continuation_indices = np.flatnonzero(_is_continuation_byte(data.values))
        for _ in range(3):
            sources[continuation_indices] = sources[continuation_indices - 1]
        return cls(data, sources, data.lengths, data.lengths)

    def without(self, drop_mask: np.ndarray) -> "Aligned":
        keep_indices = np.flatnonzero(~drop_mask)
        return replace(
            self, data=self.data.at(keep_indices), sources=self.sources[keep_indices]
        )

    def replacing(
        self, starts: np.ndarray, lengths: np.ndarray, replacements: Ragged
    ) -> "Aligned":
        """Replace non-overlapping spans. Replacement bytes are aligned to the start of the span they replace."""
        if not len(starts):
            return self
        widths = np.ones(len(self.sources), np.int64)
        widths[Ragged.of_ranges(starts, lengths).values] = 0
        widths[starts] = replacements.lengths
        new_offsets = np.cumulative_sum(widths, include_initial=True)
        values = np.repeat(self.data.values, widths)
        values[Ragged.of_ranges(new_offsets[starts], replacements.lengths).values] = (
            replacements.values
        )
        deleted = starts[replacements.lengths == 0]
        first_deleted = self.first_deleted.copy()
        np.minimum.at(first_deleted, self.data.owners[deleted], self.sources[deleted])
        data = Ragged(values, new_offsets[self.data.bounds])
        return Aligned(data, np.repeat(self.sources, widths), self.ends, first_deleted)


class CharacterMap:
    """A precompiled character map, stored as the trie size, a double-array trie, and null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & (2**31 | 0xFF)
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 2**9) >> 6)
        )
        self._has_leaf = units & 2**8 > 0
        self._leaves = units & (2**31 - 1)
        self._strings = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._string_ends = np.flatnonzero(self._strings == 0)

    def apply(self, text: Aligned) -> Aligned:
        """Apply the replacements from left to right, using the longest match at each character."""
        lengths, string_offsets = self._longest_keys(text.data)
        starts = np.flatnonzero(lengths)
        last_match_end = 0
        for start, length in zip(starts.tolist(), lengths[starts].tolist()):
            if start < last_match_end:
                lengths[start] = 0
            else:
                last_match_end = start + length
        starts = starts[lengths[starts] > 0]
        string_offsets = string_offsets[starts]
        indices = Ragged.of_ranges(
            string_offsets,
            self._string_ends[np.searchsorted(self._string_ends, string_offsets)]
            - string_offsets,
        )
        return text.replacing(
            starts, lengths[starts], indices.holding(self._strings[indices.values])
        )

    def _longest_keys(self, data: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match at each character with a vectorised trie traversal, one byte per iteration."""
        lengths, string_offsets = np.zeros((2, len(data.values)), np.int64)
        starts = np.flatnonzero(~_is_continuation_byte(data.values))
        max_depths = data.bounds[data.owners[starts] + 1] - starts
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            next_bytes = data.values[starts + depth]
            matched = np.flatnonzero(self._labels[nodes ^ next_bytes] == next_bytes)
            starts = starts[matched]
            max_depths = max_depths[matched]
            nodes = (nodes ^ next_bytes)[matched]
            depth = depth + 1
            is_terminal = self._has_leaf[nodes]
            lengths[starts[is_terminal]], string_offsets[starts[is_terminal]] = (
                depth,
                self._leaves[self._children[nodes[is_terminal]]],
            )
            has_next = max_depths > depth
            starts = starts[has_next]
            max_depths = max_depths[has_next]
            nodes = self._children[nodes[has_next]]
        return lengths, string_offsets


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalisation rules. The output has plain spaces where SentencePiece uses ``SPACE_MARK``."""

    character_map: CharacterMap | None
    adds_leading_space: bool
    removes_extra_spaces: bool

    def normalize(self, data: Ragged) -> Aligned:
        text = Aligned.of(data)
        if self.character_map:
            text = self.character_map.apply(text)
        if self.removes_extra_spaces:
            text = _strip_trailing_spaces(_replace_space_marks(_collapse_spaces(text)))
            has_content = text.data.lengths > 0
        else:
            text = _replace_space_marks(text)
            has_content = data.lengths > 0
        return (
            _add_leading_space(text, has_content) if self.adds_leading_space else text
        )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _collapse_spaces(text: Aligned) -> Aligned:
    is_space = text.data.values == SPACE
    after_space = np.roll(is_space, 1)
    after_space[text.data.firsts] = True
    return text.without(is_space & after_space)


def _strip_trailing_spaces(text: Aligned) -> Aligned:
    data, ends = text.data, text.ends.copy()
    non_space_indices = np.append(-1, np.flatnonzero(data.values != SPACE))
    trimmed_ends = np.maximum(
        non_space_indices[np.searchsorted(non_space_indices, data.bounds[1:]) - 1] + 1,
        data.bounds[:-1],
    )
    is_trimmed = trimmed_ends < data.bounds[1:]
    ends[is_trimmed] = text.sources[trimmed_ends[is_trimmed]]
    return replace(text, ends=ends).without(
        np.arange(len(data.values)) >= trimmed_ends[data.owners]
    )


def _replace_space_marks(text: Aligned) -> Aligned:
    first, second, third = SPACE_MARK.encode()
    candidates = np.flatnonzero((data := text.data.values) == first)
    mark_starts = candidates[
        (data[candidates + 1] == second) & (data[candidates + 2] == third)
    ]
    spaces = Ragged(
        np.full(len(mark_starts), SPACE, np.uint8), np.arange(len(mark_starts) + 1)
    )
    return text.replacing(mark_starts, np.full(len(mark_starts), 3), spaces)


def _add_leading_space(text: Aligned, needs_space: np.ndarray) -> Aligned:
    data = text.data
    source_starts = text.first_deleted.copy()
    source_starts[data.lengths > 0] = np.minimum(
        source_starts[data.lengths > 0], text.sources[data.firsts]
    )
    insert_indices = data.bounds[:-1][needs_space]
    prefixed = Ragged.of_lengths(
        np.insert(data.values, insert_indices, SPACE), data.lengths + needs_space
    )
    return replace(
        text,
        data=prefixed,
        sources=np.insert(text.sources, insert_indices, source_starts[needs_space]),
    )
