"""Helpers for ragged arrays: variable-length lists stored contiguously in one NumPy array, as in Arrow."""

from collections.abc import Iterator
from struct import Struct

import numpy as np
import pyarrow as pa

# Header of a packed list: the element count and the byte width of each element.
_PACKED_HEADER = Struct("<IB")


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list."""
    return lengths.cumsum() - lengths


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    shifts = (starts - start_offsets(lengths)).repeat(lengths)
    return shifts + np.arange(len(shifts))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    When the key and its index fit in one int64, they are packed and sorted together, which is much faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed_keys = keys << index_bits | np.arange(len(keys))
    packed_keys.sort()
    return packed_keys & (2**index_bits - 1)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative integer keys and their inverse indices.

    Dense keys use a lookup table to avoid a sort.
    """
    domain_size = keys.max(initial=-1) + 1
    if domain_size > 4 * len(keys):
        order = stable_argsort(keys)
        unique_index = np.empty(len(keys), np.int64)
        is_first = is_run_start(keys[order])
        unique_index[order] = is_first.cumsum() - 1
        return keys[order.compress(is_first)], unique_index
    seen = np.zeros(domain_size, bool)
    unique_index = np.empty(domain_size, np.int64)
    seen[keys] = True
    unique_keys = np.flatnonzero(seen)
    unique_index[unique_keys] = np.arange(len(unique_keys))
    return unique_keys, unique_index.take(keys)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the list lengths and flattened elements of an Arrow list column. The column must not contain nulls."""
    return lists.value_lengths().to_numpy().astype(np.int64), lists.flatten()


def build_list_array(
    lengths: np.ndarray, elements: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flattened elements. The inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), elements
    )


def pack(lists: pa.Array) -> pa.Array:
    """Compress each list of 32-bit integers into one binary value.

    Zigzag encoding before compression lets small values of either sign take less than a byte each.
    """
    lengths, elements = flatten_lists(lists)
    values = elements.to_numpy().astype(np.int32)
    codec = pa.Codec("zstd")
    packed = []
    zigzag = ((values << 1) ^ (values >> 31)).astype("<u4")
    for start, length in zip(start_offsets(lengths).tolist(), lengths.tolist()):
        list_values = zigzag[start : start + length]
        width = (int(list_values.max(initial=0)).bit_length() + 7) // 8
        planes = list_values.view(np.uint8).reshape(length, 4).T[:width].tobytes()
        packed.append(
            _PACKED_HEADER.pack(length, width)
            + (codec.compress(planes, asbytes=True) if width else b"")
        )
    return pa.array(packed, pa.binary())


def unpack(packed: pa.Array) -> Iterator[np.ndarray]:
    """Decode the output of ``pack``, yielding one list at a time."""
    codec = pa.Codec("zstd")
    for value in packed:
        payload = value.as_py()
        length, width = _PACKED_HEADER.unpack_from(payload)
        value_bytes = np.zeros((length, 4), np.uint8)
        if width:
            planes = codec.decompress(payload[_PACKED_HEADER.size :], length * width)
            value_bytes[:, :width] = (
                np.frombuffer(planes, np.uint8).reshape(width, length).T
            )
        zigzag = value_bytes.ravel().view("<u4")
        yield (zigzag >> 1).astype(np.int32) ^ -(zigzag & 1).astype(np.int32)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans two batches. Yield each batch with its rows' group ids."""

    def with_group_ids(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return (
            batch,
            is_run_start(*(batch[name].to_numpy() for name in key)).cumsum() - 1,
        )

    pending = []
    for batch, group_ids in map(with_group_ids, filter(len, batches)):
        last_group_start = group_ids.searchsorted(group_ids[-1])
        if last_group_start:
            yield with_group_ids(
                pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            )
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield with_group_ids(pa.concat_batches(pending))
