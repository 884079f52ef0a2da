"""Ranked lists of hits as single compressed values, and merging them inside a task."""

from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from struct import Struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.arrays import build_list_array, concat_ranges

_LISTS_PER_BATCH = 64
_LENGTH = Struct("<I")
_CODEC = pa.Codec("zstd")


class Hits(NamedTuple):
    """Documents in the order of their ``place``, and then of their ``id``."""

    place: np.ndarray
    id: np.ndarray
    score: np.ndarray

    def pack(self) -> bytes:
        """Scores repeat, and the ids of equal scores rise in small steps, so a hit takes only a few bytes."""
        steps = (
            np.diff(self.id, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T
        )
        content = (
            steps.tobytes()
            + np.concatenate([self.place, self.score], dtype="<f8").tobytes()
        )
        return _LENGTH.pack(len(self.id)) + _CODEC.compress(content, asbytes=True)

    @classmethod
    def unpack(cls, packed: bytes) -> "Hits":
        (length,) = _LENGTH.unpack_from(packed)
        content = _CODEC.decompress(packed[_LENGTH.size :], 24 * length)
        steps, place, score = np.frombuffer(content, np.uint8).reshape(3, 8 * length)
        return cls(
            place.view("<f8"),
            steps.reshape(8, length).T.ravel().view("<i8").cumsum(),
            score.view("<f8"),
        )


def merge_lists(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Reduce sorted ``(probe_key, cell, hits)`` rows to one list, and its ``top`` score, for each probe and cell."""
    for some in batched(
        _merged(batches, ["probe_key", "cell"], size), _LISTS_PER_BATCH
    ):
        rows = [
            {"probe_key": key, "hits": hits.pack(), "top": hits.score.max()}
            for (key, _), hits in some
        ]
        yield pa.RecordBatch.from_pylist(rows)


def rank_hits(
    batches: Iterator[pa.RecordBatch], query: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Reduce sorted ``(query, hits)`` rows to one for each query, with arrays of its best ``size`` documents."""
    for some in batched(_merged(batches, [query], size), _LISTS_PER_BATCH):
        keys, lists = zip(*some)
        lengths = np.array([len(hits.id) for hits in lists])
        _, ids, scores = map(np.concatenate, zip(*lists))
        rank = concat_ranges(np.ones_like(lengths), lengths).astype(np.int32)
        arrays = (build_list_array(lengths, values) for values in (ids, scores, rank))
        yield pa.record_batch(
            [pa.array(keys), *arrays], [query, "id", "bm25_score", "rank"]
        )


def _merged(
    batches: Iterator[pa.RecordBatch], by: list[str], size: int
) -> Iterator[tuple[object, Hits]]:
    """The best ``size`` documents in all the lists of each group. One that is in several has its highest score."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for key, own in groupby(rows, itemgetter(*by)):
        place, ids, score = map(
            np.concatenate, zip(*(Hits.unpack(row["hits"]) for row in own))
        )
        order = np.lexsort((-score, ids, place))
        best = order[np.sort(np.unique(ids[order], return_index=True)[1])[:size]]
        yield key, Hits(place[best], ids[best], score[best])
