"""Scoring the documents of one tile against its probes, inside a task.

Both tables have a ``cell`` and a list of ``terms``. Documents give the terms' ``impacts`` and probes their
``weights``. A probe applies to those documents of its cell that hold one of its last ``n_anchors`` terms. Documents
of one ``kind`` score alike, so the work is done on kinds.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import (
    is_run_start,
    owners,
    concat_ranges,
    start_offsets,
    flatten_lists,
)
from reelrank.functions.hit_lists import Hits

# Scores are compared in these steps.
SCORE_TOLERANCE = 1e-6


class ProbeTerm(NamedTuple):
    """A term of a probe, with the ascending ``kinds`` in the probe's cell that hold it."""

    is_anchor: bool
    weight: float
    kinds: np.ndarray
    impacts: np.ndarray


def best_documents(documents: pa.Table, probes: pa.Table, size: int) -> pa.Table:
    """Each probe's packed ``hits``: its first ``size`` matches by rounded score plus prior, then by lower id.

    Matches that score under the probe's ``floor`` are left out. ``top`` is the highest score, or null if none is left.
    """
    documents, first = _group_by_kind(documents)
    ids = documents["id"].to_numpy()
    prior = documents["prior"].to_numpy()[first]
    copies = np.diff(first, append=len(documents))
    found, tops, n_scored = [], [], []
    for terms, floor in zip(
        _iter_probe_terms(documents.take(first), probes), probes["floor"].to_pylist()
    ):
        kinds = _select_candidates(terms, prior, size)
        n_scored.append(len(kinds))
        scores = _score_candidates(kinds, terms)
        kinds = kinds[scores >= floor]
        scores = scores[scores >= floor]
        tops.append(scores.max() if len(scores) else None)
        order = -np.rint((scores + prior[kinds]) * (1 / SCORE_TOLERANCE))
        best = order.argsort()
        cut = copies[kinds[best]].cumsum().searchsorted(size)
        if cut < len(best):
            best = best[order[best] <= order[best[cut]]]
        their_ids = ids[concat_ranges(first[kinds[best]], copies[kinds[best]])]
        best = best.repeat(copies[kinds[best]])
        ranking = np.lexsort((their_ids, order[best]))[:size]
        found.append(
            Hits(order[best[ranking]], their_ids[ranking], scores[best[ranking]]).pack()
        )
    lists = {"hits": pa.array(found, pa.binary()), "top": pa.array(tops, pa.float64())}
    return pa.table(
        {
            "probe_key": probes["probe_key"],
            **lists,
            "n_scored": pa.array(n_scored, pa.int64()),
        }
    )


def count_documents(documents: pa.Table, probes: pa.Table) -> pa.Table:
    """Per probe, the summed ``count`` of the documents that hold one of its anchors and none of its other terms."""
    kinds = documents.sort_by("cell")
    copies, counts = kinds["count"].to_numpy(), []
    for terms in _iter_probe_terms(kinds, probes):
        anchored = _union_postings([term for term in terms if term.is_anchor])
        counts.append(
            copies[
                anchored[
                    _score_candidates(
                        anchored, [term for term in terms if not term.is_anchor]
                    )
                    == 0
                ]
            ].sum()
        )
    return pa.table(
        {"probe_key": probes["probe_key"], "n_matches": pa.array(counts, pa.int64())}
    )


def _select_candidates(
    terms: list[ProbeTerm], prior: np.ndarray, size: int
) -> np.ndarray:
    """The kinds that hold an anchor, but for those with only common ones that cannot lift them into the hits.

    The holders of the rarest anchors are scored first, and the last of their best ``size`` sets the bar.
    """
    anchors = [term for term in terms if term.is_anchor]
    n_rare = 1 + np.searchsorted(
        np.cumsum([len(term.kinds) for term in reversed(anchors)]), 2 * size
    )
    if (
        n_rare < len(anchors)
        and len(rare := _union_postings(anchors[-n_rare:])) >= size
    ):
        bar = (
            np.partition(_score_candidates(rare, terms) + prior[rare], -size)[-size]
            - 2 * SCORE_TOLERANCE
        )
        at_most = prior.max() + np.cumsum(
            [term.weight * term.impacts.max() for term in terms]
        )
        anchors = [
            term for term in terms[at_most.searchsorted(bar) :] if term.is_anchor
        ]
    return _union_postings(anchors)


def _union_postings(terms: list[ProbeTerm]) -> np.ndarray:
    kinds = np.sort(
        np.concatenate([np.zeros(0, np.int64), *(term.kinds for term in terms)]),
        kind="stable",
    )
    return kinds[is_run_start(kinds)]


def _score_candidates(kinds: np.ndarray, terms: list[ProbeTerm]) -> np.ndarray:
    """Each term is matched up from the shorter of the two lists."""
    scores = np.zeros(len(kinds))
    for term in terms:
        if len(term.kinds) < len(kinds):
            places = kinds.searchsorted(term.kinds)
            held = kinds.take(places, mode="clip") == term.kinds
            scores[places[held]] += term.weight * term.impacts[held]
        else:
            places = term.kinds.searchsorted(kinds)
            held = term.kinds.take(places, mode="clip") == kinds
            scores[held] += term.weight * term.impacts[places[held]]
    return scores


def _group_by_kind(documents: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents sorted by cell and kind, and the first row of each kind."""
    documents = documents.sort_by([("cell", "ascending"), ("kind", "ascending")])
    cell = documents["cell"].combine_chunks().dictionary_encode().indices.to_numpy()
    return documents, np.flatnonzero(is_run_start(cell, documents["kind"].to_numpy()))


def _iter_probe_terms(kinds: pa.Table, probes: pa.Table) -> Iterator[list[ProbeTerm]]:
    """For each probe, those of its terms that occur in its cell. ``kinds`` are in cell order."""
    # A cell or term that no document has gets the number -1, which leads to an empty range.
    cells = kinds["cell"].combine_chunks().dictionary_encode()
    cell_sizes = np.bincount(cells.indices, minlength=len(cells.dictionary) + 1)
    n_asked, asked = flatten_lists(probes["terms"].combine_chunks())
    cell = (
        pc.index_in(probes["cell"], cells.dictionary)
        .fill_null(-1)
        .to_numpy()
        .repeat(n_asked)
    )

    # Postings sorted by term and then kind, which makes a term's postings within one cell a single run.
    n_held, held = flatten_lists(kinds["terms"].combine_chunks())
    terms, kind = held.dictionary_encode(), owners(n_held)
    posting = terms.indices.to_numpy().astype(np.int64) * len(kinds) + kind
    order = posting.argsort()
    kind, impact = (
        kind[order],
        kinds["impacts"].combine_chunks().flatten().to_numpy()[order],
    )

    term = (
        pc.index_in(asked, terms.dictionary).fill_null(-1).to_numpy().astype(np.int64)
    )
    lowest = term * len(kinds) + start_offsets(cell_sizes)[cell]
    start, end = posting[order].searchsorted([lowest, lowest + cell_sizes[cell]])
    is_anchor = concat_ranges(probes["n_anchors"].to_numpy() - n_asked, n_asked) >= 0
    weight = probes["weights"].combine_chunks().flatten().to_numpy()
    for first, length in zip(start_offsets(n_asked).tolist(), n_asked.tolist()):
        present = (
            first
            + np.flatnonzero(
                end[first : first + length] > start[first : first + length]
            )
        ).tolist()
        runs = ((at, slice(start[at], end[at])) for at in present)
        yield [
            ProbeTerm(is_anchor[at], weight[at], kind[run], impact[run])
            for at, run in runs
        ]
