"""Candidate pair generation and connected components within one tile of a similarity join."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridhaul.llm.kernels.arrays import expand_counts, slices_by_cost

# Approximate number of entry pairs processed per batch.
CANDIDATE_BATCH_SIZE = 1 << 19
# Candidates tested per node in each early round. One link often makes the rest redundant.
TRIALS = (1, 1, 4, 32)

# A predicate that takes two arrays of row indices and returns a mask of the linked pairs.
Test = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Meetings(NamedTuple):
    """Candidate row pairs, sorted by probe row, with the indices of their first matching entries.

    `visitors` is the probe side of the join and `residents` is the build side.
    """

    visitors: np.ndarray
    residents: np.ndarray
    visitor_entries: np.ndarray
    resident_entries: np.ndarray

    def where(self, selection: np.ndarray) -> "Meetings":
        return Meetings(*(column[selection] for column in self))


def generate_candidate_pairs(tile: pa.RecordBatch) -> Iterator[Meetings]:
    """Join probe and build rows on their entries' ``list`` key and yield deduplicated pairs.

    Two entries match only if each one's ``size`` is at most the other's ``reach``.
    """
    entries = tile["entries"].flatten()
    row_ids = tile["entries"].value_parent_indices().to_numpy()
    join_keys = (
        entries.field("list").dictionary_encode().indices.to_numpy().astype(np.int64)
        << 32
    )
    sizes, max_sizes = (entries.field(name).to_numpy() for name in ("size", "reach"))
    is_probe, is_build = (
        np.asarray(tile[role]) for role in ("is_visitor", "is_resident")
    )

    index = np.flatnonzero(is_build[row_ids])
    index = index[np.argsort((join_keys | sizes)[index])]
    lo, hi = np.searchsorted(
        (join_keys | sizes)[index], [join_keys, join_keys + max_sizes + 1]
    )
    counts = (hi - lo) * is_probe[row_ids]
    row_costs = (
        np.bincount(row_ids, counts, len(tile)).astype(np.int64) + len(tile) // 4
    )
    for rows in slices_by_cost(row_costs, CANDIDATE_BATCH_SIZE):
        start, end = np.searchsorted(row_ids, [rows.start, rows.stop])
        probe, steps = expand_counts(counts[start:end])
        build = index[lo[start:end][probe] + steps]
        pairs = Meetings(
            row_ids[start:end][probe], row_ids[build], probe + start, build
        )
        is_canonical = ~is_build[pairs.visitors] | (pairs.residents < pairs.visitors)
        pairs = pairs.where(
            np.flatnonzero(is_canonical & (sizes[probe + start] <= max_sizes[build]))
        )
        if num_pairs := len(pairs.visitors):
            first_match = np.full(
                (rows.stop - rows.start) * len(tile), num_pairs, np.int32
            )
            pair_keys = (pairs.visitors - rows.start) * len(tile) + pairs.residents
            np.minimum.at(first_match, pair_keys, np.arange(num_pairs, dtype=np.int32))
            yield pairs.where(first_match[first_match < num_pairs])


def new_links(
    prepare: Callable[[pa.RecordBatch], Test], tile: pa.RecordBatch
) -> pa.Table:
    """Return a minimal set of (``node``, ``other``) edges that connects all matching pairs.

    Rows with the same ``component`` are treated as already connected.
    """
    _, roots, codes = np.unique(
        tile["component"], return_index=True, return_inverse=True
    )
    labels, is_linked = roots[codes], prepare(tile)
    for probe_rows, build_rows, *_ in generate_candidate_pairs(tile):
        for max_trials in (*TRIALS, None):
            is_disconnected = labels[probe_rows] != labels[build_rows]
            probe_rows = probe_rows[is_disconnected]
            build_rows = build_rows[is_disconnected]
            should_test = np.ones(len(probe_rows), bool)
            if max_trials:
                sizes = np.bincount(labels)[labels]
                smaller_side = np.where(
                    sizes[build_rows] < sizes[probe_rows], build_rows, probe_rows
                )
                should_test = (
                    _count_prior_occurrences(smaller_side[::-1])[::-1] < max_trials
                )
            pairs = np.stack([probe_rows[should_test], build_rows[should_test]])
            labels = merge_components(labels, pairs[:, is_linked(*pairs)])
            probe_rows = probe_rows[~should_test]
            build_rows = build_rows[~should_test]
    merged = roots[labels[roots] != roots]
    return pa.table(
        {"node": tile["node"].take(merged), "other": tile["node"].take(labels[merged])}
    )


def merge_components(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add `edges` (shape 2 x n) and label each row with the smallest row index in its component."""
    labels = labels.copy()
    while (edges := edges[:, labels[edges[0]] != labels[edges[1]]]).size:
        np.minimum.at(labels, labels[edges].max(axis=0), labels[edges].min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _count_prior_occurrences(rows: np.ndarray) -> np.ndarray:
    """For each element, count the earlier occurrences of the same row index."""
    order = np.argsort(
        rows.astype(np.min_scalar_type(rows.max(initial=0))), kind="stable"
    )
    counts = np.empty_like(rows)
    counts[order] = expand_counts(np.bincount(rows))[1]
    return counts
