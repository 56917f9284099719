"""Batched MaxScore top-k search over one shard of integer vectors.

Each dimension is treated as a term whose posting list holds the shard's weights, ordered by id.
"""

from typing import NamedTuple

import numpy as np

FIRST_WINDOW, LAST_WINDOW = 32, 2048
QUERY_BATCH_SIZE = 128


class Hits(NamedTuple):
    """Query indices, vector indices and scores, sorted by query and then by descending score."""

    queries: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray


def search_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Hits:
    """Return each query's top `k` vectors by inner product, excluding vectors with the same id.

    Ties go to the earlier vector. Postings are scanned in growing windows, using the current
    k-th best score as the pruning threshold for the next window.
    """
    max_abs = [
        np.abs(side).max(axis=0, initial=1).astype(object)
        for side in (queries, vectors)
    ]
    bound = 2 * int(max_abs[0] @ max_abs[1]) + 1
    score_dtype = (
        np.int32 if bound < 1 << 30 else np.int64 if bound < 1 << 62 else object
    )
    postings = np.ascontiguousarray(vectors.T).astype(score_dtype)
    results = []
    for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
        weights = queries[batch_start : batch_start + QUERY_BATCH_SIZE].astype(
            score_dtype
        )
        batch_ids = query_ids[batch_start : batch_start + QUERY_BATCH_SIZE]
        top_hits = Hits(np.empty(0, int), np.empty(0, int), np.empty(0, score_dtype))
        thresholds = np.full(len(weights), -bound, score_dtype)
        start, size = 0, FIRST_WINDOW
        while start < len(ids):
            hits = _hits_above_threshold(
                weights, postings[:, start : start + size], thresholds
            )
            hits = hits._replace(vectors=hits.vectors + start)
            not_self = batch_ids[hits.queries] != ids[hits.vectors]
            merged = (
                np.append(old, new[not_self])
                for old, new in zip(top_hits, hits, strict=True)
            )
            top_hits, ranks = _top_k_hits(Hits(*merged), k)
            thresholds[top_hits.queries[ranks == k - 1]] = top_hits.scores[
                ranks == k - 1
            ]
            start = start + size
            size = min(2 * size, LAST_WINDOW)
        results.append(top_hits._replace(queries=top_hits.queries + batch_start))
    return Hits(*map(np.concatenate, zip(*results, strict=True)))


def _hits_above_threshold(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> Hits:
    """Return all hits in a window that score above their query's threshold.

    Terms whose combined upper bounds cannot exceed the threshold are non-essential. Only the
    postings of essential terms are scanned in full. The rest are probed in descending order of
    upper bound, and only for vectors that could still exceed the threshold.
    """
    max_scores = np.maximum(
        weights * postings.max(axis=1), weights * postings.min(axis=1)
    )
    bounds = np.maximum(max_scores, 0)
    terms = np.argsort(bounds, axis=1)
    sorted_bounds = np.take_along_axis(bounds, terms, axis=1)
    cumulative_bounds = np.cumsum(sorted_bounds, axis=1, dtype=weights.dtype)
    is_nonessential = cumulative_bounds <= thresholds[:, None]
    is_essential = np.empty_like(is_nonessential)
    np.put_along_axis(is_essential, terms, ~is_nonessential, axis=1)

    # The margin is the upper bound on a vector's score minus the threshold.
    margins = np.empty((len(weights), postings.shape[1]), weights.dtype)
    margins[:] = ((sorted_bounds * is_nonessential).sum(axis=1) - thresholds)[:, None]
    for term, posting in enumerate(postings):
        term_queries = np.flatnonzero(is_essential[:, term])
        margins[term_queries] += weights[term_queries, term, None] * posting

    queries, vectors = np.nonzero(margins > 0)
    margins = margins[queries, vectors]
    rows = np.arange(len(weights))
    num_nonessential = is_nonessential.sum(axis=1)
    for step in range(1, num_nonessential.max() + 1):
        term = terms[rows, num_nonessential - step]
        has_term = num_nonessential >= step
        weight = weights[rows, term] * has_term
        bound = bounds[rows, term] * has_term
        margins += weight[queries] * postings[term[queries], vectors] - bound[queries]
        candidates = np.flatnonzero(margins > 0)
        queries = queries[candidates]
        vectors = vectors[candidates]
        margins = margins[candidates]
    return Hits(queries, vectors, margins + thresholds[queries])


def _top_k_hits(hits: Hits, k: int) -> tuple[Hits, np.ndarray]:
    order = np.lexsort([hits.vectors, -hits.scores, hits.queries])
    queries = hits.queries[order]
    ranks = np.arange(len(order)) - np.searchsorted(queries, queries)
    return Hits(*(column[order[ranks < k]] for column in hits)), ranks[ranks < k]
