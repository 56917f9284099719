"""Prefix and suffix filtering for similarity joins on n-gram sets ordered by document frequency."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridhaul.llm.kernels.arrays import (
    Ragged,
    rows_to_ragged,
    run_starts,
    slices,
    binary_to_ragged,
)
from gridhaul.llm.kernels.bitmaps import SparseBitmaps
from gridhaul.llm.kernels.meetings import generate_candidate_pairs
from gridhaul.llm.kernels.shingles import shingle_sets

# N-gram sort key: quantised document frequency (0 for a single document), then the n-gram hash.
RANKED_NGRAM_DTYPE = np.dtype([("commonness", "u1"), ("gram", "<u8")])
STEPS_PER_DOUBLING = 6
SUFFIX_DEPTH = 2


def quantise_document_frequency(doc_counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(STEPS_PER_DOUBLING * np.log2(doc_counts)), 255).astype(
        np.uint8
    )


@dataclass(frozen=True)
class NgramSimilarity:
    """Matches texts whose n-grams of `words` words have Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and an n-gram needs a word"
            )

    def sets(self, texts: pa.Table) -> Ragged:
        """Return the distinct n-grams of each ``text`` as sorted 64-bit hashes."""
        batches = (
            shingle_sets(batch["text"], self.words)
            for batch in slices(texts.to_batches())
        )
        return rows_to_ragged(
            [ngrams for batch in batches for ngrams in batch], np.uint64
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size must have with any similar set."""
        return -(-sizes * self.percent // 100)

    def rare_first(self, sets: Ragged, freq_buckets: np.ndarray) -> Ragged:
        """Return the n-grams shared with other documents, rarest first, as `RANKED_NGRAM_DTYPE`.

        Sets with too few shared n-grams to reach the minimum overlap are returned empty.
        """
        is_shared = freq_buckets > 0
        has_min_overlap = sets.where(is_shared).lengths >= self.least_overlap(
            sets.lengths
        )
        mask = is_shared & np.repeat(has_min_overlap, sets.lengths)
        shared = sets.where(mask)
        ranked = np.empty(len(shared.values), RANKED_NGRAM_DTYPE)
        ranked["commonness"], ranked["gram"] = freq_buckets[mask], shared.values
        order = np.argsort(shared.owners << 8 | ranked["commonness"], kind="stable")
        return Ragged(ranked[order], shared.offsets)

    def prefixes(self, ranked: Ragged, sizes: np.ndarray) -> Ragged:
        """Return the n-grams from `rare_first` that could be the first match with a similar set."""
        last_index = np.repeat(
            ranked.offsets[1:] - self.least_overlap(sizes), ranked.lengths
        )
        ngrams = Ragged(ranked.values["gram"].view(np.int64), ranked.offsets)
        return ngrams.where(np.arange(len(last_index)) <= last_index)

    def links(self, tile: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield a tile's distinct similar pairs as stacked left rows, right rows and overlaps.

        Candidate generation already applies the length and positional filters. An entry's ``rest``
        counts its own n-gram and all later ones; the suffix filter only checks the later ones.
        """
        ranked = binary_to_ragged(tile["ranked"], RANKED_NGRAM_DTYPE)
        sizes = tile["n_shingles"].to_numpy()
        remaining = tile["entries"].flatten().field("rest").to_numpy()
        ends = ranked.offsets[1:]
        order = np.lexsort([ranked.values["gram"], ranked.values["commonness"]])
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(run_starts(ranked.values["gram"][order]))
        keys = ranked.owners << 32 | ranks
        bitmaps = SparseBitmaps(Ragged(ranks, ranked.offsets))

        for left, right, left_entry, right_entry in generate_candidate_pairs(tile):
            min_overlap = -(
                -(sizes[left] + sizes[right]) * self.percent // (100 + self.percent)
            )
            left_remaining = remaining[left_entry]
            right_remaining = remaining[right_entry]
            left_suffix = ends[left] - left_remaining + 1, ends[left]
            right_suffix = ends[right] - right_remaining + 1, ends[right]
            distance = hamming_lower_bound(
                keys, left_suffix, right_suffix, right - left << 32
            )
            may_match = distance <= left_remaining + right_remaining - 2 * min_overlap
            left = left[may_match]
            right = right[may_match]
            min_overlap = min_overlap[may_match]
            overlaps = bitmaps.overlaps(left, right)
            yield np.stack([left, right, overlaps])[:, overlaps >= min_overlap]


def hamming_lower_bound(
    keys: np.ndarray,
    left: tuple,
    right: tuple,
    shift: np.ndarray,
    depth: int = SUFFIX_DEPTH,
) -> np.ndarray:
    """Return the suffix filter's lower bound on the Hamming distance between sorted set ranges.

    `left` and `right` are (start, end) offsets into `keys`. Adding `shift` maps a left key to the
    key of the same element in the right set. Both ranges are partitioned recursively around the
    left range's middle element, and each pair of partitions differs by at least its size difference.
    """
    (left_start, left_end), (right_start, right_end) = left, right
    if not depth:
        return np.abs((left_end - left_start) - (right_end - right_start))
    middle = (left_start + left_end) // 2
    has_pivot = left_start < left_end
    pivot = keys.take(middle, mode="clip") + shift
    split = np.clip(np.searchsorted(keys, pivot), right_start, right_end)
    in_both = has_pivot & (split < right_end) & (keys.take(split, mode="clip") == pivot)
    below = hamming_lower_bound(
        keys, (left_start, middle), (right_start, split), shift, depth - 1
    )
    suffixes = (middle + has_pivot, left_end), (split + in_both, right_end)
    return (
        below
        + (has_pivot & ~in_both)
        + hamming_lower_bound(keys, *suffixes, shift, depth - 1)
    )
