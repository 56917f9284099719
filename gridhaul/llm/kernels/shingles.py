"""Word shingle sets, bottom-k sketches, and exact and approximate Jaccard similarity checks."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridhaul.llm.kernels.arrays import (
    Ragged,
    expand_counts,
    hash_strings,
    mix64,
    run_starts,
    split_words,
    slices_by_cost,
)
from gridhaul.llm.kernels.bitmaps import SparseBitmaps
from gridhaul.llm.kernels.meetings import Test

# Any large odd number would do; this one is 2^64 divided by the golden ratio.
WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SKETCH_BATCH_SIZE = 1 << 17


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    vocab, codes = split_words(pc.ascii_lower(texts))
    padding = width - 1
    starts = codes.offsets + padding * np.arange(len(texts) + 1)
    words = np.zeros(starts[-1] + padding, np.uint64)
    words[np.arange(len(codes.values)) + padding * codes.owners] = hash_strings(vocab)[
        codes.values
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingles *= WORD_MULTIPLIER
        shingles += words[shift : shift + len(shingles)]
    shingles = mix64(shingles)
    ends = starts[:-1] + np.maximum(
        codes.lengths - padding, np.minimum(codes.lengths, 1)
    )
    sorted_shingles = (
        np.sort(shingles[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    )
    return [values[run_starts(values)] for values in sorted_shingles]


@dataclass
class Resemblance:
    """Matches texts whose shingles of `words` words have Jaccard similarity of at least `percent`.

    The sketch prefilter from `estimator` has a false negative rate of at most `miss_probability`.
    """

    words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self):
        size = self.sketch_size
        jaccard = self.percent / 100
        pmf = (
            comb(size, n) * jaccard**n * (1 - jaccard) ** (size - n)
            for n in range(size)
        )
        # Minimum number of the union's `sketch_size` smallest hashes that must be in both sets.
        self.least_agreement = sum(
            cdf <= self.miss_probability for cdf in accumulate(pmf)
        )
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )
        if not self.least_agreement:
            raise ValueError(
                "the sketch is too small for this threshold and miss probability"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set. The first `sketch_size` hashes form its sketch."""
        return shingle_sets(texts, self.words)

    def estimator(self, sets: Ragged) -> Test:
        """Build a prefilter that accepts pairs with enough shared hashes in their union's sketch.

        Pairs where both sets are smaller than a sketch always pass, as there is nothing to estimate.
        """
        size = self.sketch_size
        min_shared = self.least_agreement
        rows, positions = expand_counts(np.minimum(sets.lengths, size))
        ranks = np.unique(
            sets.values[sets.offsets[rows] + positions], return_inverse=True
        )[1]
        sketches = np.tile(
            np.arange(size, dtype=np.int32) + len(ranks), (len(sets.lengths), 1)
        )
        sketches[rows, positions], is_short = ranks, sets.lengths < size

        def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passes = is_short[left] & is_short[right]
            for batch in slices_by_cost(np.full(len(left), size), SKETCH_BATCH_SIZE):
                merged = np.sort(
                    np.hstack([sketches[left[batch]], sketches[right[batch]]])
                )
                # Shared hashes appear twice, so a union sketch with `min_shared` of them spans
                # `size + min_shared` columns.
                head = merged[:, : size + min_shared]
                passes[batch] |= (
                    np.count_nonzero(head[:, 1:] == head[:, :-1], axis=1) >= min_shared
                )
            return passes

        return may_match

    def test(self, sets: Ragged) -> Test:
        """Build a predicate that prefilters pairs by sketch, then checks exact Jaccard similarity."""
        may_match = self.estimator(sets)
        bitmaps = SparseBitmaps(sets)
        sizes = sets.lengths

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passes = may_match(left, right)
            left, right = left[passes], right[passes]
            overlap = bitmaps.overlaps(left, right)
            passes[passes] = 100 * overlap >= self.percent * (
                sizes[left] + sizes[right] - overlap
            )
            return passes

        return is_similar
