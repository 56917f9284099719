"""Exact intersection sizes for many pairs drawn from a few thousand sets."""

import numpy as np
import pyarrow as pa

from gridhaul.llm.kernels.arrays import (
    Ragged,
    expand_counts,
    run_starts,
    slices_by_cost,
)

WORD_BATCH_SIZE = 1 << 19


class SparseBitmaps:
    """Sets represented as bitmaps, storing only the nonzero 64-bit words.

    Elements are numbered in order of first appearance, and those in only one set are omitted.
    Similar sets therefore occupy the same few words, and one instruction compares up to 64 elements.
    """

    def __init__(self, sets: Ragged):
        codes = pa.array(sets.values).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        shared = Ragged(np.cumsum(is_shared)[codes], sets.offsets).where(
            is_shared[codes]
        )
        bit_keys = np.sort(shared.owners << 38 | shared.values)
        word_starts = np.flatnonzero(run_starts(bit_keys >> 6))
        self._bits = np.bitwise_or.reduceat(1 << (bit_keys & 63), word_starts).view(
            np.uint64
        )
        # Each key packs the set ID into the high 32 bits and the word index into the low 32 bits.
        self._keys = bit_keys[word_starts] >> 6
        self._offsets = np.searchsorted(self._keys, np.arange(len(sets.offsets)) << 32)

    def overlaps(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets. The IDs in a pair must differ."""
        sizes = np.zeros(len(left_ids), np.int64)
        word_counts = np.diff(self._offsets)[right_ids]
        for batch in slices_by_cost(word_counts, WORD_BATCH_SIZE):
            pairs, word_offsets = expand_counts(word_counts[batch])
            right_idx = self._offsets[right_ids[batch]][pairs] + word_offsets
            probe_keys = (
                self._keys[right_idx]
                + (left_ids[batch] - right_ids[batch] << 32)[pairs]
            )
            left_idx = np.searchsorted(self._keys[:-1], probe_keys)
            popcounts = np.bitwise_count(self._bits[left_idx] & self._bits[right_idx])
            sizes[batch] = np.bincount(
                pairs,
                popcounts * (self._keys[left_idx] == probe_keys),
                len(word_counts[batch]),
            )
        return sizes
