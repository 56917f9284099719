"""Vectorised BPE merges for a batch of words, applied in rounds to one flat symbol array."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from gridhaul.llm.kernels.arrays import Ragged, lengths_to_offsets, run_starts

NO_MERGE = np.iinfo(np.int32).max
# Word length, in symbols, at which merging at many positions per round becomes worthwhile.
LONG_WORD_THRESHOLD = 256


class MergeTable:
    """BPE merge rules as (left, right, merged) ids in rank order, looked up by binary search."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged), dtype=np.int32)
        creation_ranks = np.full(np.max(merges, initial=0).astype(int) + 1, -1)
        creation_ranks[merged] = ranks
        # Each round merges all occurrences of a pair at once, which is only correct if every
        # symbol is created before it is used.
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError("a merge uses a symbol that a later merge makes")
        order = np.argsort(left << 32 | right)
        self._keys = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)
        heights = Counter()
        for left_id, right_id, new_id in merges:
            heights[new_id] = max(
                heights[new_id], heights[left_id] + 1, heights[right_id] + 1
            )
        self._horizon = max(heights.values(), default=0) + 2

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, looking up each distinct pair once."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self._keys, keys)
        ranks = np.where(self._keys[indices] == keys, self._ranks[indices], NO_MERGE)
        return ranks.take(pairs.indices.to_numpy())

    def merge(self, words: Ragged) -> Ragged:
        """Repeatedly merge the lowest-ranked pair in each word. Words must be non-empty.

        ``ranks[i]`` caches the rank of the pair at ``i`` and ``i + 1``, so only pairs adjacent to
        a merge are looked up again. Words with no merges left are dropped from the working arrays.
        """
        symbols = words.values.astype(np.int32)
        lengths = words.lengths
        slots = np.arange(len(symbols), dtype=np.int32)
        result = np.full(len(symbols), -1, np.int32)
        is_last = np.zeros(len(symbols), bool)
        is_last[words.offsets[1:] - 1] = True
        ranks = np.where(is_last, NO_MERGE, self.ranks(symbols, np.roll(symbols, -1)))
        while len(symbols):
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
            )
            is_active = min_ranks != NO_MERGE
            finished = np.flatnonzero(~is_active)
            result[slots[finished]] = symbols[finished]

            should_merge = is_active & (ranks == min_ranks)
            if lengths.max() >= LONG_WORD_THRESHOLD:
                should_merge |= (ranks == self._lowest_nearby(ranks)) & (
                    ranks != NO_MERGE
                )
            positions = _drop_overlapping_merges(np.flatnonzero(should_merge), ranks)
            symbols[positions] = self._merged[ranks[positions]]
            is_last[positions] = is_last[positions + 1]
            ranks[positions] = -1
            is_active[positions + 1] = False
            idx = np.flatnonzero(is_active)
            symbols = symbols[idx]
            slots = slots[idx]
            ranks = ranks[idx]
            is_last = is_last[idx]

            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = NO_MERGE
            stale = np.concatenate([merged - 1, merged])
            stale = stale[~is_last[stale]]
            ranks[stale] = self.ranks(symbols[stale], symbols[stale + 1])
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        return Ragged(result, words.offsets).where(result >= 0)

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank in a window of radius at least `_horizon` around each position.

        A pair can only lose a symbol to a token built from a lower-ranked pair, and that token
        gets one symbol closer per level of its merge tree. A pair with no lower rank within the
        maximum tree height is therefore guaranteed to merge, and can be merged immediately.
        """
        block_mins = np.minimum.reduceat(ranks, np.arange(0, len(ranks), self._horizon))
        padded = np.pad(block_mins, 1, "edge")
        window_mins = np.minimum.reduce([padded[:-2], block_mins, padded[2:]])
        return np.repeat(window_mins, self._horizon)[: len(ranks)]


def _drop_overlapping_merges(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep alternate positions in each consecutive run, so ``aaaaa`` becomes ``aa aa a``.

    Positions in a run of identical pairs are deferred unless the start of the run is included.
    """
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_starts(positions - indices), indices, 0)
    )
    has_run_start = (ranks[positions - 1] != ranks[positions])[run_start]
    return positions[has_run_start & ((indices - run_start) & 1 == 0)]
