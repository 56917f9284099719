"""Find all periodic runs in a batch of sequences using harmonic sampling and exact extension.

A run of period ``q`` contains a span of symbols that each equal the symbol ``q`` positions later,
and the minimum length of that span grows with ``q``. Sampling each period at that stride therefore
misses no run and takes ``n log n`` samples in total. Longest common extension (LCE) queries in both
directions from a sample give the boundaries of its run.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gridhaul.llm.kernels.arrays import Ragged, expand_counts, run_starts
from gridhaul.llm.kernels.recompression import Grammar, recompress

# Number of candidates to buffer before extending them as one batch.
CANDIDATE_BATCH = 1 << 14
MAX_WINDOW_LENGTH = 12


class Runs(NamedTuple):
    """Periodic spans in the flattened sequence array, sorted by start and then by period."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def repeats(self, size: int) -> np.ndarray:
        """Return a mask of length `size` marking the symbols in a run after its first period."""
        start_counts = np.bincount(self.starts + self.periods, minlength=size + 1)
        return (
            np.cumsum(start_counts - np.bincount(self.ends, minlength=size + 1))[:-1]
            > 0
        )

    def explain(self, positions: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Flag candidates that would only rediscover a known run at a multiple of its period."""
        if not len(self.starts):
            return np.zeros(len(positions), bool)
        is_furthest = self.ends == np.maximum.accumulate(self.ends)
        starts, ends, run_periods = (column[is_furthest] for column in self)
        last = np.searchsorted(starts, positions, "right") - 1
        return (
            (last >= 0)
            & (positions + periods < ends[last])
            & (periods % run_periods[last] == 0)
        )

    def joined(self, others: "Runs") -> "Runs":
        """Union both sets of runs and deduplicate by span, keeping the smallest period."""
        starts, ends, periods = map(np.append, self, others)
        order = np.lexsort([periods, ends, starts])
        order = order[run_starts(starts[order]) | run_starts(ends[order])]
        order = order[np.lexsort([periods[order], starts[order]])]
        return Runs(starts[order], ends[order], periods[order])


@dataclass(frozen=True)
class Periodicity:
    """Detects runs with at least `min_length` symbols and `min_exponent` full periods."""

    min_length: int = 6
    min_exponent: int = 4

    def __post_init__(self):
        if self.min_exponent < 2:
            raise ValueError("a run needs at least two periods")

    def runs(self, sequences: Ragged) -> Runs:
        """Return every maximal run with its smallest period."""
        grammar = recompress(sequences)
        runs = Runs(*np.empty((3, 0), np.int64))
        num_buckets = int(
            sequences.lengths.max(initial=0) // self.min_exponent
        ).bit_length()
        pending = np.empty((3, 0), np.int64)
        for bucket in range(num_buckets):
            candidates = self._candidates(sequences, 1 << bucket)
            pending = np.hstack(
                [pending, candidates[:, ~runs.explain(*candidates[1:])]]
            )
            if pending.shape[1] >= CANDIDATE_BATCH or bucket == num_buckets - 1:
                runs = runs.joined(self._extended(grammar, sequences.offsets, *pending))
                pending = pending[:, :0]
        return runs

    def _shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_length, self.min_exponent * periods)

    def _window(self, periods: np.ndarray) -> np.ndarray:
        """Return how many symbols, starting at a sample position, must match one period later."""
        return np.clip((self._shortest(periods) - periods) // 2, 1, MAX_WINDOW_LENGTH)

    def _spacing(self, periods: np.ndarray) -> np.ndarray:
        """Return the sampling stride: the fewest consecutive matching windows a run can have."""
        return self._shortest(periods) - periods - self._window(periods) + 1

    def _candidates(self, sequences: Ragged, min_period: int) -> np.ndarray:
        """Return the row, position and period of each sample whose window matches one period later.

        Periods are in ``[min_period, 2 * min_period)``, which yields fewer samples than symbols.
        """
        max_periods = sequences.lengths // self.min_exponent
        rows, period_offsets = expand_counts(
            np.clip(max_periods - min_period + 1, 0, min_period)
        )
        periods = min_period + period_offsets
        stride = self._spacing(periods)
        window = self._window(periods)
        num_positions = np.maximum(sequences.lengths[rows] - periods - window + 1, 0)
        grids, steps = expand_counts(num_positions // stride)
        positions = (sequences.offsets[rows] - 1)[grids] + (steps + 1) * stride[grids]
        for offset in range(window.max(initial=0)):
            idx = (
                positions + np.minimum(offset, window[grids] - 1)
                if offset
                else positions
            )
            matches = np.flatnonzero(
                sequences.values[idx] == sequences.values[idx + periods[grids]]
            )
            grids = grids[matches]
            positions = positions[matches]
        return np.stack([rows[grids], positions, periods[grids]])

    def _extended(
        self, grammar: Grammar, offsets: np.ndarray, *candidates: np.ndarray
    ) -> Runs:
        """Extend candidates into maximal runs. Only a run's first sample is extended forwards."""
        rows, pos, periods = candidates
        from_end = offsets[rows + 1] - pos
        left_lce = grammar.mirrored().extensions(rows, from_end, from_end - periods)
        is_first = left_lce < self._spacing(periods)
        rows, pos, periods, left_lce = (
            column[is_first] for column in (*candidates, left_lce)
        )
        from_start = pos - offsets[rows]
        right_lce = grammar.extensions(rows, from_start, from_start + periods)
        is_run = left_lce + periods + right_lce >= self._shortest(periods)
        return Runs(
            (pos - left_lce)[is_run],
            (pos + periods + right_lce)[is_run],
            periods[is_run],
        )
