"""Count overlapping intervals within a partition by binary search over their sorted endpoints.

`overlap` handles the partitioning. This module is shipped to the executors with the job,
so it imports nothing else from the library.

An interval overlaps the query range from `low` to `high` if it begins before `high` and ends at or
after `low`. The overlap count is::

    begun before high - ended before low + ended before low but not begun before high

The last term is a correction for *inverted* intervals and ranges, which end before they begin.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_ROWS = 10_000
# Generate slice boundaries for this many intervals at a time to limit memory usage.
SLICED_AT_ONCE = 4_000


class EndPoints:
    """A sorted index of the endpoints of weighted intervals on a single axis."""

    def __init__(self, begin: np.ndarray, end: np.ndarray, weight: np.ndarray):
        points = np.r_[begin, end]
        order = np.argsort(points)
        is_begin = order < len(begin)
        by_begin = order[is_begin]
        by_end = order[~is_begin] - len(begin)
        self._points = points[order]
        self._begins_before = _prefix_sums(is_begin)
        self._begun = _prefix_sums(weight[by_begin])
        self._ended = _prefix_sums(weight[by_end])
        # The remaining arrays are ordered by interval start.
        self._weight = weight[by_begin]
        self._end_rank = np.argsort(by_end)[by_begin]
        reversed_ranks = np.r_[self._end_rank, len(end)][::-1]
        self._least_rank_from = np.minimum.accumulate(reversed_ranks)[::-1].copy()
        self._blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Count the endpoints before each point. Other methods take range bounds in this form."""
        return np.searchsorted(self._points, points)

    def terms(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the three terms of the overlap count for each query range."""
        begun = self._begins_before[high]
        ended = low - self._begins_before[low]
        correction = np.zeros(len(low), np.int64)
        affected = np.flatnonzero(self._least_rank_from[begun] < ended)
        correction[affected] = self._ended_early(begun[affected], ended[affected])
        return self._begun[begun], self._ended[ended], correction

    def overlaps(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        begun, ended, correction = self.terms(low, high)
        return begun - ended + correction

    def _ended_early(self, left: np.ndarray, ended: np.ndarray) -> np.ndarray:
        """Sum the weights of intervals at or after index `left` whose end rank is below `ended`.

        The candidate range is decomposed into blocks of size 1, 2, 4, ..., each sorted by end
        (a merge-sort tree), which avoids a linear scan of the intervals.
        """
        right = np.searchsorted(self._least_rank_from, ended)
        total = np.zeros(len(left), np.int64)
        level = 0
        while (is_active := left < right).any():
            for bound, block in ((left, left), (right, right - 1)):
                rows = np.flatnonzero(is_active & (bound % 2 == 1))
                total[rows] += self._ended_in_block(level, block[rows], ended[rows])
            left = (left + 1) // 2
            right = right // 2
            level = level + 1
        return total

    def _ended_in_block(
        self, level: int, block: np.ndarray, ended: np.ndarray
    ) -> np.ndarray:
        size = len(self._weight)
        if level not in self._blocks:
            keys = (np.arange(size) >> level) * size + self._end_rank
            order = np.argsort(keys, kind="stable")
            self._blocks[level] = keys[order], _prefix_sums(self._weight[order])
        keys, weights = self._blocks[level]
        return (
            weights[np.searchsorted(keys, block * size + ended)]
            - weights[block << level]
        )


def measure_groups(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    scopes: Mapping[str, Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Append overlap count and concurrency columns per scope. Input must be sorted by `keys`."""
    for table in _rebatch_by_group(batches, keys):
        intervals, group_ids = _Intervals(table), _group_ids(table, keys)
        metrics_by_scope = {
            scope: _ScopeMetrics(intervals, _group_ids(table, columns, group_ids))
            for scope, columns in scopes.items()
        }
        for rows, time in intervals.slice_bounds(
            np.zeros(len(table), int), intervals.slices
        ):
            rank = intervals.rank(time)
            for metrics in metrics_by_scope.values():
                metrics.add_slices(rows, rank)
        for scope, metrics in metrics_by_scope.items():
            table = table.append_column(f"overlaps_{scope}", pa.array(metrics.overlaps))
            table = table.append_column(
                f"concurrency_{scope}", pa.array(metrics.concurrency())
            )
        yield from table.to_batches()


def measure_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Append each interval's partial aggregates for its tile. Input must be sorted by tile.

    ``overlaps`` is the tile's partial overlap count and ``shares`` sums 1 / count over the slices
    contained in the tile. ``entering`` and ``leaving`` are the partial counts for the slice that
    starts in an earlier tile and the slice that ends in a later tile, respectively.
    """
    for table in _rebatch_by_group(batches, keys):
        intervals = _Intervals(table)
        tiles = _Tiles(intervals, table, keys)
        overlaps, _, _ = tiles.part(
            np.arange(len(table)), intervals.begin, intervals.end
        )

        shares = np.zeros(len(table))
        entering, leaving = np.zeros((2, len(table)), np.int64)
        for bound_rows, time in intervals.slice_bounds(*tiles.bounds_near()):
            rows, low, high = _slices(bound_rows, time)
            partial_counts, has_low, has_high = tiles.part(rows, low, high)
            np.add.at(
                shares, rows[has_low & has_high], 1 / partial_counts[has_low & has_high]
            )
            np.add.at(entering, rows, partial_counts * (has_high & ~has_low))
            np.add.at(leaving, rows, partial_counts * (has_low & ~has_high))

        columns = {
            "overlaps": overlaps,
            "shares": shares,
            "entering": entering,
            "leaving": leaving,
        }
        for name, values in columns.items():
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches()


class _Intervals:
    """A batch of intervals, with times coordinate-compressed to ranks to keep the axis compact."""

    def __init__(self, table: pa.Table):
        self.begin = table["begin"].to_numpy()
        self.end = table["end"].to_numpy()
        self.slices = table["slices"].to_numpy()
        self._instants, ranks = np.unique(
            np.r_[self.begin, self.end], return_inverse=True
        )
        self.begin_rank, self.end_rank = np.split(ranks, 2)

    def rank(self, time: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._instants, time)

    def on_one_axis(
        self, groups: np.ndarray, weight: np.ndarray
    ) -> tuple[EndPoints, np.ndarray]:
        """Map each group to a disjoint axis range; return the endpoints and each row's offset."""
        offset = groups * (len(self._instants) + 1)
        return (
            EndPoints(offset + self.begin_rank, offset + self.end_rank, weight),
            offset,
        )

    def slice_bounds(
        self, first: np.ndarray, last: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and times of boundaries `first` to `last` of multi-slice intervals.

        Endpoints are integers, so rounding a fractional boundary up does not affect comparisons.
        """
        multi_slice_rows = np.flatnonzero(self.slices > 1)
        step, remainder = np.divmod(self.end - self.begin, self.slices)
        for start in range(0, len(multi_slice_rows), SLICED_AT_ONCE):
            chunk = multi_slice_rows[start : start + SLICED_AT_ONCE]
            counts = last[chunk] - first[chunk] + 1
            rows = np.repeat(chunk, counts)
            offset = np.repeat(first[chunk] - _prefix_sums(counts)[:-1], counts)
            bound_idx = np.arange(len(rows)) + offset
            adjustment = np.ceil(
                bound_idx * remainder[rows] / self.slices[rows]
            ).astype(np.int64)
            yield rows, self.begin[rows] + bound_idx * step[rows] + adjustment


class _ScopeMetrics:
    """Overlap and concurrency metrics for one scope. The batch must contain complete groups."""

    def __init__(self, intervals: _Intervals, group_ids: np.ndarray):
        self._peers, self._origin = intervals.on_one_axis(
            group_ids, np.ones_like(group_ids)
        )
        self.overlaps = self._peers.overlaps(
            self._peers.locate(self._origin + intervals.begin_rank),
            self._peers.locate(self._origin + intervals.end_rank),
        )
        self._slices = intervals.slices
        self._varies = (intervals.slices > 1) & (self.overlaps > 1)
        self._shares = np.zeros(len(group_ids))

    def add_slices(self, owner: np.ndarray, rank: np.ndarray) -> None:
        needs_slicing = self._varies[owner]
        owner = owner[needs_slicing]
        rank = rank[needs_slicing]
        rows, low, high = _slices(owner, self._peers.locate(self._origin[owner] + rank))
        np.add.at(self._shares, rows, 1 / self._peers.overlaps(low, high))

    def concurrency(self) -> np.ndarray:
        default = np.maximum(self.overlaps, 1.0)
        return np.divide(self._slices, self._shares, out=default, where=self._varies)


class _Tiles:
    """Time buckets (tiles), each with its intervals and the running totals from earlier tiles."""

    def __init__(self, intervals: _Intervals, table: pa.Table, keys: Sequence[str]):
        self._intervals = intervals
        self._start = table["tile"].to_numpy()
        self._stop = table["tile_stop"].to_numpy()
        weight = table["weight"].to_numpy()
        self._peers, self._origin = intervals.on_one_axis(
            _group_ids(table, keys), weight
        )
        start_pos = self._locate(np.arange(len(table)), self._start)
        begun, ended, _ = self._peers.terms(start_pos, start_pos)
        self._begun_elsewhere = table["begun_before"].to_numpy() - begun
        self._ended_elsewhere = table["ended_before"].to_numpy() - ended

    def bounds_near(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a boundary index range per row that covers every slice overlapping its tile."""
        begin = self._intervals.begin
        slices = self._intervals.slices
        end = np.maximum(self._intervals.end, begin + 1)
        first, last = (
            (
                (np.clip(edge, begin + 1, end + 1) - 1 - begin) / (end - begin) * slices
            ).astype(int)
            for edge in (self._start, self._stop)
        )
        return np.maximum(first - 1, 0), np.minimum(last + 2, slices)

    def part(
        self, rows: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return partial overlap counts per range, and whether the tile contains `low` and `high`.

        The first term is counted in the tile containing `high` and the second in the tile
        containing `low`. An interval contributes to the correction term in the tile containing
        its own end or `high`, whichever is later.
        """
        start, stop = self._start[rows], self._stop[rows]
        has_low = (start <= low) & (low < stop)
        has_high = (start <= high) & (high < stop)
        high_pos = self._locate(rows, high)
        begun, ended, correction = self._peers.terms(
            self._locate(rows, np.minimum(low, stop)), high_pos
        )

        correction[(high >= stop) | ((high < start) & (low <= start))] = 0
        straddling = np.flatnonzero((high < start) & (low > start))
        start_pos = self._locate(rows[straddling], start[straddling])
        correction[straddling] -= self._peers.terms(start_pos, high_pos[straddling])[2]

        begun = begun + self._begun_elsewhere[rows]
        ended = ended + self._ended_elsewhere[rows]
        return has_high * begun - has_low * ended + correction, has_low, has_high

    def _locate(self, rows: np.ndarray, time: np.ndarray) -> np.ndarray:
        return self._peers.locate(self._origin[rows] + self._intervals.rank(time))


def _slices(
    owner: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each row's consecutive boundaries into slices, as (row index, low, high) arrays."""
    is_same_row = owner[:-1] == owner[1:]
    return owner[1:][is_same_row], bounds[:-1][is_same_row], bounds[1:][is_same_row]


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `keys` so that no group is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if sum(map(len, buffered)) >= BATCH_ROWS:
            group_ids = _group_ids(
                pa.Table.from_batches([buffered[-1][-1:], batch]), keys
            )
            last_group_start = int(np.argmax(group_ids == group_ids[-1])) - 1
            if last_group_start >= 0:
                yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
                buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _group_ids(table: pa.Table, columns: Sequence[str], parent_ids=0) -> np.ndarray:
    """Assign each row a dense integer ID for its combination of `parent_ids` and `columns`."""
    ids = np.zeros(len(table), np.int64) + parent_ids
    for name in columns:
        encoded = pc.dictionary_encode(
            table[name].combine_chunks(), null_encoding="encode"
        )
        combined = ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        ids = np.unique(combined, return_inverse=True)[1]
    return ids


def _prefix_sums(weight: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(weight)]
