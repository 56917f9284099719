"""Run-length grammar compression and longest common extension (LCE) queries over sequence batches.

Jeż's recompression algorithm alternates two steps until each sequence is a single symbol. Block
compression replaces runs of equal symbols, and pair compression replaces adjacent pairs drawn from
the two halves of a random alphabet partition. Equal substrings compress identically except at their
boundaries, so an LCE query visits only a few symbols per level, regardless of the match length.
"""

from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
import pyarrow as pa

from gridhaul.llm.kernels.arrays import Ragged

QUERY_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Grammar:
    """A grammar where symbol ``s`` expands to ``times[s]`` copies of ``heads[s]``, then ``tails[s]``.

    ``sizes[s]`` is the expanded length, 1 for a terminal. `roots` holds each sequence's root symbol.
    """

    heads: np.ndarray
    times: np.ndarray
    tails: np.ndarray
    sizes: np.ndarray
    roots: np.ndarray
    height: int

    def mirrored(self) -> "Grammar":
        """Return the grammar of the reversed sequences.

        Swapping heads and tails suffices: only block rules repeat, and their head equals their tail.
        """
        return replace(self, heads=self.tails, tails=self.heads)

    def extensions(
        self, rows: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the LCE length of positions `left` and `right` for each sequence in `rows`.

        Sequences must be non-empty. A position may equal the sequence length.
        """
        results = [np.empty(0, np.int64)]
        for start in range(0, len(rows), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            cursors = (
                _Cursors(self, self.roots[rows[batch]], pos[batch])
                for pos in (left, right)
            )
            results.append(self._read_alike(*cursors))
        return np.concatenate(results)

    def _read_alike(self, a: "_Cursors", b: "_Cursors") -> np.ndarray:
        """Return match lengths, skipping equal symbols and expanding the longer on a mismatch."""
        match_lengths = np.zeros(len(a.depths), np.int64)
        active = np.arange(len(match_lengths))
        while len(active := active[(a.depths[active] > 0) & (b.depths[active] > 0)]):
            (a_sym, a_count), (b_sym, b_count) = a.peek(active), b.peek(active)
            a_size = self.sizes[a_sym]
            b_size = self.sizes[b_sym]
            differs = a_sym != b_sym
            copies = np.where(differs, 0, np.minimum(a_count, b_count))
            match_lengths[active] += copies * a_size
            a.drop(active, copies)
            b.drop(active, copies)
            a.open(active[differs & (a_size > 1) & (a_size >= b_size)])
            b.open(active[differs & (b_size > 1) & (b_size >= a_size)])
            active = active[~differs | (a_size + b_size > 2)]
        return match_lengths


def recompress(sequences: Ragged) -> Grammar:
    """Build a grammar for sequences of small non-negative ints. No symbol spans two sequences."""
    symbols = sequences.values.astype(np.int32)
    rows = sequences.owners.astype(np.int32)
    next_id = int(symbols.max(initial=0)) + 1
    heads, repeats, tails, sizes, heights = np.zeros(
        (5, next_id + len(symbols)), np.int32
    )
    sizes[:next_id] = 1
    rng = np.random.default_rng(0)
    steps = cycle(["blocks", "pairs"])

    while len(symbols) > np.count_nonzero(sequences.lengths):
        if is_block_step := next(steps) == "blocks":
            should_merge = symbols[:-1] == symbols[1:]
        else:
            factor, shift = rng.integers(-1 << 31, 1 << 31, 2, np.int32)
            is_left = symbols * factor + shift < 0
            should_merge = is_left[:-1] & ~is_left[1:]
        starts = np.flatnonzero(
            np.append(True, ~should_merge | (rows[:-1] != rows[1:]))
        )
        lengths = np.diff(starts, append=len(symbols))
        merged = np.flatnonzero(lengths > 1)
        head = symbols[starts[merged]]
        tail = symbols[starts[merged] + 1]
        count = lengths[merged] - 1
        rules = pa.array(
            head.astype(np.int64) << 32 | (count if is_block_step else tail)
        )
        rules = rules.dictionary_encode()
        rule_ids = next_id + rules.indices.to_numpy()
        heads[rule_ids], repeats[rule_ids], tails[rule_ids] = head, count, tail
        sizes[rule_ids] = count * sizes[head] + sizes[tail]
        heights[rule_ids] = np.maximum(heights[head], heights[tail]) + 1
        symbols, rows, next_id = (
            symbols[starts],
            rows[starts],
            next_id + len(rules.dictionary),
        )
        symbols[merged] = rule_ids

    roots = np.zeros(len(sequences.lengths), np.int32)
    roots[rows] = symbols
    tables = (table[:next_id] for table in (heads, repeats, tails, sizes))
    return Grammar(*tables, roots, int(heights[:next_id].max()))


class _Cursors:
    """A batch of cursors, each storing its unread suffix as a stack of (symbol, count) pairs."""

    def __init__(self, grammar: Grammar, roots: np.ndarray, positions: np.ndarray):
        self._grammar = grammar
        self._symbols, self._counts = np.empty(
            (2, 2 * grammar.height + 1, len(roots)), np.int32
        )
        self.depths = np.zeros(len(roots), np.int64)
        self._push(np.arange(len(roots)), roots, 1)

        active = np.flatnonzero(positions)
        to_skip = positions[active]
        while len(active):
            symbol, count = self.peek(active)
            copies = np.minimum(count, to_skip // grammar.sizes[symbol])
            to_skip = to_skip - copies * grammar.sizes[symbol]
            self.drop(active, copies)
            self.open(active[(copies < count) & (to_skip > 0)])
            active = active[to_skip > 0]
            to_skip = to_skip[to_skip > 0]

    def peek(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = self.depths[indices] - 1, indices
        return self._symbols[top], self._counts[top]

    def drop(self, indices: np.ndarray, copies: np.ndarray | int) -> None:
        top = self.depths[indices] - 1, indices
        self._counts[top] -= copies
        self.depths[indices] -= self._counts[top] == 0

    def open(self, indices: np.ndarray) -> None:
        """Expand one copy of the top symbol using its production rule."""
        symbol, _ = self.peek(indices)
        self.drop(indices, 1)
        self._push(indices, self._grammar.tails[symbol], 1)
        self._push(indices, self._grammar.heads[symbol], self._grammar.times[symbol])

    def _push(
        self, indices: np.ndarray, symbols: np.ndarray, counts: np.ndarray | int
    ) -> None:
        top = self.depths[indices], indices
        self._symbols[top], self._counts[top] = symbols, counts
        self.depths[indices] += 1
