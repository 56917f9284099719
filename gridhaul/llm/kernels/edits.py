"""Vectorised candidate generation and verification for strings within a small edit distance."""

from dataclasses import dataclass
from itertools import product
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridhaul.llm.kernels.arrays import Ragged, code_points, mix64, slices
from gridhaul.llm.kernels.meetings import Test

# Any large odd number works; this one is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
# The band of 2 * edits + 1 diagonals must fit into one machine word.
MAX_EDITS = 31
# Hash characters in chunks that fit in the CPU cache.
CHUNK_BYTES = 1 << 17
# An edit removes at most two character bigrams and adds at most two.
SIGNATURE_BITS_PER_EDIT = 4
# Re-segmenting is worth another pass if it leaves at most this fraction of a posting list's pairs.
MAX_ACTIVE_FRACTION = 0.6
# Python integers are faster than arrays for up to this many pairs.
SCALAR_PAIR_THRESHOLD = 32


@dataclass(frozen=True)
class EditTolerance:
    """Match threshold: one edit per `chars_per_edit` of the shorter string, up to `max_edits`."""

    max_edits: int = 2
    chars_per_edit: int = 16

    def __post_init__(self):
        if not 0 <= self.max_edits <= MAX_EDITS or self.chars_per_edit < 2:
            raise ValueError(
                f"allow 0 to {MAX_EDITS} edits, and at most one per two characters"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(self.max_edits, lengths // self.chars_per_edit)

    def probes(self) -> list[tuple[int, int, int, int]]:
        """Return every (edits, length difference, segment, shift) at which a segment can match.

        At least one of ``edits + 1`` segments is unchanged and has no more edits than segments on
        each side of it. This bounds how far it can shift.
        """
        return [
            (edits, length_diff, segment, shift)
            for edits in range(1, self.max_edits + 1)
            for length_diff, segment in product(range(edits + 1), repeat=2)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= edits - segment
        ]

    def segment_keys(
        self, strings: pa.Array, boundaries: Ragged | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashes of (length, segment index, content), their row indices and a segment mask.

        The mask marks each string's own segments. The remaining keys are probes: substrings that
        would be a segment of a matching string of equal or shorter length. Prefix sums of a
        polynomial hash give the hash of any substring in constant time.

        Segments have equal length unless per-string `boundaries` from `telling_cuts` are given. In
        that case, a string only probes for strings whose length equals its last boundary.
        """
        edits, length_diff, segment, shift = (
            np.array(self.probes(), np.int64).reshape(-1, 4).T
        )
        results = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool))]
        powers, row_offset = (), 0
        for chunk in slices([pa.record_batch({"text": strings})], limit=CHUNK_BYTES):
            chars = code_points(chunk["text"])
            if len(powers) < (num_chars := len(chars.values)):
                powers, inverses = (
                    _powers(pow(HASH_BASE, n, 1 << 64), 2 * num_chars) for n in (1, -1)
                )
            lengths = chars.lengths[:, None] - length_diff
            is_applicable = self.edits(lengths) == edits
            if boundaries is not None:
                ends = boundaries.offsets[row_offset + 1 :][: len(chunk), None]
                is_applicable &= lengths == boundaries.values[ends - 1]
            rows, probe = np.nonzero(is_applicable)
            if len(rows):
                prefix_sums = np.zeros(num_chars + 1, np.uint64)
                np.cumsum(powers[:num_chars] * chars.values, out=prefix_sums[1:])
                length, segment_idx = lengths[rows, probe], segment[probe]
                if boundaries is None:
                    bounds = (
                        length * i // (edits[probe] + 1)
                        for i in (segment_idx, segment_idx + 1)
                    )
                else:
                    bounds = (
                        boundaries.values[
                            boundaries.offsets[rows + row_offset] + segment_idx + n
                        ]
                        for n in (0, 1)
                    )
                start, end = (
                    chars.offsets[rows] + shift[probe] + bound for bound in bounds
                )
                salt = mix64((length * (MAX_EDITS + 1) + segment_idx).astype(np.uint64))
                keys = (prefix_sums[end] - prefix_sums[start]) * inverses[start] ^ salt
                results.append(
                    (
                        keys,
                        rows + row_offset,
                        ((length_diff == 0) & (shift == 0))[probe],
                    )
                )
            row_offset += len(chunk)
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def telling_cuts(self, sample: pa.Array) -> list[int] | None:
        """Choose selective segment boundaries, from 0 to the length of the shortest sampled string.

        Any choice of boundaries finds every match. These give each segment an equal share of the
        positions where strings differ from their sorted neighbours of the same length, so they fall
        in the variable fields of templated text. Return None if too many sampled pairs would still
        share a segment, either aligned or shifted.
        """
        if len(sample) < 2:
            return None
        sample = sample.sort()
        sample = sample.take(pc.sort_indices(pc.utf8_length(sample)))
        lengths = pc.utf8_length(sample).to_numpy()
        min_length = int(lengths[0])
        prefixes = code_points(pc.utf8_slice_codeunits(sample, 0, min_length))
        chars = prefixes.values.reshape(len(sample), -1)
        mismatches = chars[1:] != chars[:-1]
        mismatches = mismatches[(lengths[1:] == lengths[:-1]) & mismatches.any(axis=1)]
        if not len(mismatches):
            return None
        num_segments = int(self.edits(min_length)) + 1
        weights = sum(row / np.count_nonzero(row) for row in mismatches) / len(
            mismatches
        )
        splits = np.searchsorted(
            np.cumsum(weights) - weights / 2, np.arange(1, num_segments) / num_segments
        )
        boundaries = [0, *splits.tolist(), min_length]
        is_selective = self._meetings(sample, boundaries) <= MAX_ACTIVE_FRACTION * comb(
            len(sample), 2
        )
        return boundaries if is_selective else None

    def _meetings(self, strings: pa.Array, boundaries: list[int]) -> int:
        """Count candidate pairs in the posting lists for `boundaries`, ignoring probe-only lists."""
        tiled = Ragged(
            np.tile(boundaries, len(strings)),
            np.arange(len(strings) + 1) * len(boundaries),
        )
        keys, rows, is_segment = self.segment_keys(strings, tiled)
        postings = np.stack([keys.view(np.int64), rows])[
            :, np.isin(keys, keys[is_segment])
        ]
        _, list_sizes = np.unique(np.unique(postings, axis=1)[0], return_counts=True)
        return sum(comb(n, 2) for n in list_sizes.tolist())

    def test(self, strings: Ragged) -> Test:
        """Build a predicate that prefilters pairs by signature, then verifies their edit distance."""
        signature_bits = signatures(strings).view(np.uint64)
        lengths = strings.lengths

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            allowed_edits = self.edits(np.minimum(lengths[left], lengths[right]))
            hamming_distances = np.bitwise_count(
                signature_bits[left] ^ signature_bits[right]
            )
            is_match = hamming_distances <= SIGNATURE_BITS_PER_EDIT * allowed_edits
            distances = banded_distances(
                strings, left[is_match], right[is_match], self.max_edits
            )
            is_match[is_match] = distances <= allowed_edits[is_match]
            return is_match

        return matches


def signatures(strings: Ragged) -> np.ndarray:
    """Compute 64-bit signatures by flipping one bit per bigram. Strings must be non-empty."""
    prev_chars = np.roll(strings.values, 1).astype(np.uint64)
    prev_chars[strings.offsets[:-1]] = 0
    bits = np.uint64(1) << (mix64(prev_chars << 32 | strings.values) & 63)
    return np.bitwise_xor.reduceat(bits, strings.offsets[:-1]).view(np.int64)


def banded_distances(
    strings: Ragged, left: np.ndarray, right: np.ndarray, band: int
) -> np.ndarray:
    """Return the Levenshtein distance of each pair of rows, capped at ``band + 1``.

    Uses Hyyrö's variant of the bit-vector algorithm: one word holds the vertical deltas of the
    diagonals within `band` and slides down one row for each character of `right`. Values along a
    diagonal never decrease, so a pair is pruned once the diagonal of its last cell exceeds `band`.
    Pairs are vectorised while many remain; the last few, the longest, finish in a scalar loop.
    """
    widths = strings.lengths[right]
    length_diffs = strings.lengths[left] - strings.lengths[right]
    distances = np.minimum(np.abs(length_diffs), band + 1)
    pairs = np.flatnonzero((distances <= band) & (widths > 0))
    if not len(pairs):
        return distances
    padded = np.pad(strings.values, 2 * band + 1)
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * band + 1)
    bits = np.uint64(1) << np.arange(2 * band + 1, dtype=np.uint64)
    band_mask = int(bits.sum())
    upper_mask = bits[:band].sum()

    def get_match_masks(pairs, columns) -> np.ndarray:
        chars = strings.values[strings.offsets[right[pairs]] + columns]
        rows = windows[strings.offsets[left[pairs]] + band + 1 + columns]
        return (rows == chars[:, None]) @ bits & ~(
            upper_mask >> np.uint64(np.minimum(columns, band))
        )

    v_pos = np.full(len(pairs), band_mask ^ upper_mask)
    v_neg = np.full(len(pairs), upper_mask)
    column = 0
    while len(pairs) > SCALAR_PAIR_THRESHOLD:
        diag_zero, v_pos, v_neg = _advance_column(
            get_match_masks(pairs, column), v_pos, v_neg, band_mask
        )
        distances[pairs] += diag_zero & bits[band + length_diffs[pairs]] == 0
        column += 1
        is_active = (distances[pairs] <= band) & (column < widths[pairs])
        pairs, v_pos, v_neg = pairs[is_active], v_pos[is_active], v_neg[is_active]

    for pair, pos, neg in zip(
        pairs.tolist(), v_pos.tolist(), v_neg.tolist(), strict=True
    ):
        diagonal_bit = int(bits[band + length_diffs[pair]])
        for match_mask in get_match_masks(
            pair, np.arange(column, widths[pair])
        ).tolist():
            diag_zero, pos, neg = _advance_column(match_mask, pos, neg, band_mask)
            if not diag_zero & diagonal_bit:
                distances[pair] += 1
                if distances[pair] > band:
                    break
    return distances


def _advance_column(match_mask, v_pos, v_neg, band_mask: int) -> tuple:
    """Return the next column's diagonal-zero mask and vertical deltas, for arrays or integers."""
    diag_zero = (
        (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    ) & band_mask
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = diag_zero & v_pos
    return (
        diag_zero,
        (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask,
        diag_zero >> 1 & h_pos,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
