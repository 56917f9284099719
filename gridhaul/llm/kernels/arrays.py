"""Ragged arrays (short sequences stored in one flat array) and conversions to and from Arrow."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kernels need working memory of about 20 times the size of their input text.
SLICE_BYTES = 4 << 20


class Ragged(NamedTuple):
    """Ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(self.offsets[row_indices] - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return Ragged(self.values[value_indices], offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows, as delimited by `group_offsets`."""
        return Ragged(self.values, self.offsets[group_offsets])

    def spell(self, codes: "Ragged") -> "Ragged":
        """Decode `codes` by replacing each code with the values of the row at that index."""
        return self.take(codes.values).joined(codes.offsets)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j in range(counts[i])`` as two parallel arrays."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - lengths_to_offsets(counts)[rows]


def slices_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total cost exceeds `limit` by at most their last element."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(costs)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(costs)]))


def rows_to_ragged(rows: list[np.ndarray], dtype: type) -> Ragged:
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype)
    return Ragged(values, lengths_to_offsets([len(row) for row in rows]))


def binary_to_ragged(strings: pa.Array, dtype: str | np.dtype = "u1") -> Ragged:
    """View a string or binary array as a ragged array of `dtype`. The input must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def code_points(strings: pa.Array) -> Ragged:
    """Return the Unicode code points of each string. Strings must be valid UTF-8 and non-null."""
    text = binary_to_ragged(strings).values.tobytes().decode()
    values = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return Ragged(values, lengths_to_offsets(pc.utf8_length(strings).to_numpy()))


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the vocabulary and the dictionary-encoded texts.

    The vocabulary may include an empty string, which no code references.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = Ragged(
        words.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )
    return words.dictionary, codes.where(
        codes.values != words.dictionary.index("").as_py()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def release_memory() -> None:
    """Release unused memory held by the Arrow allocator and the system allocator NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def thrifty_memory() -> Iterator[None]:
    """Disable NumPy's huge page requests within the block and release unused memory on exit.

    On a virtual machine, allocating huge pages can take ten times longer than the computation on
    them. A worker may also sit idle after a task, holding memory that other workers need.
    """
    was_enabled = np._core.multiarray._set_madvise_hugepage(False)
    try:
        yield
    finally:
        np._core.multiarray._set_madvise_hugepage(was_enabled)
        release_memory()


def slices(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str] = ("text",),
    limit: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that `columns` exceed `limit` bytes by at most one row."""
    for batch in filter(len, batches):
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        yield from (batch[row_slice] for row_slice in slices_by_cost(sizes, limit))
