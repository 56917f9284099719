"""Align two tokenisations of the same texts by finding overlapping tokens and shared boundaries."""

from functools import cache
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gridhaul.llm.kernels.arrays import Ragged, run_starts, binary_to_ragged

# Separator after each serialised id: within a side, between sides, after a group, at end of text.
SEPARATORS = (",", "|", ";", "")
WITHIN, BETWEEN, AFTER, LAST = range(len(SEPARATORS))


class Encoder(Protocol):
    """A tokenizer whose ``spellings`` array maps each token id to its bytes."""

    spellings: pa.Array

    def encode_plain(self, texts: pa.Array) -> Ragged:
        """Encode texts as token ids, treating special token strings as plain text."""


class AlignmentSide(NamedTuple):
    """One side's tokens, each mapped to the token on the other side that covers its first byte.

    Token indices span the whole batch. `opens` marks the start of an alignment group, where a
    token and its covering token begin at the same byte.
    """

    ids: Ragged
    covering: np.ndarray
    opens: np.ndarray


class Alignment(NamedTuple):
    a: AlignmentSide
    b: AlignmentSide

    def group_counts(self) -> np.ndarray:
        return self.a.ids.where(self.a.opens).lengths

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token indices of each overlapping pair, in text order.

        When two tokens overlap, one covers the start of the other. The two directions only produce
        a duplicate link at the start of a group.
        """
        b_interior = np.flatnonzero(~self.b.opens)
        insert_at = self.b.covering[b_interior] + 1
        a_tokens = np.insert(
            np.arange(len(self.a.opens), dtype=np.int32), insert_at, insert_at - 1
        )
        return a_tokens, np.insert(self.a.covering, insert_at, b_interior)

    def id_pairs(self, a_tokens: np.ndarray, b_tokens: np.ndarray) -> pa.ListArray:
        """Return each text's distinct pairs of linked token ids, with their counts in ``links``."""
        a_ids = self.a.ids.values[a_tokens]
        b_ids = self.b.ids.values[b_tokens]
        a_bits, b_bits = (
            int(ids.max(initial=0)).bit_length() for ids in (a_ids, b_ids)
        )
        keys = np.sort(
            (self.a.ids.owners[a_tokens] << a_bits | a_ids) << b_bits | b_ids
        )
        key_starts = np.flatnonzero(run_starts(keys))
        link_counts = np.diff(key_starts, append=len(keys))
        keys = keys[key_starts]
        fields = [
            keys >> b_bits & (1 << a_bits) - 1,
            keys & (1 << b_bits) - 1,
            link_counts,
        ]
        fields = [field.astype(np.int32) for field in fields]
        offsets = np.searchsorted(
            keys, np.arange(len(self.a.ids.offsets)) << a_bits + b_bits
        )
        pairs = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "links"])
        return Ragged(pairs, offsets).to_lists()

    def group_texts(self) -> pa.Array:
        """Serialise each text's alignment groups in the format ``a1,a2|b1;a3|b2,b3``."""
        a_ends, b_ends = (
            np.append(np.flatnonzero(s.opens), len(s.opens))[1:] for s in self
        )
        a_codes, b_codes = (side.ids.values * len(SEPARATORS) + WITHIN for side in self)
        a_codes[a_ends - 1] += BETWEEN - WITHIN
        b_codes[b_ends - 1] += AFTER - WITHIN
        b_codes[self.b.ids.offsets[1:][self.b.ids.lengths > 0] - 1] += LAST - AFTER
        codes = np.insert(
            a_codes, np.repeat(a_ends, np.diff(b_ends, prepend=0)), b_codes
        )
        formatted_ids = _formatted_id_table(
            int(codes.max(initial=0)).bit_length()
        ).take(codes)
        joined = binary_to_ragged(formatted_ids).joined(
            self.a.ids.offsets + self.b.ids.offsets
        )
        return joined.to_binary().view(pa.string())


def align(texts: pa.Array, a: Encoder, b: Encoder) -> Alignment:
    """Align both encoders' tokens. Texts that fail to round-trip in either one get no tokens."""
    ids = [encoder.encode_plain(texts) for encoder in (a, b)]
    tokens = [
        binary_to_ragged(enc.spellings.take(side_ids.values))
        for enc, side_ids in zip((a, b), ids)
    ]
    decoded = (
        pieces.joined(side_ids.offsets).to_binary()
        for pieces, side_ids in zip(tokens, ids)
    )
    round_trips = pc.and_(
        *(pc.equal(text, texts.cast(pa.binary())) for text in decoded)
    )

    frames = []
    for side, pieces in enumerate(tokens):
        mask = np.repeat(round_trips.to_numpy(zero_copy_only=False), ids[side].lengths)
        ids[side], sizes = ids[side].where(mask), pieces.lengths[mask]
        columns = {"text": ids[side].owners, "start": np.cumsum(sizes) - sizes}
        frames.append(pd.DataFrame(columns, copy=False))
    return Alignment(
        _build_alignment_side(ids[0], *frames),
        _build_alignment_side(ids[1], *reversed(frames)),
    )


def _build_alignment_side(
    ids: Ragged, left: pd.DataFrame, right: pd.DataFrame
) -> AlignmentSide:
    indexed_right = right.assign(token=np.arange(len(right), dtype=np.int32))
    covering = pd.merge_asof(left, indexed_right, on="start", by="text")[
        "token"
    ].to_numpy()
    return AlignmentSide(
        ids, covering, right["start"].to_numpy()[covering] == left["start"].to_numpy()
    )


@cache
def _formatted_id_table(bits: int) -> pa.Array:
    """Build a lookup table of id-plus-separator strings for all codes of up to `bits` bits."""
    ids, separators = np.divmod(np.arange(1 << bits), len(SEPARATORS))
    id_strings = pa.array(ids).cast(pa.string())
    return pc.binary_join_element_wise(
        id_strings, pa.array(SEPARATORS).take(separators), ""
    )
