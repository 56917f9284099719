"""Batch tokenisation for SentencePiece models that prepend a space (dummy prefix) to each text."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gridhaul.llm.kernels.arrays import (
    Ragged,
    lengths_to_offsets,
    run_starts,
    binary_to_ragged,
)

# The character that represents a space in a SentencePiece vocabulary.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A model that round-trips this text neither normalises characters nor collapses whitespace.
NORMALIZATION_PROBE = " \N{LATIN SMALL LIGATURE FI}  A\t "


class PieceTokenizer:
    """Tokenizer that matches sentencepiece's ids while encoding each distinct word only once.

    The model must not normalise text, and its pieces may only contain spaces at the start.
    Unsupported models raise `ValueError`. ``spellings`` maps each token id to its bytes.
    """

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(token_id) for token_id in range(len(model))]
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(i)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for i, piece in enumerate(pieces)
        ]
        decoded = b"".join(
            token_bytes[token_id] for token_id in model.encode(NORMALIZATION_PROBE)
        )
        spans_words = any(
            map(re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search, pieces)
        )
        if (
            spans_words
            or decoded != f" {NORMALIZATION_PROBE}".encode()
            or SPACE_MARKER not in pieces
        ):
            raise ValueError("this kind of sentencepiece model is not supported")
        self._lone_blank = [pieces.index(SPACE_MARKER)]
        self.spellings = pa.array(token_bytes, pa.binary())

    def encode_plain(self, texts: pa.Array) -> Ragged:
        """Encode valid UTF-8 texts. Each must be empty or start with the dummy prefix space."""
        data, offsets = binary_to_ragged(pc.replace_substring(texts, SPACE_MARKER, " "))
        is_space = data == ord(" ")
        is_boundary = np.append(is_space & run_starts(is_space), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(data, word_offsets).to_binary().dictionary_encode()
        unprefixed = (
            pc.binary_slice(words.dictionary, 1, len(data))
            .cast(pa.string())
            .to_pylist()
        )
        encoded = [
            ids or self._lone_blank
            for ids in self._model.encode(unprefixed, num_threads=1)
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        codes = Ragged(words.indices.to_numpy(), np.searchsorted(word_offsets, offsets))
        return Ragged(ids, lengths_to_offsets(list(map(len, encoded)))).spell(codes)
