"""Map an open vocabulary of words to the fixed set of tokens that a model predicts."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridhaul.llm.kernels.arrays import Ragged, mix64, split_words, binary_to_ragged

# End-of-text marker. Words never contain a space, so it cannot collide with one.
END_OF_TEXT = " "
# Words without a dedicated token are hashed into this many buckets by their last two bytes.
NUM_SUFFIX_BUCKETS = 512
START_TOKEN = NUM_SUFFIX_BUCKETS


def split_words_with_end_marker(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct ASCII-lowercased words and each text's codes, ending in `END_OF_TEXT`."""
    words, codes = split_words(pc.ascii_lower(texts))
    values = np.insert(codes.values, codes.offsets[1:], len(words))
    terminated_codes = Ragged(values, codes.offsets + np.arange(len(codes.offsets)))
    return (
        pa.concat_arrays([words, pa.array([END_OF_TEXT], words.type)]),
        terminated_codes,
    )


def hash_suffix_tokens(words: pa.Array) -> np.ndarray:
    word_bytes = binary_to_ragged(words)
    last_byte, second_last_byte = (
        word_bytes.values[np.maximum(word_bytes.offsets[1:] - from_end, 0)]
        * (word_bytes.lengths >= from_end)
        for from_end in (1, 2)
    )
    return (
        mix64(second_last_byte.astype(np.uint64) << 8 | last_byte) % NUM_SUFFIX_BUCKETS
    ).astype(np.int32)


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts, where `codes` index into the distinct `words`.

    `counts` holds each word's count (0 if out of vocabulary) and `tokens` each text's token ids.
    """

    words: pa.Array
    counts: np.ndarray
    codes: Ragged
    tokens: Ragged


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words by descending count. The first `own_tokens` have dedicated tokens."""

    words: pa.Array
    counts: np.ndarray
    own_tokens: int

    @property
    def token_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(START_TOKEN + self.own_tokens)

    def read(self, texts: pa.Array) -> EncodedTexts:
        words, codes = split_words_with_end_marker(texts)
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        tokens = np.where(
            ranks < self.own_tokens, START_TOKEN + 1 + ranks, hash_suffix_tokens(words)
        )
        counts = np.append(self.counts, 0)[ranks]
        return EncodedTexts(
            words, counts, codes, Ragged(tokens[codes.values], codes.offsets)
        )

    def modelled(self) -> "Vocabulary":
        """Return only the words with dedicated tokens, which are enough to compute token ids."""
        head = slice(self.own_tokens)
        return Vocabulary(self.words[head], self.counts[head], self.own_tokens)

    def token_masses(self, suffix_counts: np.ndarray, smoothing: float) -> np.ndarray:
        """Return each token's smoothed count, given those of all known words per suffix bucket."""
        dedicated_vocab = self.modelled()
        dedicated_counts = dedicated_vocab.counts + smoothing
        bucket_counts = suffix_counts - np.bincount(
            hash_suffix_tokens(dedicated_vocab.words),
            dedicated_counts,
            NUM_SUFFIX_BUCKETS,
        )
        return np.concatenate([bucket_counts, [0], dedicated_counts])
