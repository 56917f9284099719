"""Pre-tokenisation: split texts into the words that BPE merges operate on.

The common split patterns only distinguish letters, digits, whitespace and other characters, so
they are vectorised over the character classes of all bytes in a batch rather than run per match.
"""

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from gridhaul.llm.kernels.arrays import Ragged, run_starts

# Split pattern for word-level vocabularies, implemented by `pretokenize_bare_words`.
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Suffixes that form a single word with a preceding apostrophe in both split patterns.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

OTHER, LETTER, DIGIT, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}+", DIGIT: r"\p{N}+", SPACE: r"\s+"}


def pretokenize_byte_level(texts: Ragged) -> tuple[pa.Array, Ragged]:
    """Split texts for byte-level BPE, returning the distinct words and each text's word codes.

    A word is a run of one character class. The last whitespace character before another class
    starts the next word if it is a space, and otherwise becomes a word of its own.
    """
    data = texts.values
    classes = _classes(texts.values)
    is_boundary = _text_boundaries(texts)
    is_start = run_starts(classes)
    after_space = (
        np.flatnonzero(is_start[1:] & (classes[:-1] == SPACE) & ~is_boundary[1:-1]) + 1
    )
    last_space = after_space - 1
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    is_start[last_space] = True
    is_start[after_space] = data[last_space] != ord(" ")
    word_offsets = _word_bounds(data, is_start, is_boundary)
    return _dictionary_encode_words(texts, word_offsets)


def pretokenize_bare_words(texts: Ragged) -> tuple[pa.Array, Ragged]:
    """Split texts by `BARE_WORD_PATTERN`, in the output format of `pretokenize_byte_level`.

    Each digit becomes a separate word, and whitespace is dropped.
    """
    data = texts.values
    classes = _classes(texts.values)
    is_start = run_starts(classes) | ((classes == DIGIT) & ~_is_continuation_byte(data))
    word_offsets = _word_bounds(data, is_start, _text_boundaries(texts))
    words, codes = _dictionary_encode_words(texts, word_offsets)
    return words, codes.where(classes[word_offsets[:-1]] != SPACE)


def _text_boundaries(texts: Ragged) -> np.ndarray:
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = True
    return is_boundary


def _word_bounds(
    data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Compute word offsets from run starts and text boundaries, splitting out contractions."""
    is_start = np.append(is_start, True) | is_boundary
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_start)


def _dictionary_encode_words(
    texts: Ragged, word_offsets: np.ndarray
) -> tuple[pa.Array, Ragged]:
    words = Ragged(texts.values, word_offsets).to_binary().dictionary_encode()
    codes = Ragged(
        words.indices.to_numpy(), np.searchsorted(word_offsets, texts.offsets)
    )
    return words.dictionary, codes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data >> 6 == 0b10


def _classes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. Requires valid UTF-8."""
    ascii_table = (
        _classify([chr(code) for code in range(128)]).tobytes().ljust(256, b"\0")
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    positions = np.flatnonzero(data >= 128)
    non_ascii = data[positions]
    chars = Ragged(
        non_ascii,
        np.append(np.flatnonzero(~_is_continuation_byte(non_ascii)), len(non_ascii)),
    )
    encoded = chars.to_binary().cast(pa.string()).dictionary_encode()
    char_classes = _classify(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
    classes[positions] = np.repeat(char_classes, chars.lengths)
    return classes


def _classify(characters: list[str]) -> np.ndarray:
    """Classify characters using `tokenizers`, whose Unicode version may differ from Python's."""
    classes = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        splitter = Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str("".join(characters)):
            classes[start:end] = char_class
    return classes
