"""Vectorized BPE tokenizer that loads files in the Hugging Face tokenizers format."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import normalizers

from gridhaul.llm.kernels.arrays import (
    Ragged,
    lengths_to_offsets,
    split_words,
    binary_to_ragged,
)
from gridhaul.llm.kernels.merges import MergeTable
from gridhaul.llm.kernels.pretokens import (
    BARE_WORD_PATTERN,
    pretokenize_bare_words,
    pretokenize_byte_level,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE, ID_BYTES = "<u4", 4

WORD_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "ignore_merges",
    "add_prefix_space",
    "single_word",
    "lstrip",
    "rstrip",
    "normalized",
)


class Tokenizer:
    """Batch encoder and decoder matching the tokenizers library with ``add_special_tokens=False``.

    Supports two kinds of byte-level BPE: one that preserves whitespace inside tokens, and one that
    normalizes text, drops whitespace and marks word ends. Other configurations raise `ValueError`.
    ``spellings`` maps each token id to its bytes.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._drops_spaces, self._normalizers = _parse_pretokenizer_config(config)
        self._joins_bytes = config["decoder"] is not None
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}

        vocab, alphabet = model["vocab"], _byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = self._joins_bytes and all(
                char in char_to_byte for char in token
            )
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        token_bytes = (
            token_to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        )
        self.spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode valid, non-null texts as token ids, recognizing special tokens in the input."""
        segments, offsets = self._cut_at_special_tokens(texts)
        special_indices = pc.index_in(
            segments, pa.array(list(self._special_ids), segments.type)
        )
        is_special = special_indices.is_valid()
        ids = self.encode_plain(
            pc.if_else(is_special, pa.scalar("", segments.type), segments)
        )
        if is_special.true_count:
            is_special = is_special.to_numpy(zero_copy_only=False)
            special_ids = np.array(list(self._special_ids.values()))[
                special_indices.drop_null().to_numpy()
            ]
            values = np.insert(ids.values, ids.offsets[:-1][is_special], special_ids)
            ids = Ragged(values, ids.offsets + lengths_to_offsets(is_special))
        return Ragged(ids.values.astype(ID_TYPE), ids.offsets[offsets])

    def encode_plain(self, texts: pa.Array) -> Ragged:
        """Encode texts like `encode`, but treat special tokens as plain text."""
        if not self._drops_spaces:
            return self._encode_words(*pretokenize_byte_level(binary_to_ragged(texts)))
        # Normalization never crosses ASCII whitespace, so normalize each distinct chunk only once.
        chunks, codes = split_words(texts)
        normalizer = normalizers.Sequence(
            [getattr(normalizers, name)() for name in self._normalizers]
        )
        is_lower_ascii = pc.and_(
            pc.string_is_ascii(chunks), pc.equal(chunks, pc.ascii_lower(chunks))
        )
        to_normalize = chunks.filter(pc.invert(is_lower_ascii)).to_pylist()
        normalized = pa.array(map(normalizer.normalize_str, to_normalize), chunks.type)
        chunks = pc.replace_with_mask(chunks, pc.invert(is_lower_ascii), normalized)
        return self._encode_words(
            *pretokenize_bare_words(binary_to_ragged(chunks))
        ).spell(codes)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = Ragged(np.minimum(ids.values, len(self.spellings) - 1), ids.offsets)
        ids = ids.where(
            self.spellings.is_valid().to_numpy(zero_copy_only=False)[ids.values]
        )
        tokens = Ragged(self.spellings.take(ids.values), ids.offsets).to_lists()
        joined = pc.binary_join(tokens, b"" if self._joins_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _cut_at_special_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        pattern = f"({'|'.join(map(re.escape, longest_first))})"
        if not longest_first or not re.search(
            pattern.encode(), binary_to_ragged(texts).values.data
        ):
            return texts, np.arange(len(texts) + 1)
        segments = pa.array([re.split(pattern, text) for text in texts.to_pylist()])
        return segments.flatten(), segments.offsets.to_numpy()

    def _encode_words(self, words: pa.Array, codes: Ragged) -> Ragged:
        word_bytes, offsets = binary_to_ragged(words)
        symbols = self._byte_ids[word_bytes]
        symbols[offsets[1:] - 1] = self._last_byte_ids[word_bytes[offsets[1:] - 1]]
        return self._merges.merge(Ragged(symbols, offsets)).spell(codes)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next one from U+0100 up."""
    fallback_code_points = iter(range(256, 512))
    visible_mask = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible_mask)
    ]


def _parse_pretokenizer_config(config: dict) -> tuple[bool, list[str]]:
    """Validate the config and return whether it drops whitespace, plus its normalizer names."""
    pretokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    normalizer_steps = _steps(config["normalizer"], "normalizers")
    normalizer_names = [
        step["type"] for step in normalizer_steps if step != COLLAPSE_WHITESPACE
    ]
    components = [config["model"], *pretokenizers, *config["added_tokens"]]
    match pretokenizers:
        case [{"type": "ByteLevel"} as byte_level] if byte_level.get("use_regex", True):
            drops_spaces = False
            is_supported = not normalizer_steps
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ] if (
            pattern == BARE_WORD_PATTERN
        ):
            drops_spaces = True
            is_supported = set(normalizer_names) <= set(WORD_NORMALIZERS)
        case _:
            drops_spaces, is_supported = False, False
    if (
        not is_supported
        or config["model"]["type"] != "BPE"
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(
            component.get(option)
            for component in components
            for option in UNSUPPORTED_OPTIONS
        )
    ):
        raise ValueError("this kind of tokenizer file is not supported")
    return drops_spaces, normalizer_names


def _steps(step: dict | None, sequence_field: str) -> list[dict]:
    return [] if step is None else step.get(sequence_field, [step])
