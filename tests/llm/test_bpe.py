"""Test the NumPy BPE encoder and decoder against the tokenizers library."""

import json
import os
import random
from collections import Counter
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridhaul.llm import bpe
from gridhaul.llm.kernels.arrays import rows_to_ragged
from gridhaul.llm.kernels.merges import MergeTable
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "'ll",
    "'re",
    "'T",
    " ",
    "  ",
    "\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    "\0",
    "a",
    "aaa",
    "the",
    "É",
    "e\u0301",
    "\u0301",
    "ΟΔΟΣ",
    "İ",
    "12",
    "²",
    "٣",
    "!",
    "...",
    "漢字",
    "🙂",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "</w>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=14
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request, library_tokenizer):
    return bpe.load_tokenizer(request.param), library_tokenizer(request.param)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_reference(both, texts):
    tokenizer, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in tokenizer.encode(pa.array(texts)).rows()
    ] == expected


@settings(max_examples=100, deadline=None)
@given(
    rows=st.lists(st.lists(st.integers(0, 300) | st.integers(0, 51_000)), min_size=1)
)
def test_decode_matches_reference(both, rows):
    tokenizer, reference = both
    ids = rows_to_ragged([np.array(row, np.uint32) for row in rows], np.uint32)
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row, False) for row in rows
    ]


def test_round_trip_of_edge_case_and_long_documents_matches_reference(spark, both):
    tokenizer, reference = both
    long_text = " ".join(generate_words(random.Random(1), 30_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "No id."),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    rows += [(5, "a" * 100_001), (6, long_text[:3000].replace(" ", ""))]
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]

    encoded_df = bpe.encode_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), tokenizer
    )
    actual = Counter(
        (row.doc_id, row.n_tokens, bytes(row.ids)) for row in encoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, len(ids), np.array(ids, "<u4").tobytes()) for doc_id, ids in expected
    )
    decoded = Counter(map(tuple, bpe.decode_documents(encoded_df, tokenizer).collect()))
    assert decoded == Counter(
        (doc_id, reference.decode(ids, False)) for doc_id, ids in expected
    )


def test_long_random_and_repetitive_words_match_reference(both):
    tokenizer, reference = both
    rng = random.Random(27)
    words = ["".join(rng.choices(ascii_lowercase, k=300_000))]
    for units in (["a", "o", "ha", "the", "s"], "-=*._"):
        words.append(
            "".join(rng.choice(units) * rng.randint(1, 200) for _ in range(700))
        )
    expected = [reference.encode(word, add_special_tokens=False).ids for word in words]
    assert [
        ids.tolist() for ids in tokenizer.encode(pa.array(words)).rows()
    ] == expected


def test_empty_input_returns_no_rows(spark, both):
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, []), both[0], round_trip=True
    )
    assert (encoded_df.columns, encoded_df.count()) == (
        ["doc_id", "n_tokens", "ids", "decoded"],
        0,
    )


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    config["pre_tokenizer"] = {"type": "Whitespace"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        bpe.load_tokenizer("other.json", str(tmp_path))


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable([(2, 0, 3), (0, 1, 2)])
