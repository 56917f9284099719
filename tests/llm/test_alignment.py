"""Test token alignment against a byte-level reference built on tokenizers and SentencePiece."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridhaul.llm import alignment, bpe, queries
from gridhaul.llm.frames import MAX_BROADCAST_ROWS_SETTING
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two blanks,   three and a last one ",
    "It's <|endoftext|> <s>x</s> <unk> <0x41>",
    "漢字 🙂🙂 é e\N{COMBINING ACUTE ACCENT} ﬁ\0\r\n\t1234567",
    "a piece's own \N{LOWER ONE EIGHTH BLOCK} mark",
    " " * 100 + "x" + "\n" * 9,
]


@pytest.fixture(scope="module")
def encoders():
    bpe_tokenizer = bpe.load_tokenizer(queries.ALIGNED_VOCABULARY)
    return bpe_tokenizer, alignment.load_sentencepiece_tokenizer(queries.ALIGNED_PIECES)


@pytest.fixture(scope="module")
def library_pieces():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.ALIGNED_PIECES)
    )


@pytest.fixture(scope="module")
def plainly_aligned(library_tokenizer, library_pieces):
    """Return a reference aligner that maps a text to (a_ids, b_ids, links, serialized groups)."""
    reference = library_tokenizer(queries.ALIGNED_VOCABULARY)
    reference.encode_special_tokens = True

    def get_piece_bytes(piece_id: int) -> bytes:
        piece = library_pieces.id_to_piece(piece_id)
        if library_pieces.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def align(text: str | None) -> tuple:
        b = library_pieces.encode(text or "")
        if b"".join(map(get_piece_bytes, b)) != f" {text}".encode():
            return [], [], [], ""
        a = reference.encode(f" {text}", add_special_tokens=False)
        # Each character of a byte-level token represents one byte.
        a_index_by_byte = [i for i, token in enumerate(a.tokens) for _ in token]
        b_index_by_byte = [
            i for i, piece_id in enumerate(b) for _ in get_piece_bytes(piece_id)
        ]
        links, a = (
            sorted(set(zip(a_index_by_byte, b_index_by_byte, strict=True))),
            a.ids,
        )
        is_new_group = (
            x != u and y != v for (x, y), (u, v) in zip(links, [(-1, -1), *links])
        )
        groups = []
        for _, members in groupby(
            zip(accumulate(is_new_group), links), key=lambda entry: entry[0]
        ):
            sides = zip((a, b), zip(*(link for _, link in members)))
            serialized_sides = (
                ",".join(str(ids[i]) for i in sorted({*indices}))
                for ids, indices in sides
            )
            groups.append("|".join(serialized_sides))
        return a, b, links, ";".join(groups)

    return align


def compute_reference_scores(alignments: list[tuple]) -> list[tuple[int, int]]:
    pairs_by_doc = [[(a[x], b[y]) for x, y in links] for a, b, links, _ in alignments]
    counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in pairs_by_doc
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(25)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, rng.randint(1, 60))) for _ in range(120)),
    ]
    rows = list(enumerate([*texts, " ".join(generate_words(rng, 20_000))]))
    return [*rows, rows[10], rows[10], (None, "no id")]


@settings(deadline=None)
@given(st.lists(st.text(" \nab.é漢\N{LOWER ONE EIGHTH BLOCK}") | st.text(), max_size=4))
def test_per_word_encoding_matches_sentencepiece(encoders, library_pieces, texts):
    actual = encoders[1].encode_plain(
        pa.array([text and f" {text}" for text in texts], pa.string())
    )
    for text, ids in zip(texts, actual.rows(), strict=True):
        assert ids.tolist() == library_pieces.encode(text)


def test_tokens_links_and_groups_match_reference(
    shuffling_spark, encoders, plainly_aligned, rows
):
    docs_df = with_conflicting_columns(create_documents_df(shuffling_spark, rows))
    actual = alignment.align_tokens(docs_df, *encoders).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        a, b, links, groups = plainly_aligned(dict(rows)[row.doc_id])
        assert (row.a_ids, row.b_ids, row.links, row.groups) == (a, b, links, groups)
        assert row[1:5] == (len(a), len(b), groups.count("|"), len(links))
        assert {pair[:2]: pair.links for pair in row.id_pairs} == Counter(
            (a[x], b[y]) for x, y in links
        )


@pytest.mark.parametrize("broadcast_rows", [10**6, 300, -1])
def test_link_scores_are_independent_of_broadcast_threshold(
    spark, encoders, plainly_aligned, rows, broadcast_rows
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, broadcast_rows)
    aligned_df = alignment.align_tokens(create_documents_df(session, rows), *encoders)
    conflicting_df = aligned_df.selectExpr(
        "*", "1 AS _row", "1 AS n_best", "1 AS documents", "1 AS a_id"
    )
    scores = compute_reference_scores([plainly_aligned(text) for _, text in rows])
    actual = to_sorted_tuples(
        alignment.score_links(conflicting_df), "doc_id", *alignment.LINK_SCORE_COLUMNS
    )
    assert Counter(actual) == Counter(
        (row[0], *score) for row, score in zip(rows, scores)
    )


def test_query_returns_expected_counts_and_digests(spark, sample_dir, plainly_aligned):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    alignments = [plainly_aligned(text) for text in table["text"].to_pylist()]
    expected = []
    for doc_id, (a, b, links, groups), score in zip(
        table["doc_id"].to_pylist(),
        alignments,
        compute_reference_scores(alignments),
        strict=True,
    ):
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        expected.append(
            (doc_id, len(a), len(b), groups.count("|"), len(links), *score, digest)
        )
    assert to_sorted_tuples(queries.token_alignments(spark, sample_dir)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\N{LOWER ONE EIGHTH BLOCK}")]])
def test_input_without_tokens_returns_zero_counts(spark, encoders, rows):
    aligned_df = alignment.align_tokens(
        create_documents_df(spark, rows), *encoders, with_tokens=False
    )
    expected = [(doc_id, 0, 0, 0, 0, "", [], 0, 0) for doc_id, _ in rows]
    assert to_sorted_tuples(alignment.score_links(aligned_df)) == expected
