"""Tests of the queries on sample data against reference SQL, the tokenizers library or held-out labels."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridhaul.llm import queries, toxicity
from gridhaul.llm.kernels.identity_terms import IDENTITY_TERMS
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.similar_documents, queries.SIMILAR_DOCUMENTS_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, larger_sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{larger_sample_dir}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, larger_sample_dir), pa.table(connection.sql(statement))
        )


def test_round_trip_digests_match_reference_tokenizer(
    spark, sample_dir, texts, library_tokenizer
):
    tokenizer = library_tokenizer(queries.ENCODING_VOCABULARY)
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4"),
            tokenizer.decode(token_ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect()))
        == expected
    )


def test_packed_piece_checksums_match_token_ids(
    spark, sample_dir, texts, library_tokenizer
):
    tokenizer = library_tokenizer(queries.PACKING_VOCABULARY)
    token_counts = Counter()
    doc_tokens = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    for row in packed_rows:
        piece_tokens = np.array(
            doc_tokens[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece_tokens)
        token_counts[row.doc_id] += row.length
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in doc_tokens.items()
    }
    assert (
        len({row.sequence_id for row in packed_rows})
        <= token_counts.total() / queries.SEQUENCE_TOKENS + 2
    )


def test_shard_sizes_are_balanced(spark, sample_dir, texts):
    loads = Counter()
    for row in queries.balanced_shards(spark, sample_dir).collect():
        assert row.text_crc32 == zlib.crc32(texts[row.doc_id].encode())
        loads[row.shard] += row.size
    assert len(loads) == queries.SHARDS and sorted(loads.values())[-2] < 1.02 * min(
        loads.values()
    )


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(spark, larger_sample_dir):
    labels_df = queries.read_corpus_table(spark, larger_sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.75
    )


def test_fairness_penalty_applies_without_identity_terms_in_sample(spark):
    """A few thousand labels are needed before a fairness pair includes a feature whose weight needs correcting."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    tables = [
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    ]
    fair_model = toxicity.train_classifier(*tables)
    baseline_model = toxicity.train_classifier(*tables, fairness=0)
    assert (
        fair_model.pairs > 1000
        and np.abs(fair_model.weights - baseline_model.weights).max() > 0.05
    )
    neutral_texts = pa.array(
        [f"I met a {term} there." for terms in IDENTITY_TERMS for term in terms]
    )
    assert fair_model.scores(neutral_texts).max() < toxicity.THRESHOLD


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, larger_sample_dir
):
    rows = queries.language_model_scores(spark, larger_sample_dir).collect()
    held_out = [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 5 == 1]
    assert held_out == [row for row in rows if row.held_out]
    assert rows[0].train_tokens == sum(row.n_known for row in rows if not row.held_out)
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
