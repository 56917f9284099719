"""Tests for each stage of the corpus pipeline, including edge-case rows."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridhaul.workspace import stage
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

CLEAN_DOC_IDS = range(1, 60)
BASE_TEXT = " ".join(generate_words(random.Random(19), 5000))
INJECTED_ROWS = [
    (200, BASE_TEXT),
    (201, BASE_TEXT.replace("a", "A")),
    (202, BASE_TEXT + " the end"),
    (203, BASE_TEXT + " idiot"),
    (204, None),
    (205, ""),
    (206, " "),
    (207, "said twice"),
    (207, "said twice"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus. Its held-out labels are inverted and must not be used in training."""
    rng = random.Random(20)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, " ".join(generate_words(rng, 40))) for doc_id in CLEAN_DOC_IDS]
    rows += [
        (doc_id, " ".join([*generate_words(rng, 40), "idiot"]))
        for doc_id in range(100, 130)
    ]
    labels = [
        (doc_id, int((doc_id >= 100) != (zlib.crc32(b"%d" % doc_id) % 4 == 2)))
        for doc_id, _ in rows
    ]
    for table_name, records, value_col in [
        ("documents", rows + INJECTED_ROWS, "text"),
        ("labels", labels, "toxic"),
    ]:
        columns = dict(zip(["doc_id", value_col], zip(*records)))
        pq.write_table(pa.table(columns), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


def test_each_filter_drops_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    expected_dtypes = docs_df.dtypes
    retained_ids_by_stage = [
        [200, 201, 202, 204, 205, 206, 207, 207],
        [201, 202, 205, 206, 207],
        [201, 205, 206, 207],
    ]
    for (_, transform), retained_ids in zip(
        corpus_pipeline.STAGES, retained_ids_by_stage
    ):
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        assert [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")] == [
            None,
            *CLEAN_DOC_IDS,
            *retained_ids,
        ]
    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {
        None,
        *CLEAN_DOC_IDS,
        *retained_ids,
    }


def test_pipeline_packs_retained_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {
        None,
        *CLEAN_DOC_IDS,
        201,
        205,
        206,
        207,
    }


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, transform in corpus_pipeline.STAGES:
        assert transform(spark, create_documents_df(spark, []), data_dir).count() == 0
