"""Test that documents share a block-based content ID if and only if they are duplicates."""

import random
from collections import Counter, defaultdict
from itertools import product

from gridhaul.llm import exact_dedup
from tests.llm.support import (
    create_documents_df,
    lowercase_ascii,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

LONG_TEXT = "".join(random.Random(1).choices("abc é", k=40_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "École"),
    (5, "école"),
    (6, "ÉCOLE"),
    (7, "\0"),
    (8, "\0\0"),
    (9, "twice"),
    (9, "twice"),
    (10, "same id"),
    (10, "SAME ID"),
    (10, "other text"),
    (None, "Twice"),
    (None, "no id"),
    (None, "no id"),
    (11, "\u212a"),
    (12, "k"),
    (13, LONG_TEXT),
    (14, LONG_TEXT.replace("a", "A")),
    (15, LONG_TEXT[:-1] + "x"),
    (16, LONG_TEXT + " "),
]


def test_content_ids_do_not_collide_in_single_bucket(shuffling_spark):
    texts = ["".join(letters) for n in range(8) for letters in product("ab", repeat=n)]
    texts += [text.upper() for text in texts] + ["abababa"] * 300
    docs_df = create_documents_df(shuffling_spark, list(enumerate(texts)), partitions=5)
    actual = exact_dedup.assign_content_ids(docs_df, block_bytes=1, buckets=1).collect()
    assert len(actual) == len(texts)
    id_text_pairs = {(row.identity, texts[row.doc_id].lower()) for row in actual}
    assert (
        len(id_text_pairs)
        == len({content_id for content_id, _ in id_text_pairs})
        == len({text for _, text in id_text_pairs})
    )


def test_edge_case_rows_match_reference_grouping(spark):
    groups = defaultdict(list)
    for doc_id, text in EDGE_CASE_ROWS:
        groups[lowercase_ascii(text)].append(doc_id)
    marked_rows = exact_dedup.mark_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), 4096
    ).collect()
    assert Counter((row.doc_id, row.text) for row in marked_rows) == Counter(
        EDGE_CASE_ROWS
    )
    for row in marked_rows:
        ids = groups[lowercase_ascii(row.text)]
        assert (row.keep_id, row.group_size) == (
            max(filter(None, ids), default=None),
            len(ids),
        )
        assert row.text_hash == "extra" and (row.doc_id == row.keep_id or not row.kept)
    assert len({(row.doc_id, row.text) for row in marked_rows if row.kept}) == len(
        groups
    )


def test_keeps_one_unchanged_row_per_duplicate_group(shuffling_spark):
    docs_df = with_conflicting_columns(
        create_documents_df(shuffling_spark, EDGE_CASE_ROWS)
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df, 16_384)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        lowercase_ascii(text) for (text,) in to_sorted_tuples(deduplicated_df, "text")
    ) == sorted({lowercase_ascii(text) for _, text in EDGE_CASE_ROWS})


def test_empty_input_returns_no_rows(spark):
    marked_df = exact_dedup.mark_exact_duplicates(create_documents_df(spark, []))
    assert (marked_df.columns[2:], marked_df.count()) == (
        ["keep_id", "group_size", "kept"],
        0,
    )
