"""Test line deduplication against a brute-force, all-pairs Levenshtein comparison."""

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridhaul.llm import line_dedup
from gridhaul.llm.kernels.arrays import code_points, rows_to_ragged
from gridhaul.llm.kernels.edits import (
    SCALAR_PAIR_THRESHOLD,
    EditTolerance,
    banded_distances,
    signatures,
)
from gridhaul.llm.line_dedup import drop_duplicate_lines
from gridhaul.workspace import stage
from tests.llm.support import (
    brute_force_components,
    create_documents_df,
    levenshtein,
    generate_words,
    with_conflicting_columns,
)

SHORT_TEXTS = st.text("ab\0é", max_size=9)


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", "a", "漢"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(SHORT_TEXTS, SHORT_TEXTS), min_size=1, max_size=8),
    st.sampled_from([0, 1, 2, 5, 31]),
)
def test_banded_distance_matches_levenshtein_within_band(pairs, band):
    strings = code_points(pa.array([text for pair in pairs for text in pair]))
    expected = [min(levenshtein(*pair), band + 1) for pair in pairs]
    for repeats in (1, SCALAR_PAIR_THRESHOLD // 2, SCALAR_PAIR_THRESHOLD + 1):
        left_indices = np.tile(np.arange(0, 2 * len(pairs), 2), repeats)
        assert (
            banded_distances(strings, left_indices, left_indices + 1, band).tolist()
            == expected * repeats
        )


@pytest.mark.parametrize("tolerance", [EditTolerance(), EditTolerance(4, 3)])
def test_matching_lines_share_a_segment_key(tolerance):
    rng, match_count = random.Random(8), 0
    for _ in range(400):
        line = "".join(rng.choices("abcdefghij", k=rng.randint(1, 45)))
        pair = [line, apply_random_edits(rng, line, rng.randint(1, 4))]
        if 0 < levenshtein(*pair) <= tolerance.edits(min(map(len, pair))):
            keys, rows, is_index_key = tolerance.segment_keys(pa.array(pair))
            assert any(
                set(keys[is_index_key & (rows == n)]) & set(keys[rows != n])
                for n in (0, 1)
            )
            left_signature, right_signature = (
                signatures(code_points(pa.array(pair))).view("u8").tolist()
            )
            assert (left_signature ^ right_signature).bit_count() <= 4 * levenshtein(
                *pair
            )
            match_count += 1
    assert match_count > 50


def test_matching_lines_share_a_key_for_any_segment_boundaries():
    rng = random.Random(21)
    tolerance = EditTolerance(3, 4)
    for _ in range(400):
        line = "".join(rng.choices("abcdefghij", k=rng.randint(16, 30)))
        pair = sorted([line, apply_random_edits(rng, line, 3)], key=len)
        boundaries = np.array(
            [0, *sorted(rng.sample(range(1, len(pair[0])), 3)), len(pair[0])]
        )
        keys, rows, is_index_key = tolerance.segment_keys(
            pa.array(pair), rows_to_ragged([boundaries, boundaries], int)
        )
        assert set(keys[is_index_key & (rows == 0)]) & set(keys[rows == 1])


def generate_signature_lines(rng: random.Random, count: int) -> list[str]:
    names = ("".join(rng.choices(ascii_lowercase, k=17)) for _ in range(count))
    return [
        f"This entry was posted in the general forum by {n[:8]} {n[8:]}" for n in names
    ]


def test_resegmenting_templated_lines_limits_candidate_pairs(spark, monkeypatch):
    rng = random.Random(22)
    pair_counts = []
    original_cluster = line_dedup.cluster_candidates

    def cluster_spy(postings_df, *args):
        sizes_df = (
            postings_df.groupBy("list")
            .sum("reach", "size")
            .toDF("list", "owners", "probes")
        )
        pair_counts.append(
            sizes_df.selectExpr("sum(owners * ((owners - 1) / 2 + probes))").first()[0]
        )
        return original_cluster(postings_df, *args)

    lines = generate_signature_lines(rng, 6000)
    near_duplicates = {apply_random_edits(rng, line, 2) for line in lines[:200]} - set(
        lines
    )
    monkeypatch.setattr(line_dedup, "cluster_candidates", cluster_spy)
    result_df = drop_duplicate_lines(
        create_documents_df(spark, list(enumerate([*lines, *near_duplicates])))
    )
    emptied_doc_ids = [row.doc_id for row in result_df.where("text = ''").collect()]
    assert sorted(emptied_doc_ids) == list(
        range(len(lines), len(lines) + len(near_duplicates))
    )
    assert pair_counts[0] < len(lines)


@pytest.mark.parametrize("is_misjudged", [False, True])
def test_resegmenting_terminates_for_shifted_common_suffix(
    spark, monkeypatch, is_misjudged
):
    rng = random.Random(23)
    list_counts = []
    original_new_cuts = line_dedup._new_cuts

    def new_cuts_spy(postings_df, long_lists_df, *args):
        list_counts.append(long_lists_df.count())
        assert len(list_counts) <= 3
        if is_misjudged:
            boundaries_expr = f"array(0L, 20L, 40L, {8 + len(suffix)}L) AS cuts"
            return stage(long_lists_df.selectExpr("list", boundaries_expr))
        return original_new_cuts(postings_df, long_lists_df, *args)

    # Synthetic lines whose first words have three different lengths, shifting the common suffix.
    suffix = " starts a sentence whose remainder is the same in every one of these lines, to its end"
    lines = [
        "".join(rng.choices(ascii_lowercase, k=8 + n % 3)) + suffix for n in range(600)
    ]
    monkeypatch.setattr(line_dedup, "_new_cuts", new_cuts_spy)
    result_df = drop_duplicate_lines(
        create_documents_df(spark, list(enumerate([*lines, "x" + lines[0]])))
    )
    assert [row.doc_id for row in result_df.where("text = ''").collect()] == [
        len(lines)
    ]


@pytest.mark.parametrize(
    ("session", "long_list"), [("spark", 256), ("shuffling_spark", 12)]
)
def test_keeps_first_line_of_each_cluster(request, session, long_list):
    rng, tolerance = random.Random(9), EditTolerance()
    base_lines = [
        " ".join(generate_words(rng, rng.randint(1, 9))) for _ in range(25)
    ] + ["", "  "]
    rows = [
        (
            n,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
                for _ in range(5)
            ),
        )
        for n in range(1, 40)
    ]
    rows += [
        (40 + n, f"Posted in the general forum by user {n * 37}") for n in range(30)
    ]
    signature_lines = generate_signature_lines(rng, 30)
    rows += [
        (
            80,
            "\n".join(
                [
                    *signature_lines,
                    *(
                        apply_random_edits(rng, line, 2)
                        for line in signature_lines[:15]
                    ),
                ]
            ),
        )
    ]
    rows += [(70, None), (71, ""), (72, "\n\n"), (None, base_lines[0] + "\nonly here")]
    lines = [
        (doc_id, n, line)
        for doc_id, text in rows
        for n, line in enumerate((text or "").split("\n"))
        if line.strip()
    ]

    def is_match(a: str, b: str) -> bool:
        max_edits = tolerance.edits(min(len(a), len(b)))
        return abs(len(a) - len(b)) <= max_edits and levenshtein(a, b) <= max_edits

    labels = brute_force_components([line for *_, line in lines], is_match)
    duplicate_of = {
        lines[n][:2]: lines[label][:2] for n, label in enumerate(labels) if n != label
    }
    expected = Counter()
    for doc_id, text in [*rows, rows[5]]:
        doc_lines = list(enumerate((text or "").split("\n")))
        cleaned = text and "\n".join(
            line for n, line in doc_lines if (doc_id, n) not in duplicate_of
        )
        removed = tuple(
            (n, *duplicate_of[doc_id, n])
            for n, _ in doc_lines
            if (doc_id, n) in duplicate_of
        )
        expected[doc_id, cleaned, removed] += 1

    docs_df = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), [*rows, rows[5]])
    )
    result_rows = drop_duplicate_lines(docs_df, tolerance, long_list).collect()
    actual = (
        (row.doc_id, row.text, tuple(map(tuple, row.removed))) for row in result_rows
    )
    assert Counter(actual) == expected


def test_long_lines_and_documents_are_compared_in_full(spark):
    line = " ".join(generate_words(random.Random(10), 200_000))
    rows = [
        (1, line + "abc"),
        (2, "x" + line + "abd"),
        (3, line + "xyz"),
        (4, "again\n" * 20_000),
    ]
    texts = dict(
        drop_duplicate_lines(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: line + "abc", 2: "", 3: line + "xyz", 4: "again\n"}


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(create_documents_df(spark, [])).count() == 0
