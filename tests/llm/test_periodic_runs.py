"""Tests that periodic runs and longest common extensions match a brute-force scan."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridhaul.llm import periodic_runs
from gridhaul.llm.kernels import runs
from gridhaul.llm.kernels.arrays import rows_to_ragged
from gridhaul.llm.kernels.recompression import recompress
from tests.llm.support import (
    create_documents_df,
    generate_words,
    brute_force_runs,
    with_conflicting_columns,
    remove_runs,
)

LETTERS = st.lists(st.integers(0, 2), max_size=4)
NESTED_REPEATS = st.recursive(
    LETTERS,
    lambda inner: st.builds(
        lambda prefix, unit, suffix, n: prefix + unit * n + suffix,
        *[inner] * 3,
        st.integers(1, 6),
    ),
    max_leaves=7,
)


def to_ragged_array(sequences):
    return rows_to_ragged([np.array(sequence, int) for sequence in sequences], int)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(NESTED_REPEATS.filter(len), min_size=1, max_size=3),
    st.randoms(use_true_random=True),
)
def test_longest_common_extensions_are_exact_in_both_directions(sequences, rng):
    grammar = recompress(to_ragged_array(sequences))
    rows = rng.choices(range(len(sequences)), k=60)
    queries = [(row, *rng.choices(range(len(sequences[row]) + 1), k=2)) for row in rows]
    for oriented_grammar, step in ((grammar, 1), (grammar.mirrored(), -1)):
        texts = [sequence[::step] for sequence in sequences]
        expected = [
            len(commonprefix([texts[row][a:], texts[row][b:]])) for row, a, b in queries
        ]
        assert oriented_grammar.extensions(*np.array(queries).T).tolist() == expected


def test_repetitive_sequence_compresses_to_small_shallow_grammar():
    previous, current = [0], [0, 1]
    while len(current) < 100_000:
        previous, current = current, current + previous
    grammar = recompress(to_ragged_array([current]))
    assert grammar.sizes[grammar.roots[0]] == len(current)
    assert len(grammar.sizes) < 300 and grammar.height < 60


@settings(max_examples=150, deadline=None)
@given(
    st.lists(NESTED_REPEATS, max_size=4),
    st.sampled_from([(6, 4), (2, 2), (9, 3)]),
    st.booleans(),
)
def test_run_detection_matches_brute_force(sequences, thresholds, use_small_batches):
    ragged, expected = to_ragged_array(sequences), []
    for offset, sequence in zip(ragged.offsets.tolist(), sequences):
        sequence_runs = brute_force_runs(sequence, *thresholds)
        expected += [
            (offset + start, offset + start + length, period)
            for start, length, period in sequence_runs
        ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            runs, "CANDIDATE_BATCH", 1 if use_small_batches else runs.CANDIDATE_BATCH
        )
        assert list(zip(*runs.Periodicity(*thresholds).runs(ragged))) == expected


def test_finds_and_collapses_runs_in_edge_case_rows(shuffling_spark):
    rng = random.Random(24)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "ha " * 5),
        (5, "ha\n" * 6),
        (None, "é\x0b" * 7),
    ]
    rows += [
        (6, "ha Ha " * 3 + "ha"),
        (7, "a\xa0b " * 6),
        (8, ("x " * 6 + "y ") * 4 + "x z"),
    ]
    rows += [
        (doc_id, " ".join(rng.choices("ab", [4, 1], k=300))) for doc_id in range(10, 70)
    ]
    rows += [
        rows[4],
        (9, " ".join(generate_words(rng, 30) + generate_words(rng, 211) * 4)),
    ]
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        collapsed_text = remove_runs(words, expected_runs := brute_force_runs(words))
        num_dropped = len(words) - len(re.findall("[^ ]+", collapsed_text))
        expected.append(
            (doc_id, len(words), expected_runs, num_dropped, collapsed_text)
        )

    result_rows = periodic_runs.find_runs(
        with_conflicting_columns(create_documents_df(shuffling_spark, rows))
    ).collect()
    actual = [(*row[:2], list(map(tuple, row.runs)), *row[3:]) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_finds_long_period_and_trailing_runs_in_large_text(spark):
    cycle = [f"w{i}" for i in range(150_000)]
    text = " ".join(["start", *cycle * 4, *["end"] * 500_000])
    (row,) = periodic_runs.find_runs(create_documents_df(spark, [(1, text)])).collect()
    assert list(map(tuple, row.runs)) == [(1, 600_000, 150_000), (600_001, 500_000, 1)]
    assert row.collapsed == " ".join(["start", *cycle, "end"])


def test_max_exponent_run_compares_exactly_and_returns_first_on_ties(spark):
    run_lists = [[], [(0, 8, 2), (9, 12, 3)], [(0, 40_001, 10_000), (5, 39_997, 9_999)]]
    schema = "runs array<struct<start: long, length: long, period: long>>"
    runs_df = spark.createDataFrame([(run_list,) for run_list in run_lists], schema)
    actual = [
        row[0] for row in runs_df.select(periodic_runs.max_exponent_run()).collect()
    ]
    assert actual == [None, run_lists[1][0], run_lists[2][1]]


def test_empty_input_returns_no_rows(spark):
    assert periodic_runs.find_runs(create_documents_df(spark, [])).count() == 0
