"""Tests that sequence packing preserves all tokens, respects capacity and has valid lower bounds."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridhaul.llm import bpe, packing
from gridhaul.llm.kernels.bins import best_fit_decreasing, lower_bound
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)


def brute_force_min_bins(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate) for candidate in candidates
    )


def get_validated_sequences(rows: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == starts and end <= capacity
    return sequences


@settings(max_examples=300, deadline=None)
@given(capacity=st.integers(1, 24), data=st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity), max_size=7)), int)
    bins, _ = best_fit_decreasing(lengths, capacity)
    bound = lower_bound(*np.unique(lengths, return_counts=True), capacity)
    assert bound <= brute_force_min_bins(lengths.tolist(), capacity) <= len(set(bins))
    assert np.bincount(bins, lengths).max(initial=0) <= capacity


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.array([35]), np.array([100]), 100) == 50
    assert lower_bound(np.array([45, 60]), np.array([10, 10]), 100) == 15


def test_best_fit_assigns_item_to_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 12, 9, 9]), 20)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [18, 0, 0, 9])


def test_packed_sequences_preserve_document_tokens(shuffling_spark, library_tokenizer):
    rng = random.Random(2)
    capacity = 64
    vocab_file = "byte_bpe_50k.json"
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, 40))))
        for doc_id in range(60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (None, "no id"),
        (62, " ".join(generate_words(rng, 3000))),
    ]
    rows += [
        (63, " a" * (capacity - 1)),
        (64, " a" * capacity),
        (65, " a" * (2 * capacity - 1)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(shuffling_spark, [*rows, rows[0]])
    )
    packed_df = packing.pack_documents(
        docs_df, bpe.load_tokenizer(vocab_file), capacity
    )
    pieces = packed_df.collect()
    get_validated_sequences(pieces, capacity)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    tokenizer = library_tokenizer(vocab_file)
    for doc_id, text in [*rows, rows[0]]:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            expected[doc_id, piece, start, tuple(token_ids[start:end])] += 1
    actual = Counter()
    for row in pieces:
        token_ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        actual[row.doc_id, row.piece, row.start, tuple(token_ids)] += 1
    assert actual == expected


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(spark):
    rng = random.Random(3)
    rows = [(doc_id, rng.randint(15, 48)) for doc_id in range(1500)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, length long")
    sequence_counts = {}
    for num_exchanges in (0, 3):
        packed_rows = packing.pack_pieces(pieces_df, 100, 100, num_exchanges).collect()
        assert sorted((row.doc_id, row.length) for row in packed_rows) == rows
        sequence_counts[num_exchanges] = len(get_validated_sequences(packed_rows, 100))
    assert (
        packing.sequence_count_lower_bound(pieces_df, 100)
        <= sequence_counts[3]
        < sequence_counts[0]
    )


def test_partition_at_lower_bound_is_certified_optimal(spark):
    pieces_df = with_conflicting_columns(spark.range(10).toDF("doc_id")).drop("length")
    packed_rows = packing.pack_pieces(
        pieces_df.selectExpr("*", "35 AS length"), 100
    ).collect()
    assert len(get_validated_sequences(packed_rows, 100)) == 5
    assert all(row.certified and row["_item"] == "extra" for row in packed_rows)


def test_empty_input_returns_no_rows(spark):
    packed_df = packing.pack_documents(
        create_documents_df(spark, []), bpe.load_tokenizer("byte_bpe_50k.json")
    )
    assert packed_df.count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_fit_decreasing_matches_naive_implementation(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 30), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins, _ = best_fit_decreasing(np.array(lengths, int), 30)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)
