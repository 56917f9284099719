"""Tests that near-duplicate components match a brute-force comparison of full shingle sets."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridhaul.llm import near_dedup
from gridhaul.llm.kernels.arrays import rows_to_ragged
from gridhaul.llm.kernels.shingles import Resemblance
from tests.llm.support import (
    brute_force_components,
    create_documents_df,
    generate_templated_texts,
    generate_words,
    get_shingles,
    with_conflicting_columns,
)


def is_linked(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def mutate_words(rng: random.Random, words: list[str], num_changes: int) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_changes))
    return [
        f"{word}{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


def build_edge_case_corpus() -> list[tuple]:
    rng, texts = random.Random(4), []
    for size, num_copies in [(200, 90), (60, 6), (1000, 5), (12, 4)]:
        base = generate_words(rng, size)
        texts += [
            mutate_words(rng, base, rng.randint(1, 1 + size // 30))
            for _ in range(num_copies)
        ]
    boilerplate = generate_words(rng, 64)
    texts += [boilerplate + generate_words(rng, rng.randint(4, 60)) for _ in range(70)]
    source_words = generate_words(rng, 400)
    texts += [source_words[start : start + 100] for start in range(0, 300, 12)]
    at_threshold = generate_words(rng, 404)
    below_threshold = generate_words(rng, 404)
    texts += [at_threshold, at_threshold[:304], below_threshold, below_threshold[:303]]
    prefix = generate_words(rng, 8000)
    texts += [
        prefix + generate_words(rng, 8000),
        prefix + generate_words(rng, 8000),
        prefix,
        prefix[50:],
    ]
    texts += [text.split() for text in generate_templated_texts(rng, 150, values=4)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts), 100))
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (5, "Few words"),
        (6, "few\t WORDS "),
    ]
    rows += [(7, "few words more"), (8, "É a"), (9, "é a"), (10, "a\xa0b"), (11, "a b")]
    return [
        *rows,
        (12, "x " * 9),
        (13, "x " * 5),
        (None, "few words"),
        (2, ""),
        *rows[:3],
    ]


@pytest.mark.parametrize(
    ("session", "long_list"), [("spark", 32), ("shuffling_spark", 1)]
)
def test_components_match_brute_force(request, session, long_list):
    rows = build_edge_case_corpus()
    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = brute_force_components(shingle_sets, is_linked)
    expected = Counter()
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        min_doc_id = min(
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0]
        )
        expected[doc_id, len(shingles), min_doc_id, doc_id == min_doc_id] += 1

    docs_df = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), rows)
    )
    marked_df = near_dedup.mark_near_duplicates(docs_df, long_list=long_list)
    actual = marked_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(map(tuple, actual)) == expected


def test_empty_input_returns_no_rows(spark):
    marked_df = near_dedup.mark_near_duplicates(create_documents_df(spark, []))
    assert (marked_df.columns[2:], marked_df.count()) == (
        ["n_shingles", "component_id", "kept"],
        0,
    )


def test_estimator_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    rng, resemblance = random.Random(5), Resemblance()
    for _ in range(100):
        words = generate_words(rng, 804)
        texts = [" ".join(words[:end]) for end in (804, 604, 100)]
        is_candidate = resemblance.estimator(
            rows_to_ragged(resemblance.sets(pa.array(texts)), np.uint64)
        )
        assert is_candidate(np.array([0, 0]), np.array([1, 2])).tolist() == [
            True,
            False,
        ]


def test_estimator_counts_shared_hashes_in_union_sketch():
    resemblance = Resemblance()
    texts = generate_templated_texts(random.Random(6), 40, slots=20)
    hashes = resemblance.sets(pa.array(texts))
    left, right = np.triu_indices(len(hashes), 1)
    shared_counts = [
        len(
            set(np.union1d(hashes[a], hashes[b])[:64]) & set(hashes[a]) & set(hashes[b])
        )
        for a, b in zip(left, right, strict=True)
    ]
    candidate_mask = resemblance.estimator(rows_to_ragged(hashes, np.uint64))(
        left, right
    )
    assert candidate_mask.tolist() == [
        count >= resemblance.least_agreement for count in shared_counts
    ]
    assert 0 < candidate_mask.sum() < len(candidate_mask)


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        Resemblance(sketch_size=8)
