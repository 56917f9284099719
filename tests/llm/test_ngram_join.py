"""Tests that the n-gram similarity join matches brute force and produces no duplicate pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridhaul.llm.kernels.arrays import rows_to_ragged
from gridhaul.llm.kernels.bitmaps import SparseBitmaps
from gridhaul.llm.kernels.prefixes import NgramSimilarity, hamming_lower_bound
from gridhaul.llm.ngram_join import NgramJoin
from tests.llm.support import (
    brute_force_components,
    create_documents_df,
    generate_templated_texts,
    generate_words,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

SMALL_SETS = st.sets(st.integers(0, 200), max_size=90)


def build_corpus() -> list[tuple]:
    rng, texts = random.Random(23), []
    for size, num_copies in [(150, 120), (40, 8), (900, 6), (9, 4)]:
        base = generate_words(rng, size)
        for _ in range(num_copies):
            changed_positions = set(
                rng.sample(range(size), rng.randint(0, 1 + size // 60))
            )
            texts.append(
                [
                    f"{word}'" if i in changed_positions else word
                    for i, word in enumerate(base)
                ]
            )
    boilerplate = generate_words(rng, 120)
    source_words = generate_words(rng, 300)
    texts += [boilerplate + generate_words(rng, rng.randint(0, 25)) for _ in range(60)]
    texts += [source_words[start : start + 100] for start in range(0, 200, 5)]
    at_threshold = generate_words(rng, 102)
    below_threshold = generate_words(rng, 102)
    prefix = generate_words(rng, 9000)
    texts += [at_threshold, at_threshold[:92], below_threshold, below_threshold[:91]]
    texts += [
        prefix + generate_words(rng, 9000),
        prefix + generate_words(rng, 9000),
        prefix,
        prefix[700:],
    ]
    texts = [*map(" ".join, texts), *generate_templated_texts(rng, 80, values=2)]
    rng.shuffle(texts)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (5, "Two words"),
        (6, "two\t WORDS "),
    ]
    rows += [(7, "two words more"), (8, "É a"), (9, "é a"), (10, "a\xa0b"), (11, "a b")]
    return [*rows, (12, "x " * 9), (13, "x " * 3), *enumerate(texts, 100)]


@pytest.mark.parametrize(
    ("session", "similarity"),
    [
        ("spark", NgramSimilarity(3, 90)),
        ("shuffling_spark", NgramSimilarity(3, 90)),
        ("spark", NgramSimilarity(1, 60)),
    ],
)
def test_components_and_link_counts_match_brute_force(request, session, similarity):
    def is_linked(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= similarity.percent * len(a | b)

    rows = [*build_corpus(), (None, "two words")]
    shingle_sets = [get_shingles(text, similarity.words) for _, text in rows]
    labels = brute_force_components(shingle_sets, is_linked)
    expected = [
        (
            doc_id,
            len(shingles),
            rows[label][0],
            sum(is_linked(shingles, s) for s in shingle_sets if s is not shingles),
        )
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), rows + rows[:20])
    )
    marked_df = NgramJoin(docs_df, similarity).marked()
    actual = marked_df.select(
        "doc_id", "n_shingles", "component_id", "n_links"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected + expected[:20])


def test_each_pair_of_similar_classes_is_returned_once(shuffling_spark):
    rows, classes = build_corpus(), {}
    for doc_id, text in rows:
        classes.setdefault(frozenset(get_shingles(text, 3)) or doc_id, []).append(
            doc_id
        )
    shingle_sets = {
        ids[0]: key for key, ids in classes.items() if isinstance(key, frozenset)
    }
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
        if 19 * len(shingle_sets[a] & shingle_sets[b])
        >= 9 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    join = NgramJoin(create_documents_df(shuffling_spark, rows), NgramSimilarity(3, 90))
    assert to_sorted_tuples(join.pairs()) == expected and len(expected) > len(rows)
    assert to_sorted_tuples(join.members()) == sorted(
        (doc_id, ids[0]) for ids in classes.values() for doc_id in ids
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_links(spark, rows):
    marked_df = NgramJoin(create_documents_df(spark, rows)).marked()
    assert marked_df.columns[2:] == ["n_shingles", "component_id", "n_links"]
    assert to_sorted_tuples(marked_df) == [
        (doc_id, text, 0, doc_id, 0) for doc_id, text in rows
    ]


@settings(deadline=None)
@given(SMALL_SETS, SMALL_SETS)
def test_hamming_lower_bound_converges_to_exact_distance_with_depth(left, right):
    keys = np.array(
        [*sorted(left), *(1 << 32 | value for value in sorted(right)), 2 << 32]
    )
    start, middle, end = np.array([[0], [len(left)], [len(left) + len(right)]])
    bounds = [
        hamming_lower_bound(
            keys, (start, middle), (middle, end), np.array([1 << 32]), depth
        )[0]
        for depth in (0, 1, 2, 7)
    ]
    assert bounds == sorted(bounds) and bounds[-1] == len(left ^ right)


@settings(deadline=None)
@given(st.lists(SMALL_SETS, min_size=2, max_size=6))
def test_bitmap_overlaps_match_intersection_sizes(sets):
    bitmaps = SparseBitmaps(
        rows_to_ragged([np.array(sorted(values), int) for values in sets], int)
    )
    left, right = np.nonzero(~np.eye(len(sets), dtype=bool))
    expected = [len(sets[a] & sets[b]) for a, b in zip(left, right, strict=True)]
    assert bitmaps.overlaps(left, right).tolist() == expected
