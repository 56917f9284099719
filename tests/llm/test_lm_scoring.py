"""Tests for language model training and scoring: token counts, normalisation and word order."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridhaul.llm import lm_scoring
from gridhaul.llm.kernels.log_bilinear import GROUP, NOISE, LogBilinear, trigrams
from gridhaul.llm.kernels.vocabulary import END_OF_TEXT, START_TOKEN
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    tokenize,
)

CYCLE = [f"w{i}" for i in range(20)]


def generate_cyclic_text(rng: random.Random) -> str:
    start = rng.randrange(20)
    return " ".join(
        [*(CYCLE[(start + i) % 20] for i in range(150)), *generate_words(rng, 5)]
    )


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(15)
    edge_case_rows = [(600, None), (None, "É w1 W1"), (1, ""), (1, "")]
    return [
        *((doc_id, generate_cyclic_text(rng)) for doc_id in range(600)),
        *edge_case_rows,
    ]


@pytest.fixture(scope="module")
def model(shuffling_spark, training_rows):
    docs_df = with_conflicting_columns(
        create_documents_df(shuffling_spark, training_rows)
    )
    return lm_scoring.train_language_model(docs_df, own_tokens=40, listed_words=40)


def test_scores_match_unigram_and_softmax_reference(
    shuffling_spark, training_rows, model
):
    counts = Counter(
        word for _, text in training_rows for word in [*tokenize(text), END_OF_TEXT]
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    inputs, outputs, positions = model.network.parts(
        model.network.parameters.astype(float)
    )

    rng = random.Random(16)
    rows = [
        *training_rows[:3],
        (7, None),
        (8, ""),
        (None, "é É\tW2\xa0w3 never-seen"),
        (9, "w1"),
    ]
    rows += [(9, "w1"), (10, " ".join(generate_cyclic_text(rng) for _ in range(40)))]
    docs_df = with_conflicting_columns(create_documents_df(shuffling_spark, rows))
    scored_rows = lm_scoring.score_documents(docs_df, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        text = dict(rows)[row.doc_id] or ""
        word_counts = np.array(
            [counts[word] for word in [*tokenize(text), END_OF_TEXT]]
        )
        base_score = np.log10(
            (word_counts + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        ).sum()
        ngrams = trigrams(model.vocabulary.read(pa.array([text])).tokens, START_TOKEN)
        lifts = np.exp(
            inputs[ngrams[:, :2]].reshape(len(ngrams), -1) @ positions @ outputs.T
        )
        ratios = lifts[np.arange(len(ngrams)), ngrams[:, 2]] / (
            lifts @ model.network.shares
        )
        assert (row.n_tokens, row.n_known) == (
            len(word_counts),
            np.count_nonzero(word_counts),
        )
        assert math.isclose(row.base_score, base_score, rel_tol=1e-9)
        assert math.isclose(
            row.score,
            base_score + np.log10(ratios[word_counts > 0]).sum(),
            rel_tol=1e-4,
        )


def test_token_probabilities_sum_to_one_in_every_context(model):
    normaliser = model.network.normaliser()
    tokens = np.arange(len(model.network.shares))
    for context in [
        (START_TOKEN, START_TOKEN),
        (tokens[-1], 3),
        (tokens[-30], tokens[-31]),
    ]:
        log_lifts = normaliser.lifts(np.array([(*context, token) for token in tokens]))
        assert math.isclose(np.exp(log_lifts) @ model.network.shares, 1, rel_tol=1e-5)


def test_token_unigram_probabilities_match_smoothed_word_counts(training_rows, model):
    counts = Counter(
        word for _, text in training_rows for word in [*tokenize(text), END_OF_TEXT]
    )
    tokens = model.vocabulary.read(pa.array(counts)).tokens
    smoothed_counts = np.bincount(
        tokens.values[tokens.offsets[:-1]], np.array([*counts.values()]) + 0.5
    )
    assert np.allclose(smoothed_counts / smoothed_counts.sum(), model.network.shares)


def test_model_beats_unigram_baseline_on_ordered_but_not_shuffled_text(
    shuffling_spark, model
):
    words = generate_cyclic_text(random.Random(17)).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(18).sample(words, len(words)))),
    ]
    scores_df = lm_scoring.score_documents(
        create_documents_df(shuffling_spark, rows), model
    )
    ordered, shuffled = sorted(scores_df.collect())
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_training_is_independent_of_row_order_and_partitioning(
    spark, training_rows, tmp_path
):
    rows = training_rows + training_rows[:5] * 3
    results = []
    for num_files in (1, 16, 64):
        random.Random(num_files).shuffle(rows)
        create_documents_df(spark, rows, num_files).write.parquet(
            path := f"{tmp_path}/{num_files}"
        )
        docs_df = spark.read.parquet(path)
        model = lm_scoring.train_language_model(
            docs_df, own_tokens=40, rounds=2, lot_tokens=10_000
        )
        results.append(
            (model.vocabulary.words.to_pylist(), model.network.parameters.tobytes())
        )
    assert results[0] == results[1] == results[2]


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(26)
    network = LogBilinear.untrained(np.full(7, 1 / 7), dimensions=3)
    weights = rng.normal(0, 0.5, network.parameters.shape)
    batch = rng.integers(0, 7, (2 * GROUP, 3))
    noise = rng.integers(0, 7, (2, NOISE))

    def compute_objective(parameters: np.ndarray) -> float:
        inputs, outputs, positions = network.parts(parameters)
        total = 0
        for i, (*context, token) in enumerate(batch):
            logits = outputs @ (inputs[context].ravel() @ positions) - np.log(NOISE)
            total -= np.logaddexp(0, [-logits[token], *logits[noise[i // GROUP]]]).sum()
        return total

    steps = 1e-5 * np.eye(weights.size).reshape(-1, *weights.shape)
    expected = [
        (compute_objective(weights + step) - compute_objective(weights - step)) / 2e-5
        for step in steps
    ]
    assert np.allclose(
        network.slope(weights, batch, noise).ravel(), expected, atol=1e-4
    )


def test_text_larger_than_one_slice_is_scored_in_full(shuffling_spark, model):
    rows = [(repeats, " ".join(CYCLE * repeats)) for repeats in (1, 2, 70_001)]
    scores_df = lm_scoring.score_documents(
        create_documents_df(shuffling_spark, rows), model
    )
    once, twice, repeated = sorted(scores_df.collect())
    assert repeated.n_tokens == 20 * 70_001 + 1
    assert math.isclose(
        repeated.score, once.score + 70_000 * (twice.score - once.score), rel_tol=1e-6
    )


def test_training_and_scoring_handle_empty_input(spark):
    model = lm_scoring.train_language_model(create_documents_df(spark, []), rounds=1)
    scores_df = lm_scoring.score_documents(
        create_documents_df(spark, [(1, "a b")]), model
    )
    assert list(map(tuple, scores_df.collect())) == [(1, 3, 0, 0.0, 0.0)]
    assert (
        lm_scoring.score_documents(create_documents_df(spark, []), model).count() == 0
    )
