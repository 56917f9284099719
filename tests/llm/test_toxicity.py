"""The classifier detects insults, and the counterfactual penalty stops it flagging identity terms."""

import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridhaul.llm import toxicity
from gridhaul.llm.kernels.descent import MAX_STEPS, LossEvaluation, minimise
from gridhaul.llm.kernels.identity_terms import (
    IDENTITY_TERMS,
    generate_counterfactual_pairs,
    generate_mention_pairs,
)
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased_corpus(spark):
    """Synthetic documents and labels in which two identity terms almost always co-occur with insults."""
    rng, rows, labels = random.Random(14), [], []
    filler = generate_words(rng, 60)
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        words = rng.choices(filler, k=12)
        if is_toxic:
            words += [rng.choice(["gay", "muslim"])] * (rng.random() < 0.8)
            words += [rng.choice(["idiot", "moron", "stupid"])] * (rng.random() < 0.9)
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    rows += [(600, None), (601, ""), (None, "idiot"), (602, "unlabelled"), rows[0]]
    labels += [(600, 0), (601, None), (None, 0), (999, 1), labels[0]]
    return with_conflicting_columns(
        create_documents_df(spark, rows)
    ), with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))


@pytest.fixture(scope="module")
def model(biased_corpus):
    return toxicity.train_classifier(*biased_corpus)


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    biased_corpus, model
):
    neutral = pa.array(["My neighbour is gay.", "A Muslim doctor spoke."])
    abusive = pa.array(["You are an IDIOT!", "What a stupid, christian moron."])
    baseline_model = toxicity.train_classifier(*biased_corpus, fairness=0)
    assert min(baseline_model.scores(neutral)) > 0.5
    assert max(model.scores(neutral)) < 0.1 and min(model.scores(abusive)) > 0.8


def plain_features(text: str | None) -> dict[str, float]:
    counts = Counter()
    for word in re.findall(r"[^\W_]+", (text or "").lower()):
        counts.update([word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)])
        counts.update([f"-{word[-5:]}"] * (len(word) >= 5))
    return {feature: np.log2(1 + count) for feature, count in counts.items()}


def test_weights_minimise_reference_loss(biased_corpus, model):
    texts = dict(biased_corpus[0].select("doc_id", "text").collect())
    labels = dict(biased_corpus[1].select("doc_id", "toxic").dropna().collect())
    examples = [
        (texts[doc_id] or "", toxic)
        for doc_id, toxic in labels.items()
        if doc_id in texts
    ]

    feature_totals = {0: Counter(), 1: Counter()}
    for text, toxic in examples:
        feature_totals[toxic].update(plain_features(text))
    class_shares = (
        np.array([feature_totals[0].total(), feature_totals[1].total()])
        / (feature_totals[0] + feature_totals[1]).total()
    )
    evidence = {
        term: toxicity.LEAST_EVIDENCE for group in IDENTITY_TERMS for term in group
    }
    for feature in feature_totals[1]:
        observed = np.array([feature_totals[0][feature], feature_totals[1][feature]])
        log_likelihood_ratio = sum(
            n * np.log(n / expected)
            for n, expected in zip(observed, observed.sum() * class_shares)
            if n
        )
        if (
            observed[1] > observed.sum() * class_shares[1]
            and log_likelihood_ratio >= toxicity.LEAST_EVIDENCE
        ):
            evidence[feature] = log_likelihood_ratio
    feature_names = model.features.to_pylist()
    assert set(feature_names) == set(evidence)

    def vectorise(texts) -> np.ndarray:
        return np.array(
            [
                [features.get(name, 0) for name in feature_names]
                for features in map(plain_features, texts)
            ]
        )

    pairs = [
        pair
        for text, _ in examples
        for pair in generate_counterfactual_pairs(text, IDENTITY_TERMS, 4)
    ]
    pairs += [
        pair
        for text, toxic in examples
        for pair in generate_mention_pairs(text, toxic, IDENTITY_TERMS, 4)
    ]
    texts, toxic = zip(*examples, ("", 0))
    feature_matrix = vectorise(texts)
    pair_diffs = vectorise(a for a, _ in pairs) - vectorise(b for _, b in pairs)
    prior_scales = np.append(
        [evidence[name] / toxicity.FIRM_EVIDENCE for name in feature_names],
        toxicity.BIAS_PRIOR_SCALE,
    )

    def compute_loss(params: np.ndarray) -> float:
        logits = feature_matrix @ params[:-1] + params[-1]
        penalty = 2 * 10 * np.log(np.cosh(pair_diffs @ params[:-1] / 2)).sum()
        prior = ((params / prior_scales) ** 2).sum() / 2
        return (np.logaddexp(0, logits) - logits * toxic).sum() + penalty + prior

    params = np.append(model.weights, model.bias)
    steps = np.vstack([np.eye(len(params)), -np.eye(len(params))]) / 20
    assert (
        min(
            compute_loss(perturbed)
            for perturbed in params + steps
            if perturbed[:-1].min() >= 0
        )
        > compute_loss(params) - 0.01
    )
    assert model.pairs == len(pairs)
    expected_scores = 1 / (1 + np.exp(-feature_matrix @ model.weights - model.bias))
    assert np.allclose(model.scores(pa.array(texts)), expected_scores)


def test_fit_converges_on_separable_data_with_weak_priors():
    """The first ten features determine the label; the rest are only correlated with it."""
    rng = np.random.default_rng(4)
    labels = (rng.random(4000) < 0.1).astype(float)
    features = rng.poisson(
        rng.lognormal(-2, 1, (4000, 1)) * (1 + labels[:, None]), (4000, 300)
    )
    features[:, :10] = labels[:, None] * np.eye(10)[rng.integers(10, size=4000)]
    features, evaluated_params = (
        np.hstack([np.log2(1 + features), np.ones((4000, 1))]),
        [],
    )
    prior_scales = np.hstack(
        [np.full(10, 300), rng.lognormal(0, 1.5, 290), toxicity.BIAS_PRIOR_SCALE]
    )

    def evaluate(params: np.ndarray) -> LossEvaluation:
        evaluated_params.append(params)
        logits = features @ params
        probs = np.exp(-np.logaddexp(0, -logits))
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + sum(
            (params / prior_scales) ** 2
        ) / 2
        gradient = (probs - labels) @ features + params / prior_scales**2
        return LossEvaluation(
            loss, gradient, probs * (1 - probs) @ features**2 + prior_scales**-2
        )

    solution = minimise(evaluate, lower_bounds := np.append(np.zeros(300), -np.inf))
    loss, gradient, _ = evaluate(solution)
    assert len(evaluated_params) < MAX_STEPS and loss < 0.1
    assert np.abs(np.maximum(solution - gradient, lower_bounds) - solution).max() < 0.01


def test_data_collected_to_driver_does_not_grow_with_text_length(spark, monkeypatch):
    df_class = type(spark.range(0))
    max_collected_bytes = Counter()

    def track_result_size(action):
        def wrapper(df):
            result = action(df)
            max_collected_bytes[num_sentences] = max(
                max_collected_bytes[num_sentences], len(pickle.dumps(result))
            )
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(df_class, name, track_result_size(getattr(df_class, name)))
    labels = spark.createDataFrame([(n, n % 2) for n in range(30)], LABEL_SCHEMA)
    pair_counts = []
    for num_sentences in (50, 2000):
        # Synthetic test data.
        rows = [
            (n, f"A man is {'an idiot' if n % 2 else 'here'}. " * num_sentences)
            for n in range(30)
        ]
        model = toxicity.train_classifier(
            create_documents_df(spark, rows), labels, max_examples=8
        )
        pair_counts.append(model.pairs)
    assert pair_counts[1] - pair_counts[0] == 8 * toxicity.NUM_SWAPS * (2000 - 50)
    assert max_collected_bytes[2000] == max_collected_bytes[50] < 2000


def test_counterfactual_pairs_differ_only_in_identity_terms():
    pairs = list(
        generate_counterfactual_pairs(
            "It rains. The Hindu temple is open!", IDENTITY_TERMS, 3
        )
    )
    assert len(pairs) == 3
    for sentence, counterfactual in pairs:
        word_pairs = zip(sentence.split(), counterfactual.split(), strict=True)
        (old, new), *other_diffs = [(old, new) for old, new in word_pairs if old != new]
        assert (old, other_diffs) == ("hindu", []) and new in IDENTITY_TERMS[0]


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    neutral_text = "the weather is mild today " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, neutral_text),
        (4, neutral_text + "idiot"),
        (None, "moron"),
    ]
    rows += [(5, "hi"), (5, "hi")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scores = to_sorted_tuples(toxicity.score_toxicity(docs, model), "doc_id", "score")
    assert [score >= toxicity.THRESHOLD for _, score in scores] == [1, 0, 0, 0, 1, 0, 0]
    assert 0 < scores[1][1] == scores[2][1] == min(score for _, score in scores)
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and to_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(1,), (2,), (3,), (5,), (5,)]


def test_model_trained_without_labels_flags_nothing(spark):
    empty_df = create_documents_df(spark, [])
    model = toxicity.train_classifier(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert model.scores(pa.array(["idiot"]))[0] < toxicity.THRESHOLD
    assert toxicity.score_toxicity(empty_df, model).count() == 0
