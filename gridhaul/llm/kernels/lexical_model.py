"""Logistic regression on word, prefix and suffix features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridhaul.llm.kernels.arrays import Ragged, run_starts, split_words

# Prefixes and suffixes of these lengths let the model generalise to unseen word forms.
PREFIX_LENGTHS, SUFFIX_LENGTHS = (4, 5, 6), (5,)


class Sparse(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], num_rows)

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values)


def count_features(
    texts: pa.Array, features: pa.Array | None = None
) -> tuple[pa.Array, Sparse]:
    """Return the feature names and their counts per text. `features` defaults to all observed ones.

    A word is a lowercased run of letters and digits. Affixes are named ``prefix-`` and ``-suffix``.
    """
    tokens, token_codes = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"[^\pL\pM\pN]+", " "
    )
    words, word_codes = split_words(normalised.cast(pa.string()))
    prefixes = [
        (pc.utf8_slice_codeunits(words, 0, length), "") for length in PREFIX_LENGTHS
    ]
    suffixes = [
        ("", pc.utf8_slice_codeunits(words, -length)) for length in SUFFIX_LENGTHS
    ]
    affixes = [
        pc.binary_join_element_wise(*parts, "-") for parts in prefixes + suffixes
    ]
    names = pa.concat_arrays([words, *affixes])
    features = names.unique() if features is None else features

    feature_ids = (
        pc.index_in(names, features)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(affixes) + 1, -1)
        .T
    )
    lengths = pc.utf8_length(words).to_numpy()
    is_long_enough = lengths[:, None] >= (0, *PREFIX_LENGTHS, *SUFFIX_LENGTHS)
    word_features = Ragged(
        feature_ids.ravel(), np.arange(len(words) + 1) * (len(affixes) + 1)
    )
    word_features = word_features.where(((feature_ids >= 0) & is_long_enough).ravel())
    text_features = word_features.spell(word_codes).spell(token_codes)
    coords = np.sort(text_features.owners << 32 | text_features.values)
    starts = np.flatnonzero(run_starts(coords))
    counts = np.diff(starts, append=len(coords))
    return features, Sparse(coords[starts] >> 32, coords[starts] & 0xFFFFFFFF, counts)


def feature_values(texts: pa.Array, features: pa.Array) -> Sparse:
    """Build the model's feature matrix, scaling each count to ``log2(1 + count)``."""
    counts = count_features(texts, features)[1]
    return counts._replace(values=np.log2(1 + counts.values))


def feature_deltas(pairs: Sequence[tuple[str, str]], features: pa.Array) -> Sparse:
    """Return one row per pair: the first text's `feature_values` minus the second's."""
    texts = pa.array([text for pair in pairs for text in pair], pa.string())
    rows, columns, values = feature_values(texts, features)
    coords, inverse = np.unique(rows // 2 << 32 | columns, return_inverse=True)
    deltas = np.bincount(inverse, np.where(rows % 2, -values, values))
    coords = coords[deltas != 0]
    deltas = deltas[deltas != 0]
    return Sparse(coords >> 32, coords & 0xFFFFFFFF, deltas)


@dataclass(frozen=True)
class LexicalModel:
    """Logistic model with non-negative weights, so benign text cannot mask toxic content.

    `pairs` is the number of counterfactual pairs used in training.
    """

    features: pa.Array
    weights: np.ndarray
    bias: float
    pairs: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        weighted_sums = feature_values(texts, self.features).times(
            self.weights, len(texts)
        )
        return _sigmoid(weighted_sums + self.bias)


def compute_loss_and_derivatives(
    batch: pa.RecordBatch, params: np.ndarray, fairness_weight: float
) -> np.ndarray:
    """Return the concatenated loss, gradient and Hessian diagonal at `params` (weights, then bias).

    Each row has sparse ``indices`` and ``values``, a ``label`` and a ``count``. A null label marks
    a counterfactual pair, which has no bias term and is trained towards a label of 0.5.
    """
    labels = batch["label"].fill_null(0.5).to_numpy()
    indices = batch["indices"]
    has_label = np.asarray(batch["label"].is_valid())
    design_matrix = Sparse(
        np.append(indices.value_parent_indices(), np.arange(len(batch))),
        np.append(indices.flatten(), np.full(len(batch), len(params) - 1)),
        np.append(batch["values"].flatten(), has_label),
    )
    row_weights = batch["count"].to_numpy() * np.where(
        has_label, 1, 2 * fairness_weight
    )
    probs = _sigmoid(logits := design_matrix.times(params, len(batch)))
    loss = row_weights @ (
        np.logaddexp(0, logits) - labels * logits - ~has_label * np.log(2)
    )
    gradient = design_matrix.transposed().times(
        row_weights * (probs - labels), len(params)
    )
    squares = design_matrix._replace(values=design_matrix.values**2).transposed()
    return np.hstack(
        [loss, gradient, squares.times(row_weights * probs * (1 - probs), len(params))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
