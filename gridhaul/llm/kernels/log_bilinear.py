"""Log-bilinear language model with a fixed vocabulary and a two-token context.

Context embeddings are multiplied by their position matrices and summed into a predicted vector.
Its dot product with a token's output embedding is the token's logit, or *lift*: the log ratio of
its probability in this context to its unigram probability. Noise-contrastive estimation (NCE) with
unigram noise learns these logits without summing over the vocabulary.
"""

from dataclasses import dataclass

import numpy as np

from gridhaul.llm.kernels.arrays import Ragged

CONTEXT_SIZE = 2
# Each minibatch has GROUPS groups of GROUP examples; each group shares NOISE noise samples.
GROUPS, GROUP, NOISE = 32, 64, 12
# Logits are clipped per position so that sums of their exponentials cannot overflow.
MAX_LOGIT = 30.0


def trigrams(texts: Ragged, start_token: int) -> np.ndarray:
    """Return the trigram ending at each token, left-padding each text with `start_token`."""
    indices = np.arange(len(texts.values)) + CONTEXT_SIZE * (texts.owners + 1)
    padded = np.full(
        len(texts.values) + CONTEXT_SIZE * len(texts.lengths), start_token, np.int32
    )
    padded[indices] = texts.values
    return np.stack(
        [padded[indices - lag] for lag in range(CONTEXT_SIZE, -1, -1)], axis=1
    )


@dataclass(frozen=True)
class LogBilinear:
    """Model whose `parameters` stack the input embeddings, output embeddings and position matrices."""

    shares: np.ndarray
    parameters: np.ndarray

    @staticmethod
    def untrained(unigram_probs: np.ndarray, dimensions: int) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution regardless of context."""
        inputs = np.random.default_rng(0).normal(
            0, 0.1, (len(unigram_probs), dimensions)
        )
        blocks = [inputs, np.zeros_like(inputs), *[np.eye(dimensions)] * CONTEXT_SIZE]
        return LogBilinear(unigram_probs, np.vstack(blocks).astype(np.float32))

    def parts(self, stacked: np.ndarray) -> list[np.ndarray]:
        return np.split(stacked, [len(self.shares), 2 * len(self.shares)])

    def trained(
        self, examples: np.ndarray, learning_rate: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Run one epoch of AdaGrad over shuffled trigrams and return the updated parameters."""
        # An unpickled array has its own copy of the dtype, which makes `np.add.at` much slower.
        parameters = self.parameters.view(np.float32).copy()
        squared_grad_sum = np.ones_like(parameters)
        # Every example updates the position matrices, so they use a lower learning rate.
        learning_rates = np.full((len(parameters), 1), learning_rate, np.float32)
        self.parts(learning_rates)[2][:] = learning_rate / 10
        num_groups = -(-len(examples) // GROUP)
        order = np.resize(rng.permutation(len(examples)), (num_groups, GROUP))
        noise = rng.choice(len(self.shares), (num_groups, NOISE), p=self.shares)
        for start in range(0, num_groups, GROUPS):
            batch = slice(start, start + GROUPS)
            gradient = self.slope(
                parameters, examples.take(order[batch].ravel(), 0), noise[batch]
            )
            squared_grad_sum += gradient * gradient
            parameters += learning_rates * gradient / np.sqrt(squared_grad_sum)
        return parameters

    def normaliser(self) -> "Normalised":
        """Precompute the normalising constants for all contexts.

        A logit is a sum over the two positions, so its exponential is a product. The vocabulary
        sums for all pairs of context tokens therefore reduce to one matrix multiplication.
        """
        inputs, outputs, positions = self.parts(self.parameters)
        far_logits, near_logits = (
            np.clip(inputs @ matrix @ outputs.T, -MAX_LOGIT, MAX_LOGIT)
            for matrix in np.split(positions, CONTEXT_SIZE)
        )
        totals = (np.exp(far_logits) * self.shares.astype(np.float32)) @ np.exp(
            near_logits
        ).T
        return Normalised(far_logits, near_logits, np.log(totals))

    def slope(
        self, parameters: np.ndarray, batch: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient, contrasting each target with its group's noise."""
        inputs, outputs, positions = self.parts(parameters)
        dimensions = parameters.shape[1]
        noise_log_odds = np.float32(np.log(NOISE))
        contexts = inputs.take(batch[:, :CONTEXT_SIZE], 0).reshape(len(batch), -1)
        predicted = contexts @ positions
        grouped = predicted.reshape(len(noise), GROUP, dimensions)
        positives = outputs.take(batch[:, CONTEXT_SIZE], 0)
        negatives = outputs.take(noise, 0)
        grad_pos = _sigmoid(
            noise_log_odds - np.einsum("ij,ij->i", predicted, positives)
        )[:, None]
        grad_neg = -_sigmoid(grouped @ negatives.transpose(0, 2, 1) - noise_log_odds)
        grad_predicted = grad_pos * positives + (grad_neg @ negatives).reshape(
            -1, dimensions
        )

        gradient = np.zeros_like(parameters)
        grad_inputs, grad_outputs, grad_positions = self.parts(gradient)
        _scatter_add_rows(
            grad_inputs, batch[:, :CONTEXT_SIZE], grad_predicted @ positions.T
        )
        _scatter_add_rows(grad_outputs, batch[:, CONTEXT_SIZE], grad_pos * predicted)
        _scatter_add_rows(grad_outputs, noise, grad_neg.transpose(0, 2, 1) @ grouped)
        grad_positions += contexts.T @ grad_predicted
        return gradient


@dataclass(frozen=True)
class Normalised:
    """Logits by (context token, target token) for both positions, and log normalisers by context."""

    far: np.ndarray
    near: np.ndarray
    log_totals: np.ndarray

    def lifts(self, examples: np.ndarray) -> np.ndarray:
        """Return ``ln(P(token | context) / P(token))`` for each trigram."""
        second_last, last, token = examples.T
        logits = self.far[second_last, token] + self.near[last, token]
        return logits - self.log_totals[second_last, last]


def _scatter_add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    indices = rows.astype(np.intp).reshape(-1, 1) * target.shape[1] + np.arange(
        target.shape[1]
    )
    np.add.at(target.reshape(-1), indices.ravel(), values.ravel())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (np.tanh(logits / 2) + 1) / 2
