"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance x of a bag is embedded as h = tanh(Ex). Its attention weight is the softmax over the bag of
w'(tanh(Vh) * sigmoid(Uh)), and the bag's probability is sigmoid(c'z) for the weighted mean z of the embeddings.
Every layer except the attention layer has a bias, stored as the last row of its weight matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cabstand.llm.words import lengths_to_offsets

_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 2e-4


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two are per bag."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Model parameters. Bags are passed as consecutive rows of `instances`, with `bag_sizes` of at least 1."""

    embed: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    classify: np.ndarray

    @classmethod
    def untrained(
        cls, input_dim: int, hidden_dim: int = 16, attn_dim: int = 8, seed: int = 0
    ) -> GatedAttention:
        """Return a randomly initialized model that scores every bag 0.5."""
        rng = np.random.default_rng(seed)
        shapes = (
            (input_dim + 1, hidden_dim),
            (hidden_dim + 1, attn_dim),
            (hidden_dim + 1, attn_dim),
            (attn_dim,),
        )
        return cls(
            *(rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes),
            np.zeros(hidden_dim + 1),
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        offsets = lengths_to_offsets(bag_sizes)[:-1]
        embedded = np.tanh(_affine(instances, self.embed))
        content = np.tanh(_affine(embedded, self.content))
        gate = _sigmoid(_affine(embedded, self.gate))
        logits = (content * gate) @ self.attend
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets), bag_sizes)
        )
        weights = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, offsets), bag_sizes
        )
        pooled = np.add.reduceat(weights[:, None] * embedded, offsets)
        return Activations(
            embedded,
            content,
            gate,
            weights,
            pooled,
            _sigmoid(_affine(pooled, self.classify)),
        )

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the mean bag cross-entropy with respect to each parameter."""
        acts = self.forward(instances, bag_sizes)
        d_output = (acts.scores - labels) / len(labels)
        weighted_error = np.repeat(d_output, bag_sizes) * acts.weights
        clf_weights = self.classify[:-1]
        d_logits = weighted_error * (
            acts.embedded @ clf_weights
            - np.repeat(acts.pooled @ clf_weights, bag_sizes)
        )
        d_content = np.outer(d_logits, self.attend) * acts.gate * (1 - acts.content**2)
        d_gate = (
            np.outer(d_logits, self.attend) * acts.content * acts.gate * (1 - acts.gate)
        )
        d_embedded = (
            np.outer(weighted_error, clf_weights)
            + d_content @ self.content[:-1].T
            + d_gate @ self.gate[:-1].T
        )
        return GatedAttention(
            _affine_gradient(instances, d_embedded * (1 - acts.embedded**2)),
            _affine_gradient(acts.embedded, d_content),
            _affine_gradient(acts.embedded, d_gate),
            (acts.content * acts.gate).T @ d_logits,
            _affine_gradient(acts.pooled, d_output),
        )

    def trained(
        self,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        num_steps: int,
        seed: int = 0,
    ) -> GatedAttention:
        """Return the model after `num_steps` Adam updates on random mini-batches, with linear learning rate decay."""
        rng, model = np.random.default_rng(seed), self
        first_moments, second_moments = [0.0] * len(self), [0.0] * len(self)
        for step in range(1, num_steps + 1 if bags else 0):
            batch_indices = rng.choice(
                len(bags), min(_BATCH_SIZE, len(bags)), replace=False
            )
            batch = [bags[index] for index in batch_indices]
            loss_grads = model.gradient(
                np.vstack(batch),
                np.array([len(bag) for bag in batch]),
                labels[batch_indices],
            )
            grads = [
                grad + _WEIGHT_DECAY * param for grad, param in zip(loss_grads, model)
            ]
            first_moments = [
                0.9 * m + 0.1 * grad for m, grad in zip(first_moments, grads)
            ]
            second_moments = [
                0.99 * v + 0.01 * grad**2 for v, grad in zip(second_moments, grads)
            ]
            step_size = (
                _LEARNING_RATE
                * (1 - step / (num_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            updates = (
                step_size * m / (np.sqrt(v) + 1e-8)
                for m, v in zip(first_moments, second_moments)
            )
            model = GatedAttention(
                *(param - update for param, update in zip(model, updates))
            )
        return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _affine(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _affine_gradient(inputs: np.ndarray, d_output: np.ndarray) -> np.ndarray:
    return np.concatenate([inputs.T @ d_output, [d_output.sum(axis=0)]])
