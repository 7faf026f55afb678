"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels exist only at the bag level. For the instances ``x`` of a bag::

    h = tanh(x E + e)                                 instance encodings
    a = softmax((tanh(h V) * sigmoid(h U)) w)         attention weights within the bag
    p = sigmoid((a h) c + b)                          probability of label 1
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_ADAM_DECAYS = (0.9, 0.999)


class Weights(NamedTuple):
    """Model parameters ``E``, ``e``, ``V``, ``U``, ``w``, ``c`` and ``b``, or their loss gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """Forward pass over a batch of bags concatenated in ``instances``. Bags must be non-empty."""

    def __init__(
        self, weights: Weights, instances: np.ndarray, bag_sizes: Sequence[int]
    ) -> None:
        self._weights = weights
        self._instances = instances
        self._bag = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        bag_offsets = np.cumsum(bag_sizes) - bag_sizes
        self._encoded = np.tanh(instances @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._encoded @ weights.content)
        self._gate = _sigmoid(self._encoded @ weights.gate)
        attn_logits = (self._content * self._gate) @ weights.attention
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_offsets)[self._bag]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, bag_offsets)[self._bag]
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_offsets
        )
        self.scores = _sigmoid(self._pooled @ weights.head + weights.head_bias)

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean log loss with respect to each parameter."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        error = (self.scores - labels) / len(labels)
        weighted_error = self.attention * error[self._bag]
        grad_attn_logits = weighted_error * (
            (encoded - self._pooled[self._bag]) @ weights.head
        )
        grad_product = np.outer(grad_attn_logits, weights.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (1 - encoded**2) * (
            np.outer(weighted_error, weights.head)
            + grad_content @ weights.content.T
            + grad_gate @ weights.gate.T
        )
        return Weights(
            encoder=self._instances.T @ grad_encoded,
            encoder_bias=grad_encoded.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=(content * gate).T @ grad_attn_logits,
            head=self._pooled.T @ error,
            head_bias=error.sum(keepdims=True),
        )


def initialize_weights(
    num_features: int, hidden_dim: int, rng: np.random.Generator
) -> Weights:
    """Return random weights with a zero-initialized head, so every bag initially scores 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    zeros = np.zeros(hidden_dim)
    return Weights(
        init_layer(num_features, hidden_dim),
        zeros,
        init_layer(hidden_dim, hidden_dim),
        init_layer(hidden_dim, hidden_dim),
        init_layer(hidden_dim),
        zeros,
        np.zeros(1),
    )


def train(
    weights: Weights,
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
    *,
    steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.01,
    weight_decay: float = 1e-4,
) -> Weights:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
    weights = Weights(*(param.copy() for param in weights))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in _ADAM_DECAYS
    )
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(bags), size=batch_size)
        batch = [bags[idx] for idx in batch_indices]
        grads = ForwardPass(
            weights, np.concatenate(batch), list(map(len, batch))
        ).gradient(labels[batch_indices])
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - beta2**step)
            / (1 - beta1**step)
        )
        for param, grad, exp_avg, exp_avg_sq in zip(
            weights, grads, first_moments, second_moments
        ):
            grad = grad + weight_decay * param
            exp_avg += (1 - beta1) * (grad - exp_avg)
            exp_avg_sq += (1 - beta2) * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return weights
