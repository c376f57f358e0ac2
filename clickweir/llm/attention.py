"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, 2018), with gradients and training.

An instance ``x`` is encoded as ``h = tanh(x E + e)``. Its attention is the softmax, within its bag, of
``(tanh(h V) * sigmoid(h U)) w``. A bag's probability is ``sigmoid(z c + b)``, with ``z`` the weighted sum of ``h``.
"""

from typing import NamedTuple

import numpy as np

from clickweir.llm.arrays import sizes_to_offsets, offsets_to_segment_ids

HIDDEN_UNITS = 32
GATE_UNITS = 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    salience: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray


class Activations(NamedTuple):
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(num_features: int) -> Weights:
    """Initialize random weights with a fixed seed. The classifier starts at zero, so every bag has probability 0.5."""
    rng = np.random.default_rng(0)

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    encoder = init_layer(num_features, HIDDEN_UNITS), np.zeros(HIDDEN_UNITS)
    attention = (
        init_layer(HIDDEN_UNITS, GATE_UNITS),
        init_layer(HIDDEN_UNITS, GATE_UNITS),
        init_layer(GATE_UNITS),
    )
    return Weights(*encoder, *attention, np.zeros(HIDDEN_UNITS), np.zeros(1))


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Run the forward pass on the bags delimited by ``offsets``. Bags must be non-empty."""
    starts = offsets[:-1]
    bag_ids = offsets_to_segment_ids(offsets)
    encoded = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    signal = np.tanh(encoded @ weights.signal)
    gate = _sigmoid(encoded @ weights.gate)
    scores = (signal * gate) @ weights.salience
    attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return Activations(
        encoded,
        signal,
        gate,
        attention,
        pooled,
        _sigmoid(pooled @ weights.classifier + weights.bias),
    )


def compute_gradient(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean bag-level cross-entropy loss with respect to the weights."""
    encoded, signal, gate, attention, pooled, probability = forward(
        weights, instances, offsets
    )
    bag_ids = offsets_to_segment_ids(offsets)
    error = (probability - labels) / len(labels)
    weighted_error = error[bag_ids] * attention
    d_scores = weighted_error * ((encoded - pooled[bag_ids]) @ weights.classifier)
    d_gated = np.outer(d_scores, weights.salience)
    d_signal = d_gated * gate * (1 - signal**2)
    d_gate = d_gated * signal * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_error, weights.classifier)
        + d_signal @ weights.signal.T
        + d_gate @ weights.gate.T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return Weights(
        encoder=instances.T @ d_preactivation,
        encoder_bias=d_preactivation.sum(axis=0),
        signal=encoded.T @ d_signal,
        gate=encoded.T @ d_gate,
        salience=d_scores @ (signal * gate),
        classifier=error @ pooled,
        bias=error.sum(keepdims=True),
    )


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int) -> Weights:
    """Fit the weights to one or more labelled bags using Adam with linear learning rate decay to zero."""
    weights = init_weights(bags[0].shape[1])
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = rng.integers(len(bags), size=BAGS_PER_STEP)
        batch = [bags[i] for i in indices]
        grads = compute_gradient(
            weights,
            np.concatenate(batch),
            sizes_to_offsets([len(bag) for bag in batch]),
            labels[indices],
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            grad += WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
