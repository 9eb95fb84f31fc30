"""A bidirectional gated recurrent unit (GRU) network that classifies each byte in fixed-width windows."""

from typing import NamedTuple

import numpy as np

PAD = 0xFF
"""Padding byte for positions past the end of a text. It never occurs in valid UTF-8."""


class Weights(NamedTuple):
    """GRU parameters. Axes: direction (2), gate (reset, update, candidate), byte value, hidden unit and class."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


def init_weights(hidden_size: int, n_classes: int, rng: np.random.Generator) -> Weights:
    return Weights(
        rng.normal(0, 0.3, (2, 3, 256, hidden_size)).astype(np.float32),
        rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        ).astype(np.float32),
        rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_classes, hidden_size)).astype(
            np.float32
        ),
        np.zeros(n_classes, np.float32),
    )


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (class, position, window) for bytes of shape (position, window)."""
    states = [
        _forward_pass(weights, direction, _orient_sequence(windows, direction))
        for direction in range(2)
    ]
    return _compute_probabilities(weights, states)


def loss_and_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradient, using backpropagation through time.

    Each non-padding position is scored against its window's label.
    """
    tapes = ([], [])
    states = [
        _forward_pass(
            weights, direction, _orient_sequence(windows, direction), tapes[direction]
        )
        for direction in range(2)
    ]
    errors = _compute_probabilities(weights, states)
    position_weights = (windows != PAD).astype(errors.dtype)
    position_weights /= max(position_weights.sum(), 1)
    window_indices = np.arange(len(labels))
    loss = -float(
        (np.log(errors[labels, :, window_indices] + 1e-12) * position_weights.T).sum()
    )
    errors[labels, :, window_indices] -= 1
    errors = np.moveaxis(errors * position_weights, 0, -1)

    gradient = Weights(*map(np.zeros_like, weights))
    gradient.bias[:] = errors.sum(axis=(0, 1))
    for direction in range(2):
        grad_logits = _orient_sequence(errors, direction)
        gradient.readout[direction] = np.tensordot(
            grad_logits, states[direction][1:], [(0, 1), (0, 1)]
        )
        grad_outputs = grad_logits @ weights.readout[direction]
        grad_gates, gradient.recurrent[direction] = _backward_pass(
            weights.recurrent[direction],
            states[direction],
            tapes[direction],
            grad_outputs,
        )
        unique_bytes, byte_indices = np.unique(
            _orient_sequence(windows, direction).ravel(), return_inverse=True
        )
        one_hot = (np.arange(len(unique_bytes))[:, None] == byte_indices).astype(
            errors.dtype
        )
        gradient.inputs[direction][:, unique_bytes] = one_hot @ grad_gates.reshape(
            3, len(byte_indices), -1
        )
    return loss, gradient


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    hidden_size: int,
    steps: int,
    batch_size: int = 64,
) -> Weights:
    """Train with Adam, learning rate decay and class-balanced sampling. Results are deterministic."""
    rng = np.random.default_rng(0)
    weights = init_weights(hidden_size, n_classes, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    for step, batch_indices in enumerate(
        rng.choice(
            len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
        ),
        start=1,
    ):
        _, gradient = loss_and_gradient(
            weights, windows[:, batch_indices], labels[batch_indices]
        )
        clip_scale = 1 / max(
            1.0, np.sqrt(sum(float((grad**2).sum()) for grad in gradient))
        )
        learning_rate = 0.03 * min(1.0, 2 * (1 - (step - 1) / steps))
        for param, grad, first_moment, second_moment in zip(
            weights, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad * clip_scale - first_moment)
            second_moment += 0.01 * ((grad * clip_scale) ** 2 - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return weights


def _orient_sequence(sequence: np.ndarray, direction: int) -> np.ndarray:
    return sequence[::-1] if direction else sequence


def _forward_pass(
    weights: Weights, direction: int, windows: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return one direction's initial hidden state and its state after each byte.

    If given, ``tape`` collects the activations needed for the backward pass.
    """
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    states = np.empty(
        (len(windows) + 1, windows.shape[1], recurrent.shape[-1]), recurrent.dtype
    )
    states[0] = 0
    for byte_values, state, next_state in zip(windows, states, states[1:]):
        gates = inputs.take(byte_values, axis=1)
        hidden_proj = state @ recurrent
        sigmoid_gates, (reset, update, candidate) = gates[:2], gates
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster in NumPy.
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=next_state)
        next_state *= update
        next_state += state
        if tape is not None:
            tape.append((reset, update, candidate, hidden_proj[2]))
    return states


def _compute_probabilities(weights: Weights, states: list[np.ndarray]) -> np.ndarray:
    forward, backward = (
        np.tensordot(weights.readout[direction], states[direction][1:], [1, 2])
        for direction in range(2)
    )
    scores = forward + backward[:, ::-1]
    scores += weights.bias[:, None, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _backward_pass(
    recurrent: np.ndarray, states: np.ndarray, tape: list, grad_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate one direction, returning gradients for each step's gate inputs and for the recurrent weights."""
    grad_gates = np.empty((3, *grad_outputs.shape), recurrent.dtype)
    grad_recurrent = np.zeros_like(recurrent)
    transposed = recurrent.transpose(0, 2, 1).copy()
    grad_next = 0
    for step, (reset, update, candidate, hidden_proj) in reversed(
        list(enumerate(tape))
    ):
        grad_state = grad_next + grad_outputs[step]
        grad_candidate = grad_state * update
        grad_gates[2, step] = grad_candidate * (1 - candidate**2)
        grad_gates[1, step] = (
            grad_candidate * (candidate - states[step]) * 2 * (1 - update)
        )
        grad_gates[0, step] = (
            grad_gates[2, step] * hidden_proj * 2 * reset * (1 - reset)
        )
        grad_hidden_proj = grad_gates[:, step].copy()
        grad_hidden_proj[2] *= reset
        grad_recurrent += states[step].T @ grad_hidden_proj
        grad_next = (
            grad_state - grad_candidate + (grad_hidden_proj @ transposed).sum(axis=0)
        )
    return grad_gates, grad_recurrent
