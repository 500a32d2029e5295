"""NumPy implementation of a small gated recurrent network, run on one padded batch at a time.

At each time step, an input-dependent gate interpolates between the hidden state and a candidate
state. A hidden layer then maps the state and input to a change from the previous temperature, so an
untrained network predicts the previous temperature. The weights are stored as one flat vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

INPUTS, STATE, HIDDEN = 5, 12, 16
LAYER_SHAPES = ((INPUTS, STATE), (INPUTS, STATE), (STATE + INPUTS, HIDDEN), (HIDDEN,))

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MEAN_KEPT, SQUARE_KEPT = 0.8, 0.99


class PackedSteps(NamedTuple):
    """A batch's samples with padding removed, in time-major order with the longest record first.

    ``links`` pairs each time step's slice with the slice for the same records at the previous step.
    """

    inputs: np.ndarray
    changes: np.ndarray
    links: list[tuple[slice, slice]]

    @classmethod
    def from_padded(
        cls,
        context: np.ndarray,
        duration: np.ndarray,
        temperature: np.ndarray,
        lengths: np.ndarray,
    ) -> PackedSteps:
        """Pack a batch's padded matrices. Time deltas are long-tailed, so tanh bounds them."""
        longest_first = np.argsort(-lengths, kind="stable")
        target_steps = np.arange(1, temperature.shape[1])
        step, rank = np.nonzero(target_steps[:, None] < lengths[longest_first])
        row = longest_first[rank]
        prev_temp = temperature[row, step]
        time_delta = np.tanh(duration[row, step + 1])
        offsets = np.concatenate([[0], np.bincount(step).cumsum()]).tolist()
        links = [
            (slice(start, end), slice(prev_start, prev_start + end - start))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]
        inputs = np.column_stack(
            [prev_temp, time_delta, context[row], np.ones(len(row))]
        )
        return cls(inputs, temperature[row, step + 1] - prev_temp, links)


def initial_weights(seed: int) -> list[float]:
    """Return random initial weights, with the output layer set to zero."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, shape[0] ** -0.5, shape).ravel() for shape in LAYER_SHAPES[:-1]
    ]
    return np.concatenate([*layers, np.zeros(HIDDEN)]).tolist()


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    parts = np.split(
        weights, np.cumsum([np.prod(shape) for shape in LAYER_SHAPES])[:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, LAYER_SHAPES)]


def _forward(weights: np.ndarray, steps: PackedSteps) -> tuple[np.ndarray, ...]:
    w_gate, w_candidate, w_hidden, w_output = _unpack_layers(weights)
    gate = 0.5 + 0.5 * np.tanh(steps.inputs @ w_gate - 0.5)
    first_step = slice(0, steps.links[0][0].start if steps.links else None)
    gate[first_step] = 1
    candidate = steps.inputs @ w_candidate
    state, forget_gate = gate * candidate, 1 - gate
    for current, previous in steps.links:
        state[current] += forget_gate[current] * state[previous]
    hidden_input = np.hstack([state, steps.inputs])
    hidden = np.tanh(hidden_input @ w_hidden)
    return hidden @ w_output - steps.changes, gate, candidate, hidden_input, hidden


def compute_errors(weights: np.ndarray, steps: PackedSteps) -> np.ndarray:
    """Return prediction minus target for each sample."""
    return _forward(weights, steps)[0]


def compute_errors_and_gradient(
    weights: np.ndarray, steps: PackedSteps
) -> tuple[np.ndarray, np.ndarray]:
    """Return the errors and the MSE gradient, using full backpropagation through time."""
    _, _, w_hidden, w_output = _unpack_layers(weights)
    errors, gate, candidate, hidden_input, hidden = _forward(weights, steps)
    grad_output = 2 * errors / len(errors)
    grad_hidden = np.outer(grad_output, w_output) * (1 - hidden**2)
    grad_state = grad_hidden @ w_hidden[:STATE].T
    forget_gate = 1 - gate
    for current, previous in reversed(steps.links):
        grad_state[previous] += forget_gate[current] * grad_state[current]
    grad_gate = grad_state * 2 * gate * (candidate - hidden_input[:, :STATE])
    layer_grads = [
        steps.inputs.T @ grad_gate,
        steps.inputs.T @ (grad_state * gate),
        hidden_input.T @ grad_hidden,
        hidden.T @ grad_output,
    ]
    return errors, np.concatenate([grad.ravel() for grad in layer_grads])


@dataclass
class Adam:
    """Adam optimizer whose state covers one worker for one round."""

    rate: float
    count: int = 0
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the weights."""
        self.count += 1
        self.mean = MEAN_KEPT * self.mean + (1 - MEAN_KEPT) * gradient
        self.square = SQUARE_KEPT * self.square + (1 - SQUARE_KEPT) * gradient**2
        corrected_mean = self.mean / (1 - MEAN_KEPT**self.count)
        corrected_rms = np.sqrt(self.square / (1 - SQUARE_KEPT**self.count)) + 1e-8
        return self.rate * corrected_mean / corrected_rms
