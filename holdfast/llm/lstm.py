"""A bidirectional LSTM in NumPy for binary sequence labelling.

Variable-length sequences are concatenated in one matrix and packed by time step, longest first.
Each step is then one matrix product over the active sequences, and no padding is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from holdfast.llm.tasks import offsets, concat_ranges, sigmoid

LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02
BATCH_SEQUENCES = 32


class _ForwardCache(NamedTuple):
    """Values cached by the forward pass. Axis 0 of the recurrent arrays is the direction."""

    order: np.ndarray
    steps: list[tuple[int, int]]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


class BiLstm:
    """A dense layer feeding forward and backward LSTMs, with a logistic output over all three."""

    def __init__(
        self, features: int, rng: np.random.Generator, width: int = 48, memory: int = 16
    ):
        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)

        self.memory = memory
        self.weights = {
            "embed": init_weights(features, features, width),
            "embed_bias": np.zeros(width, np.float32),
            "input": init_weights(width, 2, width, 4 * memory),
            "recurrent": init_weights(memory, 2, memory, 4 * memory),
            "gate_bias": np.zeros((2, 1, 4 * memory), np.float32),
            "context": init_weights(memory, 2, memory, 1),
            "direct": init_weights(width, width),
            "bias": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class at each time step."""
        return self._forward(inputs, lengths).logits

    def fit(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with AdamW on random mini-batches, with learning rate warmup and linear decay."""
        starts = offsets(lengths)
        first_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(lengths), size=BATCH_SEQUENCES)
            rows = concat_ranges(starts[batch], lengths[batch])
            learning_rate = LEARNING_RATE * min(step / 20, 1 - step / (n_steps + 1))
            gradients = self.gradients(inputs[rows], labels[rows], lengths[batch])
            for name, gradient in gradients.items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (
                    gradient * gradient - second_moments[name]
                )
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                update = first_moments[name] / (1 - 0.9**step) / denominator
                self.weights[name] -= learning_rate * (
                    update + WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self.weights
        cache = self._forward(inputs, lengths)
        d_logits = (sigmoid(cache.logits) - labels) / len(labels)
        d_outputs = d_logits[cache.order][:, :, None]
        d_hidden = d_outputs * weights["context"].mT
        d_cells = np.zeros_like(cache.cells)
        d_gates = np.empty_like(cache.gates)
        previous_hidden = np.zeros_like(cache.hidden)
        for t in reversed(range(len(cache.steps))):
            start, end = cache.steps[t]
            current = np.s_[:, start:end]
            previous = np.s_[
                :, cache.steps[t - 1][0] : cache.steps[t - 1][0] + end - start
            ]
            input_gate, forget_gate, output_gate, candidate = self._split(
                cache.gates[current]
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = self._split(
                d_gates[current]
            )
            tanh_cell = np.tanh(cache.cells[current])
            d_cell = d_cells[current] + d_hidden[current] * output_gate * (
                1 - tanh_cell * tanh_cell
            )
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_forget_gate[:] = (
                d_cell * cache.cells[previous] * forget_gate * (1 - forget_gate)
                if t
                else 0
            )
            d_output_gate[:] = (
                d_hidden[current] * tanh_cell * output_gate * (1 - output_gate)
            )
            d_candidate[:] = d_cell * input_gate * (1 - candidate * candidate)
            if t:
                d_cells[previous] = d_cell * forget_gate
                d_hidden[previous] += d_gates[current] @ weights["recurrent"].mT
                previous_hidden[current] = cache.hidden[previous]

        d_embedded = np.outer(d_logits, weights["direct"])
        for row_indices, gradient in zip(
            cache.order, d_gates @ weights["input"].mT, strict=True
        ):
            d_embedded[row_indices] += gradient
        d_embedded *= cache.embedded > 0
        return {
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": cache.embedded[cache.order].mT @ d_gates,
            "recurrent": previous_hidden.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "context": cache.hidden.mT @ d_outputs,
            "direct": d_logits @ cache.embedded,
            "bias": d_logits.sum(keepdims=True),
        }

    def _split(self, gates: np.ndarray) -> Sequence[np.ndarray]:
        return [
            gates[..., gate * self.memory : (gate + 1) * self.memory]
            for gate in range(4)
        ]

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        weights, (order, steps) = self.weights, _pack_sequences(lengths)
        embedded = np.maximum(inputs @ weights["embed"] + weights["embed_bias"], 0)
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        cells, hidden = np.zeros((2, 2, len(inputs), self.memory), gates.dtype)
        cell_state = hidden_state = np.zeros(
            (2, len(lengths), self.memory), gates.dtype
        )
        for start, end in steps:
            step_gates = gates[:, start:end]
            n_active = end - start
            step_gates += hidden_state[:, :n_active] @ weights["recurrent"]
            input_gate, forget_gate, output_gate, candidate = self._split(step_gates)
            step_gates[..., : 3 * self.memory] = sigmoid(
                step_gates[..., : 3 * self.memory]
            )
            np.tanh(candidate, out=candidate)
            cells[:, start:end] = cell_state = (
                forget_gate * cell_state[:, :n_active] + input_gate * candidate
            )
            hidden[:, start:end] = hidden_state = output_gate * np.tanh(cell_state)

        logits = embedded @ weights["direct"] + weights["bias"]
        for row_indices, context in zip(
            order, hidden @ weights["context"], strict=True
        ):
            logits[row_indices] += context[:, 0]
        return _ForwardCache(order, steps, embedded, gates, cells, hidden, logits)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the packed row order for each direction and the index range of each time step."""
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    sequence_lengths = np.repeat(lengths, lengths)
    forward_order = np.lexsort((-sequence_lengths, time_steps))
    reversed_indices = (
        np.arange(len(time_steps)) + sequence_lengths - 1 - 2 * time_steps
    )
    steps = list(pairwise(offsets(np.bincount(time_steps)).tolist()))
    return np.stack([forward_order, reversed_indices[forward_order]]), steps
