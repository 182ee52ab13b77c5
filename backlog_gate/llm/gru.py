"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

It predicts the next symbol's class, then the symbol within that class. ``END_SYMBOL`` terminates a
sequence, serves as the first input of the next one, and resets the hidden state.
"""

from collections.abc import Iterable
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from backlog_gate.llm.batches import sizes_to_offsets, time_major_order

END_SYMBOL = 0

_MAX_PARALLEL_SEQUENCES = 1024
# Short streams use a smaller batch size so that they still produce this many updates.
_MIN_UPDATES = 128
_SCORED_AT_ONCE = 1 << 15
# Hidden states per softmax chunk, sized so that the logits fit in a CPU core's cache.
_SOFTMAX_ROWS = 1 << 10
# Hidden states lie in [-1, 1], and the output weights are clipped so that no logit differs from
# its bias by more than this. The softmax therefore needs no overflow guard.
_MAX_LOGIT_RANGE = 64


class Layers(NamedTuple):
    """Per-layer views of a flat parameter vector. The gate order is update, reset, candidate.

    ``output`` has a row for each symbol and then one for each class; its last column is the bias.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray


class Network:
    """A GRU with all weights in one ``vector``. Class ``c`` starts at symbol ``class_bounds[c]``."""

    def __init__(
        self, class_bounds: np.ndarray, width: int, vector: np.ndarray
    ) -> None:
        self.class_bounds = class_bounds
        self.width = width
        self.vector = vector
        class_sizes = np.diff(class_bounds)
        self._class_of = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, width: int, classes: int) -> "Network":
        """Initialise a network to the unigram distribution of ``counts``, which must be positive."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        class_starts = np.searchsorted(
            cumulative_mass, np.arange(classes) * cumulative_mass[-1] / classes
        )
        bounds = np.unique(np.append(class_starts, len(counts)))
        num_params = sum(map(prod, _layer_shapes(bounds, width)))
        network = cls(bounds, width, np.zeros(num_params, np.float32))

        layers = network.layers(network.vector)
        rng = np.random.default_rng(0)
        layers.embedding[:] = rng.normal(0, 0.3, layers.embedding.shape)
        for weights in (layers.from_input, layers.from_state):
            weights[:] = rng.normal(0, 0.5 / np.sqrt(width), weights.shape)
        # Spread the update gate biases so that initial memory ranges from one word to a few dozen.
        layers.gate_bias[0] = np.linspace(-1, 3, width)
        layers.output[:, -1] = np.log(
            np.append(counts, np.add.reduceat(counts, bounds[:-1]))
        )
        return network

    def with_vector(self, vector: np.ndarray) -> "Network":
        return Network(self.class_bounds, self.width, vector)

    def layers(self, vector: np.ndarray) -> Layers:
        shapes = _layer_shapes(self.class_bounds, self.width)
        parts = np.split(vector, np.cumsum(list(map(prod, shapes))))
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol in a batch of concatenated sequences.

        Sequences are processed together in time-major windows, and each carries its hidden state
        through to its ``END_SYMBOL``.
        """
        layers = self.layers(self.vector)
        projections = _input_projections(layers)
        order, offsets = time_major_order(lengths)
        inputs = np.roll(symbols, 1)[order]
        targets = symbols[order]
        state = np.zeros((len(lengths), self.width), self.vector.dtype)
        log_probs = np.empty(len(symbols), self.vector.dtype)
        window_bounds = np.unique(
            np.searchsorted(
                offsets, [*range(0, offsets[-1], _SCORED_AT_ONCE), offsets[-1]]
            )
        )
        for start_step, stop_step in pairwise(window_bounds):
            window = slice(offsets[start_step], offsets[stop_step])
            states = []
            for start, stop in pairwise(offsets[start_step : stop_step + 1]):
                input_proj = projections.take(inputs[start:stop], axis=1)
                state = _step(layers, input_proj, state[: stop - start])[0]
                states.append(state)
            log_probs[order[window]] = self._predict(
                layers, np.concat(states), targets[window]
            )[0]
        return log_probs

    def train(
        self, streams: Iterable[np.ndarray], bptt_steps: int, learning_rate: float
    ) -> int:
        """Train on every symbol with truncated backpropagation and Adam; return the symbol count."""
        first_moment, second_moment = np.zeros((2, len(self.vector)), self.vector.dtype)
        output_weights = self.layers(self.vector).output[:, :-1]
        num_symbols = num_updates = 0
        for stream in streams:
            num_symbols += len(stream)
            batch_size = int(
                np.clip(
                    len(stream) // (bptt_steps * _MIN_UPDATES),
                    1,
                    _MAX_PARALLEL_SEQUENCES,
                )
            )
            # Pad the last sequence by wrapping around to the start of the stream.
            targets = np.resize(stream, (batch_size, -(-len(stream) // batch_size)))
            inputs = np.append(END_SYMBOL, targets)[:-1].reshape(targets.shape).T
            targets = targets.T
            state = np.zeros((batch_size, self.width), self.vector.dtype)
            for start in range(0, len(targets), bptt_steps):
                window = slice(start, start + bptt_steps)
                _, gradient, state = self.backpropagate(
                    inputs[window], targets[window], state
                )
                gradient /= batch_size * bptt_steps
                num_updates += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                bias_correction = (1 - 0.99**num_updates) ** 0.5 / (
                    1 - 0.9**num_updates
                )
                self.vector -= (
                    learning_rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-6)
                )
                output_weights.clip(
                    -_MAX_LOGIT_RANGE / self.width,
                    _MAX_LOGIT_RANGE / self.width,
                    out=output_weights,
                )
        return num_symbols

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed loss, its gradient and the final state for a (steps, batch) window."""
        gradient = np.zeros_like(self.vector)
        layers = self.layers(self.vector)
        grads = self.layers(gradient)
        embedded = layers.embedding.take(inputs, axis=0)
        projections = _input_projections(layers)
        states = np.empty_like(embedded)
        tape = []
        for step, symbols in enumerate(inputs):
            prev_state = state.copy()
            new_sequences = np.flatnonzero(symbols == END_SYMBOL)
            prev_state[new_sequences] = 0
            state, *activations = _step(
                layers, projections.take(symbols, axis=1), prev_state
            )
            states[step] = state
            tape.append((prev_state, new_sequences, *activations))

        flat_states = states.reshape(-1, self.width)
        log_probs, step_grads = self._predict(
            layers, flat_states, targets.ravel(), grads
        )
        step_grads = step_grads.reshape(states.shape)
        recurrent_grad = 0
        input_weights_t = layers.from_input.mT.copy()
        state_weights_t = layers.from_state.mT.copy()
        ones = np.ones((1, len(state)), state.dtype)
        gate_grads = np.stack([state] * 3)
        for step in reversed(range(len(inputs))):
            prev_state, new_sequences, (update, reset), candidate, state_proj = tape[
                step
            ]
            state_grad = step_grads[step] + recurrent_grad
            carry_grad = state_grad * update
            candidate_grad = state_grad - carry_grad
            state_proj_grad = reset * np.multiply(
                candidate_grad, 1 - candidate * candidate, out=gate_grads[2]
            )
            np.multiply(state_proj_grad * state_proj, 1 - reset, out=gate_grads[1])
            np.multiply(
                candidate_grad * update, prev_state - candidate, out=gate_grads[0]
            )
            grads.from_input[:] += embedded[step].T @ gate_grads
            grads.gate_bias[:] += ones @ gate_grads
            step_grads[step] = (gate_grads @ input_weights_t).sum(axis=0)
            gate_grads[2] = state_proj_grad
            grads.from_state[:] += prev_state.T @ gate_grads
            recurrent_grad = carry_grad + (gate_grads @ state_weights_t).sum(axis=0)
            recurrent_grad[new_sequences] = 0
        flat_indices = (
            inputs.reshape(-1, 1) * self.width + np.arange(self.width)
        ).ravel()
        np.add.at(grads.embedding.reshape(-1), flat_indices, step_grads.ravel())
        return -float(log_probs.sum()), gradient, state

    def _predict(
        self,
        layers: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and, when accumulating into ``grads``, state gradients."""
        classes = self._class_of.take(targets)
        bounds = self.class_bounds.tolist()
        order = np.argsort(classes, kind="stable")
        classes = classes.take(order)
        targets = targets.take(order)
        inputs = np.column_stack(
            [states.take(order, axis=0), np.ones(len(order), states.dtype)]
        )
        log_probs = np.zeros(len(order), states.dtype)
        state_grads = np.zeros_like(states)
        # Shift each softmax's largest bias to 0, which leaves the probabilities unchanged.
        output = layers.output.copy()
        softmax_sizes = np.diff([*bounds, len(layers.output)])
        output[:, -1] -= np.maximum.reduceat(output[:, -1], bounds).repeat(
            softmax_sizes
        )
        weights = output[:, :-1].copy()

        def accumulate_softmax(units: slice, rows: slice, labels: np.ndarray) -> None:
            scores = output[units] @ inputs[rows].T.copy()
            flat_scores = scores.ravel()
            target_indices = labels * len(labels) + np.arange(len(labels))
            target_logits = flat_scores.take(target_indices)
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] += target_logits - np.log(sum_exp)
            if grads:
                scores *= 1 / sum_exp
                flat_scores[target_indices] -= 1
                grads.output[units] += scores @ inputs[rows]
                state_grads[rows] += scores.T @ weights[units]

        for start in range(0, len(order), _SOFTMAX_ROWS):
            rows = slice(start, start + _SOFTMAX_ROWS)
            accumulate_softmax(slice(bounds[-1], None), rows, classes[rows].astype(int))
        row_offsets = sizes_to_offsets(np.bincount(classes)).tolist()
        for (class_start, class_stop), (start, stop) in zip(
            pairwise(bounds), pairwise(row_offsets)
        ):
            if stop > start:
                accumulate_softmax(
                    slice(class_start, class_stop),
                    slice(start, stop),
                    targets[start:stop] - class_start,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs.take(inverse_order), (
            state_grads.take(inverse_order, axis=0) if grads else None
        )


def _layer_shapes(class_bounds: np.ndarray, width: int) -> list[tuple[int, ...]]:
    vocab_size = int(class_bounds[-1])
    num_outputs = vocab_size + len(class_bounds) - 1
    gate_shape = (3, width, width)
    return [
        (vocab_size, width),
        gate_shape,
        gate_shape,
        (3, 1, width),
        (num_outputs, width + 1),
    ]


def _input_projections(layers: Layers) -> np.ndarray:
    """Precompute each symbol's input projection for each gate, including the bias."""
    return layers.embedding @ layers.from_input + layers.gate_bias


def _step(
    layers: Layers, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next state and the activations for backpropagation. Overwrites ``input_proj``."""
    state_proj = state @ layers.from_state
    gates = input_proj[:2]
    candidate = input_proj[2]
    gates += state_proj[:2]
    # Compute the sigmoid in place as (1 + tanh(x / 2)) / 2.
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    candidate += gates[1] * state_proj[2]
    np.tanh(candidate, out=candidate)
    return candidate + gates[0] * (state - candidate), gates, candidate, state_proj[2]
