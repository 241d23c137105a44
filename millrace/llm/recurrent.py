"""A NumPy gated recurrent unit (GRU) network (Cho et al., 2014) with a class-factored softmax.

The network processes a batch of token sequences, one window of time steps at a time. Token 0 ends
a document and resets the hidden state of its sequence. Array axes are (step, unit, batch).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

END = 0
MAX_LANES = 256
# Short streams use fewer lanes (parallel sequences in a batch) to get more gradient updates.
SYMBOLS_PER_LANE = 1024
# Tolerance for treating hidden states as equal, in multiples of machine epsilon.
ROUNDINGS = 4


@dataclass(frozen=True)
class Architecture:
    """The dimensions of a network.

    Attributes:
        units: The size of the hidden state and of each token embedding.
        classes: The number of softmax classes. The network predicts a class, then one of the
            ``class_size`` tokens within it.
        window: The number of steps in truncated backpropagation through time (BPTT).
    """

    units: int = 16
    classes: int = 16
    class_size: int = 32
    window: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the shapes of the ``Layers``. The last column of an output layer is its bias."""
        gate_shape = (3 * self.units, self.units)
        units_with_bias = self.units + 1
        output_shapes = [
            (self.classes, units_with_bias),
            (self.classes, self.class_size, units_with_bias),
        ]
        return [
            (self.symbols, self.units),
            gate_shape,
            gate_shape,
            (3 * self.units, 1),
            *output_shapes,
        ]


class Layers(NamedTuple):
    """Views into a flat weight vector. Gates are stacked as reset, update and candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


class ForwardCache(NamedTuple):
    """Intermediate values from the forward pass over a window, saved for backpropagation."""

    inputs: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


def _softmax_error(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log probability. Overwrites ``logits`` with the loss gradient."""
    target_indices = targets * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits /= exp_sums
    logits.ravel()[target_indices] -= 1
    return target_logits - np.log(exp_sums)


class Network:
    """A GRU network whose weights are stored as one flat vector so that they can be averaged."""

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.architecture = architecture
        self.weights = weights
        shapes = architecture.shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        self.layers = Layers(
            *(part.reshape(shape) for part, shape in zip(parts, shapes))
        )

    @classmethod
    def untrained(
        cls, architecture: Architecture, priors: np.ndarray, seed: int
    ) -> Network:
        """Initialize a network to predict tokens in proportion to ``priors``, ignoring context."""
        num_weights = sum(map(math.prod, architecture.shapes()))
        network = cls(architecture, np.zeros(num_weights, np.float32))
        rng = np.random.default_rng(seed)
        layers, units = network.layers, architecture.units
        for layer in (layers.embedding, layers.from_input, layers.from_state):
            layer[:] = rng.normal(0, units**-0.5, layer.shape)
        # Initialize the update gate biases for memory timescales of two to about twenty steps.
        layers.gate_bias[units : 2 * units, 0] = np.linspace(0, 3, units)
        priors = np.maximum(priors, 1e-6).reshape(architecture.classes, -1)
        layers.to_class[:, -1] = np.log(priors.sum(axis=1) / priors.sum())
        layers.to_member[:, :, -1] = np.log(priors / priors.sum(axis=1, keepdims=True))
        return network

    def start(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((self.architecture.units, batch_size), self.weights.dtype)

    def read(
        self, tokens: np.ndarray, state: np.ndarray, gradient: Layers | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities of ``tokens[1:]`` and the final hidden state.

        If given, ``gradient`` is overwritten with the gradient of the summed loss, with
        backpropagation truncated at the first step.
        """
        tokens = tokens.astype(np.intp)
        cache = self._unroll(tokens[:-1], state)
        steps, units, batch_size = cache.states.shape
        outputs = np.ones((steps, batch_size, units + 1), state.dtype)
        outputs[:, :, :units] = cache.states.transpose(0, 2, 1)
        outputs = outputs.reshape(steps * batch_size, -1)
        log_probs, output_grads = self._predict(outputs, tokens[1:].ravel(), gradient)
        if gradient is not None:
            output_grads = output_grads.reshape(steps, batch_size, -1)[
                :, :, :units
            ].transpose(0, 2, 1)
            self._propagate(cache, np.ascontiguousarray(output_grads), gradient)
        return log_probs.reshape(steps, batch_size), cache.states[-1]

    def _unroll(self, inputs: np.ndarray, state: np.ndarray) -> ForwardCache:
        layers = self.layers
        gate_shape = (len(inputs), 3, *state.shape)
        embeddings = layers.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        gates = (layers.from_input @ embeddings + layers.gate_bias).reshape(gate_shape)
        state_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        state_mask = (inputs != END).astype(state.dtype)
        for step, (gate, state_proj) in enumerate(zip(gates, state_projs)):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            np.matmul(
                layers.from_state, state, out=state_proj.reshape(-1, state.shape[1])
            )
            reset, update = gate[:2] = 0.5 + 0.5 * np.tanh(
                0.5 * (gate[:2] + state_proj[:2])
            )
            candidate = np.tanh(gate[2] + reset * state_proj[2], out=gate[2])
            state = np.add(candidate, update * (state - candidate), out=states[step])
        return ForwardCache(inputs, prev_states, state_projs[:, 2], gates, states)

    def _predict(
        self, outputs: np.ndarray, targets: np.ndarray, gradient: Layers | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and, if ``gradient`` is given, the output gradients."""
        layers = self.layers
        classes, members = np.divmod(targets, self.architecture.class_size)
        class_grads = layers.to_class @ outputs.T
        log_probs = _softmax_error(class_grads, classes)

        # Sort by class so each class needs only one matrix product with its member weights.
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        ends = np.cumsum(np.bincount(classes, minlength=len(layers.to_class))).tolist()
        spans = list(map(slice, [0, *ends], ends))
        grouped = outputs.take(order, axis=0)
        member_grads = np.hstack(
            [w @ grouped[span].T for w, span in zip(layers.to_member, spans)]
        )
        log_probs[order] += _softmax_error(member_grads, members[order])
        if gradient is None:
            return log_probs, None

        gradient.to_class[:] = class_grads @ outputs
        gradient.to_member[:] = [
            member_grads[:, span] @ grouped[span] for span in spans
        ]
        output_grads = np.empty_like(outputs)
        by_class = zip(layers.to_member, spans)
        output_grads[order] = np.vstack(
            [member_grads[:, span].T @ weights for weights, span in by_class]
        )
        return log_probs, output_grads + class_grads.T @ layers.to_class

    def _propagate(
        self, cache: ForwardCache, state_grads: np.ndarray, gradient: Layers
    ) -> None:
        """Backpropagate the hidden state gradients through the window."""
        layers, (steps, units, batch_size) = self.layers, state_grads.shape
        reset, update, candidate = cache.gates.transpose(1, 0, 2, 3)
        # Start from the derivative of the state with respect to each gate's recurrent input.
        gate_grads = np.empty_like(cache.gates)
        candidate_derivative = (1 - update) * (1 - candidate * candidate)
        gate_grads[:, 2] = candidate_derivative * reset
        gate_grads[:, 1] = (cache.states - candidate) * (1 - update)
        gate_grads[:, 0] = gate_grads[:, 2] * cache.recalled * (1 - reset)

        stacked_grads = gate_grads.reshape(steps, 3 * units, batch_size)
        state_mask = (cache.inputs != END).astype(state_grads.dtype)
        recurrent_grad = 0
        for step in reversed(range(steps)):
            state_grads[step] += recurrent_grad
            gate_grads[step] *= state_grads[step]
            recurrent_grad = (
                state_grads[step] * update[step]
                + layers.from_state.T @ stacked_grads[step]
            )
            recurrent_grad *= state_mask[step]
        gradient.from_state[:] = (
            stacked_grads @ cache.previous.transpose(0, 2, 1)
        ).sum(axis=0)

        # The input's contribution to the candidate bypasses the reset gate.
        gate_grads[:, 2] = candidate_derivative * state_grads
        gradient.gate_bias[:, 0] = stacked_grads.sum(axis=0).sum(axis=1)
        gradient.from_input[:] = (
            stacked_grads @ layers.embedding.take(cache.inputs, axis=0)
        ).sum(axis=0)
        input_grads = layers.from_input.T @ stacked_grads
        inputs = cache.inputs.ravel()
        for unit, column in enumerate(gradient.embedding.T):
            column[:] = np.bincount(inputs, input_grads[:, unit].ravel(), len(column))

    def _windows(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """Split a batch into BPTT windows, each prefixed with the preceding time step."""
        size = self.architecture.window
        return (
            batch[start : start + size + 1] for start in range(0, len(batch) - 1, size)
        )

    def train(self, streams: Iterable[np.ndarray], learning_rate: float) -> int:
        """Train for one epoch over the streams with Adam and return the number of tokens."""
        gradient = Network(self.architecture, np.zeros_like(self.weights))
        first_moment, second_moment = np.zeros(
            (2, len(self.weights)), self.weights.dtype
        )
        num_tokens = num_updates = 0
        for stream in streams:
            batch = _split_into_lanes(stream)
            state = self.start(batch.shape[1])
            num_tokens = num_tokens + len(stream)
            for window in self._windows(batch):
                _, state = self.read(window, state, gradient.layers)
                num_updates += 1
                first_moment += 0.1 * (gradient.weights - first_moment)
                second_moment += 0.01 * (gradient.weights**2 - second_moment)
                step_size = (
                    learning_rate
                    * math.sqrt(1 - 0.99**num_updates)
                    / (1 - 0.9**num_updates)
                )
                self.weights -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 0.1)
                )
        return num_tokens

    def log_likelihoods(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document in a token stream.

        A long document spans many sequences, which are first evaluated as a batch from zero states.
        Each sequence is then re-evaluated from the previous sequence's final state until its hidden
        states stop changing. Every token is therefore conditioned on its full document prefix.
        """
        batch = _split_into_lanes(stream)
        windows = list(self._windows(batch))
        batch_size = batch.shape[1]
        log_probs = [
            np.empty(window[1:].shape, self.weights.dtype) for window in windows
        ]
        states = [
            self.start(batch_size),
            *(self.start(batch_size) + np.inf for _ in windows),
        ]
        tolerance = ROUNDINGS * np.finfo(self.weights.dtype).eps
        stale = np.arange(batch_size)
        while len(stale):
            for window, window_log_probs, (state_in, state_out) in zip(
                windows, log_probs, pairwise(states)
            ):
                window_log_probs[:, stale], state = self.read(
                    window.take(stale, 1), state_in.take(stale, 1)
                )
                changed = np.abs(state - state_out[:, stale]).max(axis=0) > tolerance
                state_out[:, stale], stale = state, stale[changed]
                if not len(stale):
                    break
            stale = stale[stale < batch_size - 1] + 1
            states[0][:, stale] = states[-1][:, stale - 1]
        doc_starts = np.append(0, np.flatnonzero(stream == END)[:-1] + 1)
        return np.add.reduceat(
            np.vstack(log_probs).T.ravel()[: len(stream)], doc_starts, dtype=float
        )


def _split_into_lanes(stream: np.ndarray) -> np.ndarray:
    """Split a stream into equal-length sequences, each prefixed with its preceding token.

    The stream wraps around to pad the last sequence.
    """
    batch_size = int(np.clip(len(stream) // SYMBOLS_PER_LANE, 1, MAX_LANES))
    sequences = np.resize(stream, (batch_size, math.ceil(len(stream) / batch_size)))
    prev_tokens = np.insert(sequences[:-1, -1], 0, END)
    return np.ascontiguousarray(np.vstack([prev_tokens, sequences.T]))
