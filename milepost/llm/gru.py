"""A small NumPy GRU language model over token IDs (units), with a class-factored softmax."""

import math
from typing import NamedTuple

import numpy as np

from milepost.llm.batches import find_run_bounds

MAX_LANES = 512
LANE_TOKENS = 2048
SCORED_AT_ONCE = 8192
LOG_2 = math.log(2)
SAFE_EXPONENT = 100  # powers of two up to this exponent, and their sums, stay within the normal float32 range


class UnitLayout(NamedTuple):
    """Class c contains the units in `[class_bounds[c], class_bounds[c + 1])`. `end` is the end-of-sequence unit."""

    class_bounds: np.ndarray
    end: int
    hidden: int

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the shapes of the per-gate input and recurrent weights and both softmax layers' weights and biases."""
        classes = len(self.class_bounds) - 1
        units = int(self.class_bounds[-1])
        hidden = self.hidden
        return [
            (3, units, hidden),
            (3, hidden, hidden),
            (classes, hidden),
            (classes, 1),
            (units, hidden),
            (units, 1),
        ]


class Network:
    """A GRU whose parameters are views into one flat weight vector, which tasks exchange and average.

    P(unit | state) = P(its class | state) * P(unit | its class, state), so each token needs two small softmaxes
    instead of one over the full vocabulary. Each text starts from a zero hidden state with `end` as its first input.
    """

    def __init__(self, layout: UnitLayout, weights: np.ndarray):
        self.layout, self.weights = layout, weights
        shapes = layout.shapes()
        chunks = np.split(weights, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
        views = [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]
        (
            self.inputs,
            self.recurrent,
            self.class_weights,
            self.class_bias,
            self.unit_weights,
            self.unit_bias,
        ) = views
        class_sizes = np.diff(layout.class_bounds)
        self.class_of = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        )

    @classmethod
    def untrained(cls, layout: UnitLayout, frequencies: np.ndarray) -> "Network":
        """Initialize a network that predicts the unigram distribution given by `frequencies`."""
        network = cls(
            layout,
            np.zeros(sum(np.prod(shape) for shape in layout.shapes()), np.float32),
        )
        rng = np.random.default_rng(0)
        network.inputs[:] = rng.normal(0, 0.2, network.inputs.shape)
        network.inputs[1] += np.linspace(
            -0.5, 2, layout.hidden
        )  # update gate biases, from short to long memory
        network.recurrent[:] = rng.normal(
            0, 0.2 / np.sqrt(layout.hidden), network.recurrent.shape
        )
        class_totals = np.add.reduceat(frequencies, layout.class_bounds[:-1])
        network.class_bias[:, 0] = np.log(class_totals / class_totals.sum())
        network.unit_bias[:, 0] = np.log(frequencies / class_totals[network.class_of])
        return network

    def train(self, tokens: np.ndarray, bptt_steps: int, lr: float) -> None:
        """Train for one epoch with Adam on complete texts, concatenated and split into a batch of sequences.

        Uses truncated backpropagation through time: the hidden state carries across windows, but gradients do not.
        """
        batch_size = int(np.clip(len(tokens) // LANE_TOKENS, 1, MAX_LANES))
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs, targets = (
            np.resize(units, shape).T.copy() for units in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((batch_size, self.layout.hidden), self.weights.dtype)
        moment1 = np.zeros_like(self.weights)
        moment2 = np.zeros_like(self.weights)
        lr *= (batch_size / MAX_LANES) ** 0.5
        for step, t in enumerate(range(0, len(inputs), bptt_steps), 1):
            gradient, state = self.gradient(
                inputs[t : t + bptt_steps], targets[t : t + bptt_steps], state
            )
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient * gradient - moment2)
            self.weights -= (
                lr
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
                * moment1
                / (np.sqrt(moment2) + 1e-7)
            )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean loss and its final state. Inputs and targets are (time, batch)."""
        grads = Network(self.layout, np.zeros_like(self.weights))
        states = np.empty((*inputs.shape, self.layout.hidden), state.dtype)
        activations = []
        for t, units in enumerate(inputs):
            state = state.copy()
            state[units == self.layout.end] = 0
            states[t], *gates = self._step(units, state)
            activations.append((state, *gates))
            state = states[t]
        d_outputs = self._outputs(
            states.reshape(inputs.size, -1), targets.ravel(), grads
        )[1].reshape(states.shape)

        d_gates = np.empty((3, *states.shape), state.dtype)
        d_next = 0
        recurrent_transposed = self.recurrent.transpose(0, 2, 1).copy()
        for t, (h_prev, reset, update, candidate, h_proj) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_outputs[t] + d_next
            d_prev = d_state * update
            d_candidate = (d_state - d_prev) * (1 - candidate * candidate)
            d_proj = d_candidate * reset
            d_reset = 2 * d_proj * h_proj * (1 - reset)
            d_update = 2 * d_prev * (h_prev - candidate) * (1 - update)
            d_gates[0, t], d_gates[1, t], d_gates[2, t] = d_reset, d_update, d_proj
            grads.recurrent += h_prev.T @ d_gates[:, t]
            d_next = d_prev + (d_gates[:, t] @ recurrent_transposed).sum(axis=0)
            d_next[inputs[t] == self.layout.end] = 0
            d_gates[2, t] = d_candidate

        flat_indices = (
            np.arange(self.inputs[0].size)
            .reshape(self.inputs[0].shape)
            .take(inputs, axis=0)
            .ravel()
        )
        for d_input_weights, d_gate in zip(grads.inputs, d_gates):
            np.add.at(d_input_weights.ravel(), flat_indices, d_gate.ravel())
        return grads.weights / inputs.size, state

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text in `tokens`, keeping the hidden state across the whole text.

        Texts are processed as one batch, sorted by descending length, and dropped from the batch as they finish.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        state = np.zeros((len(lengths), self.layout.hidden), self.weights.dtype)
        units = np.full(len(lengths), self.layout.end)
        log_probs = np.zeros(len(lengths))
        buffer = []
        num_buffered = 0
        for t, batch_size in enumerate(batch_sizes.tolist()):
            state = self._step(units[:batch_size], state[:batch_size])[0]
            units = tokens[starts[:batch_size] + t]
            buffer.append((state, units, order[:batch_size]))
            num_buffered += batch_size
            if num_buffered >= SCORED_AT_ONCE or t == len(batch_sizes) - 1:
                states, targets, text_indices = map(np.concatenate, zip(*buffer))
                log_probs += np.bincount(
                    text_indices, self._outputs(states, targets)[0], len(lengths)
                )
                buffer, num_buffered = [], 0
        return log_probs

    def _step(self, units: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        x_proj = self.inputs.take(units, axis=1)
        h_proj = state @ self.recurrent
        reset, update = 0.5 * np.tanh(x_proj[:2] + h_proj[:2]) + 0.5
        candidate = np.tanh(x_proj[2] + reset * h_proj[2])
        return (
            candidate + update * (state - candidate),
            reset,
            update,
            candidate,
            h_proj[2],
        )

    def _outputs(
        self, states: np.ndarray, targets: np.ndarray, grads: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given `grads`, write softmax gradients to it and return state gradients."""
        order = np.argsort(self.class_of.take(targets), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        states = states.take(order, axis=0)
        targets = targets.take(order).astype(np.intp)
        classes = self.class_of.take(targets).astype(np.intp)

        class_head = _Softmax(self.class_weights, self.class_bias)
        unit_head = _Softmax(self.unit_weights, self.unit_bias)
        log_probs, d_logits = class_head.predict(
            slice(0, None), states, classes, grads is not None
        )
        if grads:
            grads.class_weights[:], grads.class_bias[:, 0] = (
                d_logits @ states,
                d_logits.sum(axis=1),
            )
            d_states = d_logits.T @ self.class_weights
        for start, end in find_run_bounds(classes):
            units = slice(*self.layout.class_bounds[classes[start] :][:2])
            class_states = states[start:end]
            if units.stop - units.start > 1:
                unit_log_probs, d_logits = unit_head.predict(
                    units, class_states, targets[start:end], grads is not None
                )
                log_probs[start:end] += unit_log_probs
                if grads:
                    grads.unit_weights[units], grads.unit_bias[units, 0] = (
                        d_logits @ class_states,
                        d_logits.sum(axis=1),
                    )
                    d_states[start:end] += d_logits.T @ self.unit_weights[units]
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=0) if grads else None
        )


class _Softmax:
    """A softmax output layer computed in base 2, because `exp2` is cheaper than `exp`.

    Hidden states lie in [-1, 1], so the weights bound the logits. The maximum logit is subtracted
    for numerical stability only if that bound does not rule out an overflow.
    """

    def __init__(self, weights: np.ndarray, bias: np.ndarray):
        self.weights = weights / LOG_2
        self.bias = bias / LOG_2
        self.needs_shift = (
            np.abs(self.weights).sum(axis=1) + np.abs(self.bias[:, 0])
        ).max() > SAFE_EXPONENT

    def predict(
        self, rows: slice, states: np.ndarray, targets: np.ndarray, return_grad: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's natural log probability among `rows` and, optionally, the NLL gradient w.r.t. logits."""
        logits = self.weights[rows] @ states.T
        logits += self.bias[rows]
        if self.needs_shift:
            logits -= logits.max(axis=0)
        target_indices = (targets - rows.start) * len(targets) + np.arange(len(targets))
        target_logits = logits.take(target_indices)
        exp_sums = np.exp2(logits, out=logits).sum(axis=0)
        if return_grad:
            logits *= 1 / exp_sums
            logits.ravel()[target_indices] -= 1
        return target_logits * LOG_2 - np.log(exp_sums), logits if return_grad else None
