"""A bidirectional GRU layer in NumPy, with backpropagation through time.

A batch is an array of token ids with shape (step, sequence), where each id indexes an embedding
table. Each gate's input projection is therefore computed once per token id rather than once per
position. Token id 0 is padding and leaves the hidden state unchanged. Gate arrays have shape
(gate, direction, sequence, unit), with gates in the order update, reset, candidate.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]
PADDING_ID = 0
_GATE_SATURATION = 100.0


def random_weights(rng: np.random.Generator, std: float, *shape: int) -> np.ndarray:
    return rng.normal(0, std, shape).astype(np.float32)


def initial_weights(rng: np.random.Generator, input_dim: int, units: int) -> Weights:
    return {
        "input": random_weights(rng, input_dim**-0.5, 3, 2, input_dim, units),
        "recurrent": random_weights(rng, 0.5 * units**-0.5, 3, 2, units, units),
        "gate_bias": np.zeros((3, 2, 1, units), np.float32),
    }


class BidirectionalGRU:
    """A bidirectional GRU layer bound to an embedding table.

    Sigmoids are computed as ``(1 + tanh(x / 2)) / 2``, which is several times faster in NumPy, with
    the factors of 1/2 folded into the weights.
    """

    def __init__(self, weights: Weights, embeddings: np.ndarray):
        self.weights, self.vectors = weights, embeddings
        input_proj = embeddings @ weights["input"] + weights["gate_bias"]
        input_proj[:2] *= 0.5
        input_proj[0, :, PADDING_ID] = -_GATE_SATURATION
        self._drive = input_proj.reshape(3, 2 * len(embeddings), -1)
        self._half_recurrent = weights["recurrent"] * 0.5

    def states(self, token_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the hidden states of both directions, with shape (step, direction, sequence, unit).

        If given, ``cache`` is filled with the activations that :meth:`gradients` needs.
        """
        input_ids = np.stack([token_ids, token_ids[::-1] + len(self.vectors)], axis=1)
        states = np.empty((*input_ids.shape, self._drive.shape[-1]), self._drive.dtype)
        state = np.zeros_like(states[0])
        for step, step_ids in enumerate(input_ids):
            gates = self._drive.take(step_ids, axis=1)
            hidden_proj = state @ self._half_recurrent
            doubled_gates, candidate = gates[:2], gates[2]
            doubled_gates += hidden_proj[:2]
            np.tanh(doubled_gates, out=doubled_gates)
            doubled_gates += 1
            hidden_proj[2] *= doubled_gates[1]
            candidate += hidden_proj[2]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append(
                    (state.copy(), doubled_gates * 0.5, candidate, hidden_proj[2])
                )
            delta = np.subtract(candidate, state, out=hidden_proj[0])
            delta *= doubled_gates[0]
            delta *= 0.5
            state = np.add(state, delta, out=states[step])
        return _reverse_backward_states(states)

    def gradients(
        self, token_ids: np.ndarray, cache: list, grad_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate hidden state gradients, returning the weight and embedding gradients."""
        grad_states = _reverse_backward_states(grad_states.copy())
        steps, _, batch_size, units = grad_states.shape
        grad_input_proj, grad_hidden_proj = np.empty(
            (2, 3, 2, steps, batch_size, units), grad_states.dtype
        )
        recurrent_transposed = self.weights["recurrent"].swapaxes(2, 3).copy()
        grad_carry = 0
        for step in reversed(range(steps)):
            prev_state, (update, reset), candidate, hidden_proj = cache[step]
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * update
            grad_gates = grad_input_proj[:, :, step]
            grad_gates[2] = grad_candidate * (1 - candidate * candidate)
            grad_gates[1] = grad_gates[2] * hidden_proj * (1 - reset)
            grad_gates[0] = grad_candidate * (candidate - prev_state) * (1 - update)
            grad_hidden_proj[:, :, step] = grad_gates
            grad_hidden_proj[2, :, step] *= reset
            grad_carry = (
                grad_state
                - grad_candidate
                + (grad_hidden_proj[:, :, step] @ recurrent_transposed).sum(axis=0)
            )

        grad_input_proj, grad_hidden_proj = (
            grad.reshape(3, 2, -1, units)
            for grad in (grad_input_proj, grad_hidden_proj)
        )
        input_ids = np.stack([token_ids, token_ids[::-1]]).reshape(2, -1)
        prev_states = np.stack([entry[0] for entry in cache], axis=1).reshape(
            2, -1, units
        )
        grad_weights = {
            "input": self.vectors[input_ids].swapaxes(1, 2) @ grad_input_proj,
            "recurrent": prev_states.swapaxes(1, 2) @ grad_hidden_proj,
            "gate_bias": np.ones((1, steps * batch_size), grad_input_proj.dtype)
            @ grad_input_proj,
        }
        grad_inputs = (grad_input_proj @ self.weights["input"].swapaxes(2, 3)).sum(
            axis=0
        )
        return grad_weights, scatter_add(
            input_ids.ravel(), np.vstack(grad_inputs), len(self.vectors)
        )


def _reverse_backward_states(states: np.ndarray) -> np.ndarray:
    """Flip the backward direction in place, between processing order and text order."""
    states[:, 1] = states[::-1, 1]
    return states


def scatter_add(indices: np.ndarray, vectors: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum ``vectors`` by row index into an array with ``num_rows`` rows."""
    sums = [np.bincount(indices, component, num_rows) for component in vectors.T]
    return np.stack(sums, axis=1).astype(vectors.dtype)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probabilities = np.exp(logits - logits.max(axis=axis, keepdims=True))
    probabilities /= probabilities.sum(axis=axis, keepdims=True)
    return probabilities


class Adam:
    """Adam optimiser whose learning rate decays linearly to zero over a fixed number of steps."""

    def __init__(
        self, weights: Weights, learning_rate: float, steps: int, floor: float = 1e-8
    ):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._floor = floor
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }
        self._done = 0

    def step(self, gradients: Weights) -> None:
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._done)) + self._floor
            self._weights[name] -= (
                learning_rate / (1 - 0.9**self._done) * first_moment / scale
            )
