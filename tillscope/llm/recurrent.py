"""The GRU layer and Adam optimiser shared by the trained models.

Activations have shape (time, feature, batch), so each gate is one contiguous block.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def random_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return normally distributed initial weights, scaled by ``1 / sqrt(shape[-1])``."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis, keepdims=True)
    return logits


def sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two activations' feature vectors over the time and batch axes."""
    return (left @ right.transpose(0, 2, 1)).sum(0)


class Gru:
    """An embedding followed by a GRU layer, with weights keyed as ``<name>.<part>``."""

    PARTS = ("embedding", "input", "hidden", "bias")

    def __init__(self, weights: Weights, name: str) -> None:
        self._names = [f"{name}.{part}" for part in self.PARTS]
        self._embedding, self._input, self._hidden, self._bias = map(
            weights.get, self._names
        )
        self.size = self._hidden.shape[1]

    @staticmethod
    def initial(
        rng: np.random.Generator, name: str, vocab_size: int, size: int
    ) -> Weights:
        """Initialise weights, with update gate biases that range from short to long memory."""
        bias = np.zeros((3 * size, 1), np.float32)
        bias[:size, 0] = np.linspace(-0.5, 1.5, size)
        return {
            f"{name}.embedding": random_matrix(rng, vocab_size, size),
            f"{name}.input": random_matrix(rng, 3 * size, size),
            f"{name}.hidden": random_matrix(rng, 3 * size, size) / 2,
            f"{name}.bias": bias,
        }

    def forward(
        self,
        input_ids: np.ndarray,
        state: np.ndarray | None = None,
        carry_mask: np.ndarray | None = None,
        record: bool = False,
    ) -> np.ndarray:
        """Return the hidden state after each step of ``input_ids``, which has shape (time, batch).

        The state is reset before any step where ``carry_mask`` is 0. Set ``record`` to save the
        activations needed by :meth:`backward`.
        """
        size, (seq_len, batch_size) = self.size, input_ids.shape
        embedded = self._embedding.take(input_ids, axis=0)
        states = np.empty((seq_len, size, batch_size), embedded.dtype)
        state = np.zeros_like(states[0]) if state is None else state
        tape = []
        for step in range(seq_len):
            if carry_mask is not None:
                state = state * carry_mask[step]
            input_proj = self._input @ embedded[step].T
            hidden_proj = self._hidden @ state
            input_proj += self._bias
            gates = input_proj[: 2 * size]
            candidate = input_proj[2 * size :]
            gates += hidden_proj[: 2 * size]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, since tanh is cheaper.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[size:] * hidden_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            if record:
                tape.append((state, gates, candidate, hidden_proj[2 * size :]))
            state = np.add(
                candidate, gates[:size] * (state - candidate), out=states[step]
            )
        self._recorded = input_ids, embedded, carry_mask, tape
        return states

    def backward(self, d_states: np.ndarray) -> Weights:
        """Return weight gradients using backpropagation through time, truncated to the recorded steps."""
        input_ids, embedded, carry_mask, tape = self._recorded
        size = self.size
        d_input_proj = np.empty(
            (len(tape), 3 * size, input_ids.shape[1]), embedded.dtype
        )
        d_hidden, d_state = np.zeros_like(self._hidden), 0
        for step in reversed(range(len(tape))):
            prev_state, gates, candidate, hidden_proj = tape[step]
            d_state = d_state + d_states[step]
            d_step = d_input_proj[step]
            d_step[2 * size :] = (
                d_state * (1 - gates[:size]) * (1 - candidate * candidate)
            )
            d_step[:size] = d_state * (prev_state - candidate)
            d_step[size : 2 * size] = d_step[2 * size :] * hidden_proj
            d_step[: 2 * size] *= 2 * gates * (1 - gates)
            d_hidden_proj = d_step.copy()
            d_hidden_proj[2 * size :] *= gates[size:]
            d_hidden += d_hidden_proj @ prev_state.T
            d_state = d_state * gates[:size] + self._hidden.T @ d_hidden_proj
            if carry_mask is not None:
                d_state *= carry_mask[step]
        d_embedded = self._input.T @ d_input_proj
        flat_ids = input_ids.ravel().astype(np.intp)
        d_embedding = np.column_stack(
            [
                np.bincount(flat_ids, d_embedded[:, i].ravel(), len(self._embedding))
                for i in range(size)
            ]
        )
        d_input = (d_input_proj @ embedded).sum(0)
        d_bias = d_input_proj.sum(0).sum(1, keepdims=True)
        return dict(zip(self._names, (d_embedding, d_input, d_hidden, d_bias)))


class Adam:
    """Adam optimiser that updates the given weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the given loss gradients."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
