"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window, and its training loop.

Gates and candidate states use the softsign ``x / (1 + |x|)``, which costs a fifth as much as tanh. Arrays are
laid out as (time, direction, window, unit), so that one matrix product advances all windows in both directions.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. It is fed to the network like a byte, but masked out of the loss.
PADDING = 256
_DIRECTION_OFFSETS = np.array([[0], [PADDING + 1]])


class _StepCache(NamedTuple):
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights. ``inputs`` and ``recurrent`` stack the update gate, reset gate and candidate weights on axis 0."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_units: int, n_labels: int, rng: np.random.Generator) -> "Network":
        shapes = (
            (3, 2 * (PADDING + 1), n_units),
            (3, 2, n_units, n_units),
            (2, n_labels, n_units),
            (n_labels, 1),
        )
        return cls(
            *(
                (rng.standard_normal(shape) / np.sqrt(n_units)).astype(np.float32)
                for shape in shapes
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time, label, window) for bytes of shape (time, window)."""
        return self._label(
            np.stack(
                [
                    self.output @ step.state.mT
                    for step in self._steps(_stack_bidirectional(windows))
                ]
            )
        )

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean per-byte cross-entropy loss and its gradient, given one label per window."""
        symbols = _stack_bidirectional(windows)
        steps = list(self._steps(symbols))
        states = np.stack([step.state for step in steps])
        probabilities = self._label(self.output @ states.mT)
        loss_weights = ((windows != PADDING) / np.sum(windows != PADDING)).astype(
            states.dtype
        )[:, None]
        targets = np.arange(len(self.bias))[:, None] == labels
        loss = -np.sum(loss_weights * targets * np.log(probabilities + 1e-30))
        grad_logits = loss_weights * (probabilities - targets)
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_input, grad_recurrent = self._back_through_time(
            steps, grad_logits.mT @ self.output
        )
        unique_symbols, inverse = np.unique(symbols, return_inverse=True)
        grad_embeddings = np.zeros_like(self.inputs)
        one_hot = (np.arange(len(unique_symbols))[:, None] == inverse.ravel()).astype(
            states.dtype
        )
        grad_embeddings[:, unique_symbols] = one_hot @ grad_input.reshape(
            3, symbols.size, -1
        )
        grad_bias = grad_logits[:, 0].sum(axis=(0, 2))[:, None]
        return float(loss), Network(
            grad_embeddings,
            grad_recurrent,
            (grad_logits @ states).sum(axis=0),
            grad_bias,
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros((*symbols.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_symbols in symbols:
            input_proj = self.inputs.take(step_symbols, axis=1)
            hidden_proj = state @ self.recurrent
            update, reset = gates = 0.5 + 0.5 * _softsign(
                input_proj[:2] + hidden_proj[:2]
            )
            candidate = _softsign(input_proj[2] + reset * hidden_proj[2])
            prev_state = state
            state = state + update * (candidate - state)
            yield _StepCache(prev_state, hidden_proj[2], gates, candidate, state)

    def _back_through_time(
        self, steps: list[_StepCache], grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate each state's output-layer gradient to the input projections and the recurrent weights."""
        grad_input = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_next = np.zeros_like(grad_states[0])
        for t, step in reversed(list(enumerate(steps))):
            (update, reset), grad_state = step.gates, grad_next + grad_states[t]
            grad_candidate = grad_state * update * (1 - np.abs(step.candidate)) ** 2
            grad_gates = np.stack(
                [
                    grad_state * (step.candidate - step.before),
                    grad_candidate * step.recalled,
                ]
            )
            grad_gates *= 0.5 * (1 - np.abs(2 * step.gates - 1)) ** 2
            grad_input[:2, t], grad_input[2, t] = grad_gates, grad_candidate
            grad_hidden_proj = np.concatenate([grad_gates, [grad_candidate * reset]])
            grad_recurrent += step.before.mT @ grad_hidden_proj
            grad_next = grad_state * (1 - update) + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)
        return grad_input, grad_recurrent

    def _label(self, direction_logits: np.ndarray) -> np.ndarray:
        """Sum both directions' logits and apply softmax. The backward logits arrive in reverse time order."""
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: np.ndarray,
) -> Network:
    """Train a copy of the network with one Adam step per learning rate, clipping the global gradient norm to 1."""
    trained = Network(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates.tolist(), batches), start=1):
        _, grads = trained.gradient(*batch)
        clip_divisor = max(1.0, sum(float(np.sum(grad**2)) for grad in grads) ** 0.5)
        for weights, grad, m, v in zip(trained, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return trained


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1]], axis=1) + _DIRECTION_OFFSETS


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)
