"""A bidirectional gated recurrent unit (GRU) network that classifies every byte in a window.

Windows are the columns of a ``(position, window)`` array of symbols. Both directions are computed in
the same vectorized operations, with the backward direction reading the reversed windows.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

PAD_ID = 256

_VOCAB_SIZE = 257
_UPDATE, _RESET, _PROPOSAL = range(3)
_LEARNING_RATE, _MAX_GRADIENT_NORM = 0.04, 1.0


@dataclass
class ByteGRU:
    """GRU weights. Gate order is update, reset, candidate (``_PROPOSAL``); direction order is forward, backward."""

    inputs: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)

    @classmethod
    def random(cls, labels: int, units: int, random: np.random.Generator) -> "ByteGRU":
        """Create a randomly initialized network with ``units`` hidden units per direction."""
        inputs = random.normal(0, 0.1, (3, 2, _VOCAB_SIZE, units))
        inputs[_UPDATE] += 0.75
        # Saturate the update gate so that padding leaves the hidden state unchanged and gets no gradient.
        inputs[_UPDATE, :, PAD_ID] = 1e3
        weights = (
            inputs.reshape(3, -1, units),
            random.normal(0, 0.3 / units**0.5, (3, 2, units, units)),
            random.normal(0, 1 / units**0.5, (2, labels, units)),
            np.zeros((labels, 1)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape ``(position, label, window)``. Padding positions are zero."""
        return self._read_out(windows, self._run(_stack_bidirectional(windows)))

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int) -> None:
        """Run one Adam step per ``(windows, labels)`` batch, decaying the learning rate linearly to zero."""
        weights = list(vars(self).values())
        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        for step, (windows, labels) in zip(range(1, steps + 1), batches):
            gradients = self.gradients(windows, labels)
            clip_factor = max(
                1.0,
                sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
                / _MAX_GRADIENT_NORM,
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient / clip_factor - first_moment)
                second_moment += 0.01 * (
                    np.square(gradient / clip_factor) - second_moment
                )
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for each weight array in order, using backpropagation through time."""
        symbols, tape = _stack_bidirectional(windows), []
        states = self._run(symbols, tape)
        mask = windows != PAD_ID
        d_logits = self._read_out(windows, states)
        d_logits[:, labels, np.arange(len(labels))] -= mask
        d_logits /= mask.sum()
        d_dir_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_dir_logits.swapaxes(2, 3) @ self.output

        d_gates = np.empty((len(tape), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next_state = 0
        for step, ((update, reset, candidate), hidden_proj) in reversed(
            list(enumerate(tape))
        ):
            d_state = d_states[step] + d_next_state
            d_gate = d_gates[step]
            prev_state = states[step]
            d_gate[_PROPOSAL] = d_state * (1 - update) * (1 - candidate * candidate)
            d_gate[_UPDATE] = (
                d_state * (prev_state - candidate) * 2 * update * (1 - update)
            )
            d_gate[_RESET] = d_gate[_PROPOSAL] * hidden_proj * 2 * reset * (1 - reset)
            d_hidden_proj = d_gate.copy()
            d_hidden_proj[_PROPOSAL] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_next_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        flat_idx = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)
            .take(symbols, axis=1)
            .swapaxes(0, 1)
        )
        d_inputs = np.bincount(
            flat_idx.ravel(), d_gates.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        return [
            d_inputs,
            d_recurrent,
            (d_dir_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def _run(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return hidden states with shape ``(step, direction, window, unit)``, including the initial zero state."""
        states = np.zeros(
            (len(symbols) + 1, *symbols.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        for symbol, prev_state, next_state in zip(symbols, states, states[1:]):
            gates = self.inputs.take(symbol, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:_PROPOSAL], gates
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and cannot overflow.
            sigmoid_gates += hidden_proj[:_PROPOSAL]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if tape is not None:
                tape.append((gates, hidden_proj[_PROPOSAL]))
        return states

    def _read_out(self, windows: np.ndarray, states: np.ndarray) -> np.ndarray:
        dir_logits = self.output @ states[1:].swapaxes(2, 3)
        logits = dir_logits[:, 0] + dir_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows != PAD_ID) / exp_logits.sum(axis=1))[:, None]


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1, dtype=np.intp)
