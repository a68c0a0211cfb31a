"""A NumPy bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (steps, windows, features), with a mask marking the non-padding steps. Both
directions run as one batch, and states keep the windows on the last axis so that gates are
contiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(features: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Matrix rows are ordered reset gate, update gate, candidate."""
    shapes = {
        "input": (2, 3 * hidden, features),
        "recurrent": (2, 3 * hidden, hidden),
        "attention": (2 * hidden,),
        "output": (2 * hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _StepCache(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ForwardPass:
    """Compute ``logits`` per window. With ``training``, cache activations for ``gradients``."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ) -> None:
        self._weights = weights
        self._inputs = _stack_bidirectional(inputs)
        self._mask = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
        self._steps: list[_StepCache] = []
        hidden = weights["recurrent"].shape[2]
        state = np.zeros((2, hidden, inputs.shape[1]), inputs.dtype)
        self._states = np.empty(
            (len(inputs), 2 * hidden, inputs.shape[1]), inputs.dtype
        )
        for step in range(len(inputs)):
            x_proj = weights["input"] @ self._inputs[step].mT + weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, :-hidden] + h_proj[:, :-hidden])
            candidate = np.tanh(
                x_proj[:, -hidden:] + gates[:, :hidden] * h_proj[:, -hidden:]
            )
            if training:
                self._steps.append(
                    _StepCache(state, gates, h_proj[:, -hidden:], candidate)
                )
            state = state + gates[:, hidden:] * self._mask[step] * (candidate - state)
            self._states[step, :hidden], self._states[-1 - step, hidden:] = state

        scores = np.where(mask, weights["attention"] @ self._states, -1e9)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = np.einsum("sw,shw->hw", self._attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients using backpropagation through time."""
        weights = self._weights
        states = self._states
        attention = self._attention
        hidden = weights["recurrent"].shape[2]
        d_pooled = weights["output"][:, None] * d_logits
        d_attention = np.einsum("hw,shw->sw", d_pooled, states)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_states = attention[:, None] * d_pooled
        d_states += d_scores[:, None] * weights["attention"][:, None]
        d_states = np.stack([d_states[:, :hidden], d_states[::-1, hidden:]], axis=1)

        d_x_proj = np.empty((len(states), 2, 3 * hidden, len(d_logits)), states.dtype)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_state = 0
        for step, (prev_state, gates, h_proj, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = d_state + d_states[step]
            d_update = d_state * self._mask[step]
            d_candidate = d_update * gates[:, hidden:] * (1 - candidate**2)
            d_gates = np.concatenate(
                [d_candidate * h_proj, d_update * (candidate - prev_state)], 1
            )
            d_gates *= gates * (1 - gates)
            d_x_proj[step] = np.concatenate([d_gates, d_candidate], axis=1)
            d_h_proj = np.concatenate(
                [d_gates, d_candidate * gates[:, :hidden]], axis=1
            )
            d_recurrent += d_h_proj @ prev_state.mT
            d_state = (
                d_state
                - d_update * gates[:, hidden:]
                + weights["recurrent"].mT @ d_h_proj
            )

        d_inputs = d_x_proj.mT @ weights["input"]
        d_weights = {
            "input": (d_x_proj @ self._inputs).sum(axis=0),
            "recurrent": d_recurrent,
            "gate_bias": d_x_proj.sum(axis=(0, 3))[:, :, None],
            "attention": np.einsum("sw,shw->h", d_scores, states),
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba) with the default decay rates. Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = dict.fromkeys(weights, 0.0)
        self._squares = dict.fromkeys(weights, 0.0)
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimization step with learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.999 * self._squares[name] + 0.001 * gradient**2
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
