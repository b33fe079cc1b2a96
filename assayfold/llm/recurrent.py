"""A bidirectional GRU with attention pooling that maps each window to one logit.

Inputs have shape ``(step, feature, window)``, and ``mask`` marks the non-padding steps of each
window. Both directions are computed together, along an extra axis after the step axis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from assayfold.llm.fitting import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Return random initial weights, with update, reset and candidate rows for each direction."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.3 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": np.zeros(2 * n_hidden),
        "intercept": np.zeros(1),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


@dataclass(frozen=True)
class Activations:
    """Per-window ``logits`` and the intermediate values needed for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> Activations:
    """Run the bidirectional GRU on each window and pool the states with softmax attention."""
    n = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, n, mask.shape[1]), inputs.dtype)
    states = np.empty((len(inputs), 2 * n, mask.shape[1]), inputs.dtype)
    steps = []
    for step, step_input in enumerate(bidir_inputs):
        input_proj = weights["input"] @ step_input + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n] + hidden_proj[:, : 2 * n])
        update = gates[:, :n] * bidir_mask[step]
        reset = gates[:, n:]
        candidate = np.tanh(input_proj[:, 2 * n :] + reset * hidden_proj[:, 2 * n :])
        if training:
            steps.append((state, update, reset, hidden_proj[:, 2 * n :], candidate))
        state = state + update * (candidate - state)
        states[step, :n], states[-1 - step, n:] = state
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights[
        "intercept"
    ]
    return Activations(logits, bidir_inputs, steps, states, attention)


def backward(
    weights: Weights, cache: Activations, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight gradients and input gradients."""
    n = weights["recurrent"].shape[-1]
    d_values = cache.attention * d_logits
    d_scores = d_values * (
        weights["output"] @ cache.states - (cache.logits - weights["intercept"])
    )
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_input_proj = np.empty(
        (len(cache.steps), 2, 3 * n, len(d_logits)), cache.states.dtype
    )
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    for step, (prev_state, update, reset, hidden_proj, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + np.stack([d_states[step, :n], d_states[-1 - step, n:]])
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": d_recurrent,
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tfw,tw->f", cache.states, d_scores),
        "output": np.einsum("tfw,tw->f", cache.states, d_values),
        "intercept": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
