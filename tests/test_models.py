"""Tests for models and learning rate schedules."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from assayfold.models.inputs import SPECIAL_TOKENS, InputBatch, Tokenizer
from assayfold.models.linear import LinearModel
from assayfold.models.loading import load_model
from assayfold.models.pooled import PooledNetwork
from assayfold.training.schedules import Schedule

STRUCTURES = ["CCO", "C", "CCCCCO", "c1ccccc1Cl", "OCC[Se]CCC", "CC(C)" * 9]
TOKENIZER = Tokenizer((*SPECIAL_TOKENS, "C", "O", "c", "Cl", "Br"), 12)


def perturb_weights(network):
    rng = np.random.default_rng(1)
    return replace(
        network,
        weights={
            name: w + rng.normal(0, 0.3, w.shape) for name, w in network.weights.items()
        },
    )


NETWORKS = [perturb_weights(PooledNetwork.fresh(TOKENIZER, 0))]
MODELS = [*NETWORKS, LinearModel(np.linspace(-1, 1, 9), 7.0, TOKENIZER, (6.0, 10.0))]


def predict(model, structures):
    return model.predict(InputBatch(pa.array(structures)))


@pytest.mark.parametrize("network", NETWORKS, ids=lambda network: network.architecture)
def test_gradients_match_finite_differences(network):
    labels = np.linspace(-1, 1, len(STRUCTURES))
    rng = np.random.default_rng(2)

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        perturbed = replace(
            network, weights={**network.weights, name: network.weights[name] + delta}
        )
        return np.sum((predict(perturbed, STRUCTURES) - labels)[:-1] ** 2)

    loss, gradients = network.gradient(
        InputBatch(pa.array(STRUCTURES)), labels, labels < 0.9
    )
    assert loss == pytest.approx(compute_perturbed_loss("bias", 0), rel=1e-5)
    for name, weights in network.weights.items():
        delta = rng.normal(0, 1e-6, weights.shape)
        central_diff = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2
        assert np.sum(gradients[name] * delta) == pytest.approx(
            central_diff, rel=1e-3
        ), name


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.architecture)
def test_checkpoint_round_trip_preserves_predictions(model):
    restored = load_model(
        json.loads(json.dumps(model.to_checkpoint())), TOKENIZER.max_len
    )
    assert predict(restored, STRUCTURES).tolist() == predict(model, STRUCTURES).tolist()


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.architecture)
def test_predictions_are_independent_of_batching(model):
    unbatched = [predict(model, [structure])[0] for structure in STRUCTURES]
    assert predict(model, STRUCTURES * 7) == pytest.approx(unbatched * 7, abs=1e-12)


def test_schedules_warm_up_then_decay_or_restart():
    progress_points = [0, 0.1, 0.2, 0.4, 0.6001, 0.8, 1]
    expected = {
        "cosine_with_restarts": [0, 1, 2, 1, 2, 1, 0],
        "cosine": [0, 1, 2, 1.707, 1, 0.293, 0],
        "linear": [0, 1, 2, 1.5, 1, 0.5, 0],
        "constant_with_warmup": [0, 1, 2, 2, 2, 2, 2],
        "constant": [2] * 7,
        "inverse_sqrt": [0, 1, 2, 1.414, 1.155, 1, 0.894],
    }
    for kind, rates in expected.items():
        schedule = Schedule(kind, 2.0, 0.2, cycles=2)
        assert list(map(schedule.rate, progress_points)) == pytest.approx(
            rates, abs=1e-3
        )
    with pytest.raises(ValueError, match="unknown schedule"):
        Schedule("zigzag", 1.0, 0.1)
