"""Data-parallel mini-batch training of networks with AdamW.

Rows are assigned to batches by a seeded hash. In each step, the tasks sum one batch's gradients for
all fold models, excluding each model's held-out fold. The models are therefore independent of the
partitioning, and only weights and gradients are transferred.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.models.base import Network
from assayfold.models.inputs import InputBatch
from assayfold.runtime import BoundedBroadcast, materialize
from assayfold.sources.configs import TrainSettings
from assayfold.training.epochs import FoldState
from assayfold.training.examples import TrainingSet
from assayfold.training.reduce import compute_fan_in, reduce_partitions
from assayfold.training.schedules import Schedule

# Standard AdamW moment decay rates, epsilon to avoid division by zero, and gradient clipping norm.
_BETA1 = 0.9
_BETA2 = 0.999
_EPSILON = 1e-8
_MAX_GRADIENT_NORM = 1.0


class MinibatchTrainer:
    """Trains networks epoch by epoch on ``rows`` with ``fold``, ``input`` and ``label`` columns."""

    def __init__(self, rows: DataFrame, n_rows: int, settings: TrainSettings) -> None:
        if min(settings.train_batch_size, settings.max_steps_per_epoch) < 1:
            raise ValueError(
                "train_batch_size and max_steps_per_epoch must be at least 1"
            )
        self._settings = settings
        requested_batches = math.ceil(n_rows / settings.train_batch_size)
        self._n_batches = min(requested_batches, settings.max_steps_per_epoch)
        self._schedule = Schedule(
            settings.lr_scheduler_type,
            settings.learning_rate,
            settings.warmup_ratio,
            settings.lr_cycles,
        )
        batch_id = F.pmod(
            F.xxhash64(F.lit(settings.seed), *rows.columns), self._n_batches
        )
        batched_df = rows.select("fold", "input", "label", batch_id.alias("batch"))
        # Sort the files by batch so that each step can skip the data pages of other batches.
        self._rows = materialize(batched_df.sortWithinPartitions("batch"), "batches")

    def train_epoch(self, states: Sequence[FoldState]) -> list[FoldState]:
        """Train all fold models for one epoch, sharing a single pass over each batch."""
        optimizers = [_AdamW(state, self._settings.weight_decay) for state in states]
        for batch_id in range(self._n_batches):
            networks = [
                (optimizer.state.fold, optimizer.network) for optimizer in optimizers
            ]
            for optimizer, totals in zip(
                optimizers, self._gradients(batch_id, networks)
            ):
                epochs_done = optimizer.state.epoch + (batch_id + 0.5) / self._n_batches
                optimizer.step(
                    totals, self._schedule.rate(epochs_done / self._settings.num_epochs)
                )
        return [optimizer.finish_epoch(self._n_batches) for optimizer in optimizers]

    def _gradients(
        self, batch_id: int, networks: list[tuple[int, Network]]
    ) -> list[np.ndarray]:
        with BoundedBroadcast(networks, "the networks") as broadcast_networks:
            return reduce_partitions(
                self._rows.filter(F.col("batch") == batch_id),
                lambda record_batches: _sum_losses_and_gradients(
                    broadcast_networks.value, record_batches
                ),
                lambda left, right: list(map(np.add, left, right)),
                compute_fan_in(sum(_count_weights(network) for _, network in networks)),
            )


class NetworkLearner(MinibatchTrainer):
    """Trains a copy of ``network`` per fold, initialising its bias to the mean training label."""

    epochs_per_validation = 1

    def __init__(
        self, network: Network, data: TrainingSet, settings: TrainSettings
    ) -> None:
        super().__init__(data.rows, data.n_rows, settings)
        self.name = settings.model_name or network.architecture
        self._network, self._data = network, data

    def start(self, fold: int) -> FoldState:
        """Return a fold's initial state, with an untrained copy of the network."""
        weights = self._network.weights
        bias = np.full_like(weights["bias"], self._data.train_mean(fold))
        return FoldState(
            fold, replace(self._network, weights={**weights, "bias": bias})
        )


def _sum_losses_and_gradients(
    networks: list[tuple[int, Network]], record_batches: Iterator[pa.RecordBatch]
) -> list[np.ndarray]:
    """Return a flat array of sums per network: [training row count, squared error, *gradient]."""
    totals = [np.zeros(2 + _count_weights(network)) for _, network in networks]
    for record_batch in record_batches:
        inputs = InputBatch(record_batch["input"])
        labels = record_batch["label"].to_numpy()
        for total, (held_out_fold, network) in zip(totals, networks):
            train_mask = record_batch["fold"].to_numpy() != held_out_fold
            loss, gradients = network.gradient(inputs, labels, train_mask)
            total += np.hstack(
                [
                    train_mask.sum(),
                    loss,
                    *(gradients[name].ravel() for name in network.weights),
                ]
            )
    return totals


class _AdamW:
    """Updates a private copy of the weights. Weight decay applies to matrices, not biases or gains."""

    def __init__(self, state: FoldState, weight_decay: float) -> None:
        self.state = state
        arrays = state.model.weights.values()
        self.weights = np.concatenate([array.ravel() for array in arrays])
        self.network = _with_weights(state.model, self.weights)
        self.decay = np.concatenate(
            [np.full(a.size, weight_decay * (a.ndim > 1)) for a in arrays]
        )
        self.first = state.optimizer.get("first", np.zeros(len(self.weights)))
        self.second = state.optimizer.get("second", np.zeros(len(self.weights)))
        self.steps = float(state.optimizer.get("steps", 0))
        self.n_rows = 0
        self.loss_sum = 0.0
        self.rate = 0.0

    def step(self, totals: np.ndarray, learning_rate: float) -> None:
        if not totals[0]:
            return
        self.n_rows += totals[0]
        self.loss_sum += totals[1]
        self.rate, gradient = learning_rate, totals[2:] / totals[0]
        gradient /= max(np.sqrt(gradient @ gradient) / _MAX_GRADIENT_NORM, 1.0)
        self.steps += 1
        self.first = _BETA1 * self.first + (1 - _BETA1) * gradient
        self.second = _BETA2 * self.second + (1 - _BETA2) * gradient * gradient
        scale = np.sqrt(self.second / (1 - _BETA2**self.steps)) + _EPSILON
        direction = self.first / (1 - _BETA1**self.steps) / scale
        self.weights -= learning_rate * (direction + self.decay * self.weights)

    def finish_epoch(self, n_steps: int) -> FoldState:
        optimizer_state = {
            "first": self.first,
            "second": self.second,
            "steps": np.array(self.steps),
        }
        loss = self.loss_sum / self.n_rows
        return self.state.after_epoch(
            self.network, loss, self.rate, n_steps, **optimizer_state
        )


def _count_weights(network: Network) -> int:
    return sum(array.size for array in network.weights.values())


def _with_weights(network: Network, flat_weights: np.ndarray) -> Network:
    """Return a copy of the network whose weights are views into ``flat_weights``."""
    end_offsets = np.cumsum([array.size for array in network.weights.values()])
    chunks = zip(network.weights.items(), np.split(flat_weights, end_offsets[:-1]))
    weights = {
        name: chunk.reshape(original.shape) for (name, original), chunk in chunks
    }
    return replace(network, weights=weights)
