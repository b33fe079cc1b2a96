"""Fit linear models for all folds in a single pass over the data.

The squared error of a linear model and its gradient depend only on the means and covariances of the
data. These sufficient statistics are aggregated once per fold. Any number of folds, penalties and
full-batch epochs then require only small matrix operations.
"""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from assayfold.models.inputs import Tokenizer
from assayfold.models.linear import LinearModel, linear_features
from assayfold.training.epochs import FoldState
from assayfold.training.examples import TrainingSet
from assayfold.training.reduce import compute_fan_in, reduce_partitions

# (row count, active feature indices, mean vector, scatter matrix). The means and the scatter matrix
# (centred sums of products) cover the active features followed by the label.
_ScatterStats = tuple[int, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SquaredError:
    """The mean squared error on a training set, as a function of a linear model.

    The moments cover only the active features, indexed by ``used``. All other weights stay 0.
    """

    used: np.ndarray
    feature_mean: np.ndarray
    label_mean: float
    feature_covariance: np.ndarray
    label_covariance: np.ndarray
    label_variance: float
    tokenizer: Tokenizer | None
    bounds: tuple[float, float] | None

    def centred(self, weights: np.ndarray) -> LinearModel:
        """Build a model from the active feature weights, with the bias set for zero mean error."""
        all_weights = np.zeros(
            len(self.tokenizer.tokens if self.tokenizer else self.used)
        )
        all_weights[self.used] = weights
        bias = self.label_mean - self.feature_mean @ weights
        return LinearModel(all_weights, bias, self.tokenizer, self.bounds)

    def mean_error(self, model: LinearModel) -> float:
        """Return the model's mean signed error."""
        return (
            self.feature_mean @ model.weights[self.used] + model.bias - self.label_mean
        )

    def error_covariance(self, model: LinearModel) -> np.ndarray:
        """Return the covariance of each active feature with the model's error."""
        return (
            self.feature_covariance @ model.weights[self.used] - self.label_covariance
        )

    def of(self, model: LinearModel) -> float:
        """Return the model's mean squared error."""
        weights = model.weights[self.used]
        explained_variance = weights @ (
            self.label_covariance - self.error_covariance(model)
        )
        return (
            max(self.label_variance - explained_variance, 0.0)
            + self.mean_error(model) ** 2
        )

    def minimiser(self, penalty: float) -> LinearModel:
        """Solve ridge regression with the given L2 ``penalty``; the bias is not regularised.

        Without a penalty, a constant feature gets a weight of 0.
        """
        regularised_covariance = self.feature_covariance + penalty * np.eye(
            len(self.feature_mean)
        )
        return self.centred(
            np.linalg.lstsq(regularised_covariance, self.label_covariance)[0]
        )


def compute_training_errors(
    data: TrainingSet, tokenizer: Tokenizer | None = None
) -> dict[int, SquaredError]:
    """Return each fold's training loss function, computed from the other folds only.

    With a tokenizer, the inputs are structures. Their token counts can lie far outside the training
    distribution, so predictions are clipped to the range of the training labels.
    """

    def compute_fold_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> dict[int, _ScatterStats]:
        partition_stats: dict[int, _ScatterStats] = {}
        for batch in batches:
            feature_indices, features = linear_features(
                tokenizer, batch["input"]
            ).compact()
            vectors = np.column_stack([features, batch["label"].to_numpy()])
            folds = batch["fold"].to_numpy()
            batch_stats = {
                int(fold): _compute_scatter_stats(
                    feature_indices, vectors[folds == fold]
                )
                for fold in np.unique(folds)
            }
            partition_stats = _merge_fold_stats(partition_stats, batch_stats)
        return partition_stats

    n_features = len(tokenizer.tokens) if tokenizer else data.width
    stats_by_fold = reduce_partitions(
        data.rows.select("fold", "input", "label"),
        compute_fold_stats,
        _merge_fold_stats,
        compute_fan_in(len(data.folds) * (n_features + 1) ** 2),
    )
    errors = {}
    for fold in data.folds:
        train_stats = (
            stats_by_fold[other_fold] for other_fold in data.folds if other_fold != fold
        )
        count, feature_indices, mean, scatter = functools.reduce(
            _merge_scatter_stats, train_stats
        )
        covariance = scatter / count
        errors[fold] = SquaredError(
            used=feature_indices,
            feature_mean=mean[:-1],
            label_mean=mean[-1],
            feature_covariance=covariance[:-1, :-1],
            label_covariance=covariance[:-1, -1],
            label_variance=covariance[-1, -1],
            tokenizer=tokenizer,
            bounds=data.train_range(fold) if tokenizer else None,
        )
    return errors


@dataclass(frozen=True)
class _FullBatchLearner(ABC):
    """Base learner that takes one step per epoch, from zero weights and a mean-label bias."""

    errors: dict[int, SquaredError]
    weight_decay: float

    epochs_per_validation = 25

    def start(self, fold: int) -> FoldState:
        objective = self.errors[fold]
        return FoldState(fold, objective.centred(np.zeros_like(objective.feature_mean)))

    def train_epoch(self, states: Sequence[FoldState]) -> list[FoldState]:
        return [self._step(state, self.errors[state.fold]) for state in states]

    @abstractmethod
    def _step(self, state: FoldState, objective: SquaredError) -> FoldState:
        """Run one epoch and return the updated state."""


@dataclass(frozen=True)
class GradientDescent(_FullBatchLearner):
    """Full-batch gradient descent with one step per epoch at a fixed ``learning_rate``."""

    learning_rate: float

    name = "linear-head"

    def _step(self, state: FoldState, objective: SquaredError) -> FoldState:
        model = state.model
        mean_error = objective.mean_error(model)
        gradient = 2 * (
            objective.error_covariance(model) + mean_error * objective.feature_mean
        )
        weights = model.weights[objective.used]
        gradient += self.weight_decay * weights
        updated_model = replace(
            objective.centred(weights - self.learning_rate * gradient),
            bias=model.bias - self.learning_rate * 2 * mean_error,
        )
        return state.after_epoch(
            updated_model, objective.of(updated_model), self.learning_rate
        )


class ConjugateGradient(_FullBatchLearner):
    """Runs one exact line search per epoch along conjugate directions; needs no learning rate."""

    name = "token-linear"

    def _step(self, state: FoldState, objective: SquaredError) -> FoldState:
        weights = state.model.weights[objective.used]
        hessian = objective.feature_covariance + self.weight_decay * np.eye(
            len(weights)
        )
        neg_gradient = (
            -objective.error_covariance(state.model) - self.weight_decay * weights
        )
        prev_direction = state.optimizer.get("direction", np.zeros_like(weights))

        def compute_coefficient(direction: np.ndarray, vector: np.ndarray) -> float:
            curvature = direction @ hessian @ direction
            return direction @ vector / curvature if curvature > 1e-24 else 0.0

        direction = neg_gradient - prev_direction * compute_coefficient(
            prev_direction, hessian @ neg_gradient
        )
        step_size = compute_coefficient(direction, neg_gradient)
        updated_model = objective.centred(weights + step_size * direction)
        return state.after_epoch(
            updated_model, objective.of(updated_model), step_size, direction=direction
        )


def _compute_scatter_stats(
    feature_indices: np.ndarray, vectors: np.ndarray
) -> _ScatterStats:
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    return len(vectors), feature_indices, mean, centred.T @ centred


def _merge_scatter_stats(left: _ScatterStats, right: _ScatterStats) -> _ScatterStats:
    """Merge scatter statistics, avoiding the catastrophic cancellation of raw sums of squares."""
    feature_indices = np.union1d(left[1], right[1])
    means = np.zeros((2, len(feature_indices) + 1))
    scatter = np.zeros((len(feature_indices) + 1,) * 2)
    for side, (_, side_indices, mean, side_scatter) in enumerate((left, right)):
        positions = np.append(
            np.searchsorted(feature_indices, side_indices), len(feature_indices)
        )
        means[side, positions] = mean
        scatter[np.ix_(positions, positions)] += side_scatter
    count = left[0] + right[0]
    delta = means[1] - means[0]
    between_scatter = np.outer(delta, delta) * (left[0] * right[0] / count)
    return (
        count,
        feature_indices,
        means[0] + delta * (right[0] / count),
        scatter + between_scatter,
    )


def _merge_fold_stats(
    left: dict[int, _ScatterStats], right: dict[int, _ScatterStats]
) -> dict[int, _ScatterStats]:
    return (
        left
        | right
        | {
            fold: _merge_scatter_stats(left[fold], right[fold])
            for fold in left
            if fold in right
        }
    )
