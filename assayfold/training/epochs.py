"""The training loop: train all folds together, validate every epoch and track the best one."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Protocol

import numpy as np

from assayfold.functions.cells import COMPARISON_DECIMALS
from assayfold.models.base import Model
from assayfold.training.examples import TrainingSet


@dataclass(frozen=True)
class FoldState:
    """The state needed to resume training the model that holds out ``fold``.

    ``history`` holds the loss, step, learning rate and validation metrics of each completed epoch.
    """

    fold: int
    model: Model
    epoch: int = 0
    optimizer: dict[str, np.ndarray] = field(default_factory=dict)
    history: tuple[dict[str, Any], ...] = ()

    @property
    def best_epoch(self) -> int:
        """The highest-scoring epoch (earliest on ties), or the last epoch if all scores are NaN."""
        scores = {
            epoch: round(metrics["score"], COMPARISON_DECIMALS)
            for epoch, metrics in enumerate(self.history, 1)
            if not math.isnan(metrics["score"])
        }
        return max(scores, key=scores.get, default=self.epoch)

    @property
    def best_metrics(self) -> dict[str, float]:
        """The loss and metrics of the best epoch."""
        return self.history[self.best_epoch - 1]

    def after_epoch(
        self,
        model: Model,
        loss: float,
        learning_rate: float,
        n_steps: int = 1,
        **optimizer: np.ndarray,
    ) -> FoldState:
        """Return the state after one more epoch, without that epoch's validation metrics yet."""
        epoch = self.epoch + 1
        train_metrics = {
            "train_loss": loss,
            "learning_rate": learning_rate,
            "global_step": epoch * n_steps,
        }
        return FoldState(
            self.fold, model, epoch, optimizer, (*self.history, train_metrics)
        )

    def noting(self, **updates: Any) -> FoldState:
        """Return a copy with ``updates`` merged into the latest history entry."""
        return replace(self, history=(*self.history[:-1], self.history[-1] | updates))

    def following(self, previous: FoldState) -> FoldState:
        """Return a copy with the up-to-date history of ``previous`` plus this epoch's entry."""
        return replace(self, history=(*previous.history, self.history[-1]))


class Learner(Protocol):
    """Interface for training one model per held-out fold on the remaining folds."""

    name: str
    # When epochs need no pass over the data, it is cheaper to validate several at once.
    epochs_per_validation: int

    def start(self, fold: int) -> FoldState:
        """Return the initial state for a fold, with a new model."""

    def train_epoch(self, states: Sequence[FoldState]) -> list[FoldState]:
        """Advance each state by one epoch."""


def run_epochs(
    dataset: TrainingSet, learner: Learner, states: Sequence[FoldState], last_epoch: int
) -> Iterator[FoldState]:
    """Train all folds up to ``last_epoch``, yielding each fold's state for every epoch."""
    latest_states = {state.fold: state for state in states}
    pending_states = [state for state in states if state.epoch < last_epoch]
    while pending_states:
        states_by_fold: dict[int, list[FoldState]] = {
            state.fold: [] for state in pending_states
        }
        for _ in range(learner.epochs_per_validation):
            updated_states = learner.train_epoch(pending_states)
            for state in updated_states:
                states_by_fold[state.fold].append(state)
            pending_states = [
                state for state in updated_states if state.epoch < last_epoch
            ]
            if not pending_states:
                break
        models = {
            fold: [state.model for state in fold_states]
            for fold, fold_states in states_by_fold.items()
        }
        validated_states = [
            state.noting(**metrics)
            for fold, fold_metrics in dataset.validate(models).items()
            for state, metrics in zip(states_by_fold[fold], fold_metrics, strict=True)
        ]
        for state in sorted(validated_states, key=lambda state: state.epoch):
            latest_states[state.fold] = state.following(latest_states[state.fold])
            yield latest_states[state.fold]
