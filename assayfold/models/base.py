"""Model protocols for training and scoring."""

from __future__ import annotations

from typing import Any, Protocol

import numpy as np

from assayfold.models.inputs import InputBatch


class Predictor(Protocol):
    """The interface a trained regressor must implement for scoring."""

    def predict(self, batch: InputBatch) -> np.ndarray:
        """Return one pIC50 per row. Each prediction is independent of the rest of the batch."""


class Model(Predictor, Protocol):
    """A regressor that can be saved as a checkpoint."""

    architecture: str

    def to_checkpoint(self) -> dict[str, Any]:
        """Serialise the model to a JSON-compatible dict that includes its ``architecture``."""


class Network(Model, Protocol):
    """A model trained by gradient descent, implemented as a dataclass with named ``weights``."""

    weights: dict[str, np.ndarray]

    def gradient(
        self, batch: InputBatch, labels: np.ndarray, mask: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the sum of squared errors and weight gradients for rows selected by ``mask``."""
