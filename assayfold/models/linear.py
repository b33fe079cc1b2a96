"""A linear regressor on feature vectors, or on the token counts of a structure."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa

from assayfold.models.inputs import InputBatch, SparseMatrix, Tokenizer, as_matrix

# Token counts saturate around this value to avoid extreme predictions for polymers.
SATURATION_COUNT = 12.0


def linear_features(tokenizer: Tokenizer | None, inputs: pa.Array) -> SparseMatrix:
    """Return the input vectors or, given a tokenizer, the structures' saturating token counts."""
    if tokenizer is None:
        return as_matrix(inputs)
    rows, columns, counts = tokenizer.counts(inputs)
    return SparseMatrix(
        rows, columns, SATURATION_COUNT * np.tanh(counts / SATURATION_COUNT)
    )


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``features . weights + bias``, clipped to ``bounds`` if set."""

    architecture: ClassVar[str] = "linear"

    weights: np.ndarray
    bias: float
    tokenizer: Tokenizer | None = None
    bounds: tuple[float, float] | None = None

    def predict(self, batch: InputBatch) -> np.ndarray:
        predictions = (
            batch.encoded(linear_features, self.tokenizer).times(self.weights)
            + self.bias
        )
        return predictions.clip(*self.bounds) if self.bounds else predictions

    def to_checkpoint(self) -> dict[str, Any]:
        return {
            "architecture": self.architecture,
            "bias": float(self.bias),
            "weights": self.weights.tolist(),
            "tokenizer": self.tokenizer and self.tokenizer.to_checkpoint(),
            "bounds": self.bounds,
        }

    @classmethod
    def from_checkpoint(
        cls, checkpoint: Mapping[str, Any], max_len: int
    ) -> LinearModel:
        tokenizer_state = checkpoint["tokenizer"]
        tokenizer = tokenizer_state and Tokenizer.from_checkpoint(
            tokenizer_state, max_len
        )
        bounds = checkpoint["bounds"] and tuple(checkpoint["bounds"])
        return cls(
            np.array(checkpoint["weights"]), checkpoint["bias"], tokenizer, bounds
        )
