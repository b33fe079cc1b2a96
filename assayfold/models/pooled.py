"""A small network over mean-pooled token embeddings, as stored in the ``checkpoints`` table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np

from assayfold.models.inputs import InputBatch, Tokenizer


@dataclass(frozen=True)
class PooledNetwork:
    """Predicts ``bias + head . tanh(mean of the token embeddings)``."""

    architecture: ClassVar[str] = "pooled"

    tokenizer: Tokenizer
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(
        cls, tokenizer: Tokenizer, seed: int, embedding_dim: int = 8
    ) -> PooledNetwork:
        """Return a randomly initialized network with embeddings of size ``embedding_dim``."""
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (len(tokenizer.tokens), embedding_dim))
        weights = {
            "vectors": vectors,
            "head": rng.normal(0, 1, embedding_dim),
            "bias": np.zeros(1),
        }
        return cls(tokenizer, weights)

    def predict(self, batch: InputBatch) -> np.ndarray:
        return (self._hidden(batch) * self.weights["head"]).sum(axis=1) + self.weights[
            "bias"
        ]

    def gradient(
        self, batch: InputBatch, labels: np.ndarray, mask: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        head = self.weights["head"]
        hidden = self._hidden(batch)
        errors = (hidden @ head + self.weights["bias"] - labels) * mask
        rows, tokens, freqs = batch.encoded(Tokenizer.shares, self.tokenizer)
        d_mean = 2 * errors[:, None] * head * (1 - hidden**2)
        n_tokens = len(self.tokenizer.tokens)
        d_vectors = [
            np.bincount(tokens, freqs * grad[rows], n_tokens) for grad in d_mean.T
        ]
        return errors @ errors, {
            "vectors": np.column_stack(d_vectors),
            "head": 2 * errors @ hidden,
            "bias": 2 * errors.sum(keepdims=True),
        }

    def _hidden(self, batch: InputBatch) -> np.ndarray:
        freqs = batch.encoded(Tokenizer.shares, self.tokenizer)
        return np.tanh(
            np.column_stack([freqs.times(col) for col in self.weights["vectors"].T])
        )

    def to_checkpoint(self) -> dict[str, Any]:
        vectors = zip(self.tokenizer.tokens, self.weights["vectors"].tolist())
        return {
            "architecture": self.architecture,
            "bias": self.weights["bias"].item(),
            "head": self.weights["head"].tolist(),
            "token_vectors": [
                {"token": token, "vec": vector} for token, vector in vectors
            ],
        }

    @classmethod
    def from_checkpoint(
        cls, checkpoint: Mapping[str, Any], max_len: int
    ) -> PooledNetwork:
        token_vectors = checkpoint["token_vectors"]
        weights = {
            "vectors": np.array([item["vec"] for item in token_vectors]),
            "head": np.array(checkpoint["head"]),
            "bias": np.array([checkpoint["bias"]]),
        }
        return cls(
            Tokenizer(tuple(item["token"] for item in token_vectors), max_len), weights
        )
