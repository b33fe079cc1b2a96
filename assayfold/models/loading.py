"""The default model loader."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from assayfold.models.base import Model
from assayfold.models.linear import LinearModel
from assayfold.models.pooled import PooledNetwork

ARCHITECTURES = {
    model_cls.architecture: model_cls for model_cls in (LinearModel, PooledNetwork)
}


def load_model(checkpoint: Mapping[str, Any], max_len: int) -> Model:
    """Load a model from a checkpoint, defaulting to ``PooledNetwork`` if no architecture is set."""
    model_cls = ARCHITECTURES.get(
        checkpoint.get("architecture", PooledNetwork.architecture)
    )
    if model_cls is None or "bias" not in checkpoint:
        path = checkpoint.get("ckpt_path")
        raise ValueError(
            f"checkpoint {path} holds no built-in model; give it a model loader"
        )
    return model_cls.from_checkpoint(checkpoint, max_len)
