"""Per-epoch checkpoints for saving and resuming training runs."""

from __future__ import annotations

import base64
import io
import json
import re
import uuid
from typing import Any

import numpy as np

from assayfold.models.loading import load_model
from assayfold.sources.files import SharedPath
from assayfold.training.epochs import FoldState

_CHECKPOINT_NAME_PATTERN = re.compile(r"checkpoint-([0-9]+)-\w+\.json")


class CheckpointFolder:
    """The checkpoint directory of one fold's model.

    Incomplete files are ignored. File names are unique to each run attempt, so a partial write
    never blocks a retry. ``signature`` identifies the data and settings; a checkpoint with a
    different signature belongs to another run and is rejected.
    """

    def __init__(self, path: SharedPath, max_len: int, signature: Any = None) -> None:
        self.path = path
        self.max_len = max_len
        self.signature = json.loads(json.dumps(signature))
        self._start = uuid.uuid4().hex[:8]
        self._written: dict[int, SharedPath] = {}

    def file_for(self, epoch: int) -> SharedPath:
        """Return the checkpoint path for ``epoch`` in the current attempt."""
        return self.path / f"checkpoint-{epoch}-{self._start}.json"

    def save(self, state: FoldState) -> str:
        """Write a checkpoint and return its path."""
        file = self.file_for(state.epoch)
        checkpoint = {
            "signature": self.signature,
            "fold": state.fold,
            "epoch": state.epoch,
            "history": state.history,
            "model": state.model.to_checkpoint(),
            "optimizer": {
                name: _serialize_array(value) for name, value in state.optimizer.items()
            },
        }
        file.write_text(json.dumps(checkpoint))
        self._written[state.epoch] = file
        return str(file)

    def retain(self, state: FoldState, limit: int) -> None:
        """Keep the best checkpoint and the most recent others, up to ``limit`` in total.

        Only files written by the current attempt are deleted; those from earlier attempts are kept.
        """
        newest_first = [
            epoch for epoch in range(state.epoch, 0, -1) if epoch != state.best_epoch
        ]
        for epoch in newest_first[max(limit - 1, 0) :]:
            if epoch in self._written:
                self._written.pop(epoch).delete()

    def find(self, epoch: int | None = None) -> tuple[str, FoldState] | None:
        """Return the path and state of a complete checkpoint for ``epoch`` (default: latest)."""
        matches = filter(
            None, map(_CHECKPOINT_NAME_PATTERN.fullmatch, self.path.names())
        )
        for match in sorted(matches, key=lambda match: -int(match[1])):
            if epoch not in (None, int(match[1])):
                continue
            file = self.path / match[0]
            try:
                checkpoint = json.loads(file.read_text())
            except ValueError:
                continue
            if checkpoint["signature"] != self.signature:
                raise ValueError(
                    f"{file} was trained on other data or with other settings"
                )
            return str(file), self._state(checkpoint)
        return None

    def _state(self, checkpoint: dict[str, Any]) -> FoldState:
        return FoldState(
            checkpoint["fold"],
            load_model(checkpoint["model"], self.max_len),
            checkpoint["epoch"],
            {
                name: _deserialize_array(value)
                for name, value in checkpoint["optimizer"].items()
            },
            history=tuple(checkpoint["history"]),
        )


def _serialize_array(array: np.ndarray) -> str:
    """Encode an array as base64: not human-readable, but lossless and much faster than decimal."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return base64.b64encode(buffer.getvalue()).decode()


def _deserialize_array(encoded: str) -> np.ndarray:
    return np.load(io.BytesIO(base64.b64decode(encoded)), allow_pickle=False)
