"""Per-run ``train_log`` and ``run_configs`` tables, compatible with all run reports."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import COMPARISON_DECIMALS
from assayfold.sources.configs import TrainSettings
from assayfold.sources.files import SharedPath
from assayfold.sources.tables import read_table, write_records
from assayfold.training.epochs import FoldState

# Each epoch logs a training and an evaluation entry; the final epoch also logs the fold's runtime.
_ENTRIES_PER_EPOCH = 3


class RunLog:
    """Manages both tables under ``settings.output_root``; ``run_id`` is a hash of that path."""

    def __init__(self, root: SharedPath, settings: TrainSettings) -> None:
        self.run_id = zlib.crc32(root.uri().encode())
        self._root, self._settings = root, settings
        self._logged: dict[int, int] = {}
        if (root / "train_log.parquet").exists():
            latest_epochs_df = (
                self.read().groupBy("fold").agg(F.max("epoch").cast("int"))
            )
            self._logged = dict(latest_epochs_df.collect())

    def read(self) -> DataFrame:
        """Read the log entries written so far."""
        return read_table(self._root.spark, str(self._root), "train_log")

    def extend(self, states: Iterable[FoldState]) -> None:
        """Append all epochs not yet logged, backfilling any missed by an interrupted run."""
        states, now = list(states), datetime.now(UTC)
        entries = [
            {
                "run_id": self.run_id,
                "fold": state.fold,
                "epoch": epoch,
                "logged_at": now,
                **entry,
            }
            for state in states
            for epoch in range(self._logged.get(state.fold, 0) + 1, state.epoch + 1)
            for entry in self._entries(state, epoch)
        ]
        if not entries:
            return
        if not self._logged:
            self._record_config(now)
        part_path = (
            self._root / "train_log.parquet" / f"part-{uuid.uuid4().hex}.parquet"
        )
        write_records(part_path, entries, "train_log")
        self._logged |= {entry["fold"]: entry["epoch"] for entry in entries}

    def _entries(self, state: FoldState, epoch: int) -> list[dict]:
        metrics = state.history[epoch - 1]
        # If scores tie after rounding, log the earliest value so the earlier epoch wins the tie.
        rounded_score = round(metrics["score"], COMPARISON_DECIMALS)
        tied_scores = (
            m["score"]
            for m in state.history
            if round(m["score"], COMPARISON_DECIMALS) == rounded_score
        )
        entries = [
            {"loss": metrics["train_loss"], "learning_rate": metrics["learning_rate"]},
            {
                "eval_score": next(tied_scores, metrics["score"]),
                "ckpt_path": metrics["ckpt_path"],
            },
        ]
        if epoch == self._settings.num_epochs:
            entries.append({"train_runtime": sum(m["seconds"] for m in state.history)})
        return [
            {"seq": seq, "global_step": metrics["global_step"], **entry}
            for seq, entry in enumerate(entries, (epoch - 1) * _ENTRIES_PER_EPOCH)
        ]

    def _record_config(self, now: datetime) -> None:
        config_path = self._root / "run_configs.parquet"
        if not config_path.exists():
            config_items = asdict(self._settings).items()
            yaml_text = "".join(
                f'{key}: "{value}"\n'
                for key, value in config_items
                if value is not None
            )
            config = {
                "run_id": self.run_id,
                "job": "train",
                "yaml_text": yaml_text,
                "submitted_at": now,
            }
            write_records(config_path, [config], "run_configs")
