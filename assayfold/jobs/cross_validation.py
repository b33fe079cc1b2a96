"""Checkpointed cross-validation, from model initialisation to publishing the manifest."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame

from assayfold.models.base import Model
from assayfold.operators.metrics import METRICS
from assayfold.operators.train_logs import summarize_folds
from assayfold.runtime import materialize, create_small_dataframe
from assayfold.sources.configs import TrainSettings
from assayfold.sources.csv_files import out_of_fold_columns, write_csv
from assayfold.sources.files import SharedPath
from assayfold.sources.manifests import MANIFEST_NAME, ManifestEntry, Manifest
from assayfold.training.checkpoints import CheckpointFolder
from assayfold.training.epochs import FoldState, Learner, run_epochs
from assayfold.training.examples import TrainingSet
from assayfold.training.run_log import RunLog

OOF_FILENAME = "oof_predictions.csv"
FOLD_METRICS_FILENAME = "fold_metrics.csv"

_FOLD_REPORT_SCHEMA = (
    "fold int, n_train bigint, n_val bigint, baseline_rmse double, best_epoch int, "
    "epoch_scores array<double>, " + ", ".join(f"{name} double" for name in METRICS)
)

# Settings that may change when resuming a run because they do not affect the models.
_RESUME_OVERRIDABLE_SETTINGS = {"output_root", "save_total_limit", "eval_batch_size"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """Outputs of a completed cross-validation run."""

    manifest_path: str
    fold_report: DataFrame
    out_of_fold: DataFrame
    train_log: DataFrame


class CrossValidation:
    """Trains one model per fold, writing outputs to ``settings.output_root``.

    Training resumes if that directory contains checkpoints from the same run.
    """

    def __init__(
        self, data: TrainingSet, learner: Learner, settings: TrainSettings
    ) -> None:
        if min(settings.num_epochs, settings.eval_batch_size) < 1:
            raise ValueError("num_epochs and eval_batch_size must be at least 1")
        self.data = replace(data, batch_size=settings.eval_batch_size)
        self.learner, self.settings = learner, settings
        self.root = SharedPath(data.rows.sparkSession, settings.output_root)
        self.folders = {
            fold: CheckpointFolder(
                self.root / f"fold{fold}", settings.max_len, self._signature()
            )
            for fold in data.folds
        }
        self.states: dict[int, FoldState] = {}
        for fold, folder in self.folders.items():
            checkpoint = folder.find()
            self.states[fold] = checkpoint[1] if checkpoint else learner.start(fold)
        self.run_log = RunLog(self.root, settings)

    def train(self, until_epoch: int) -> None:
        """Train every fold up to ``until_epoch``, checkpointing and logging after each epoch."""
        num_epochs = self.settings.num_epochs
        save_limit = self.settings.save_total_limit
        states = list(self.states.values())
        start_times = dict.fromkeys(self.states, time.monotonic())
        self.run_log.extend(states)
        for state in run_epochs(
            self.data, self.learner, states, min(until_epoch, num_epochs)
        ):
            fold, epoch, now = state.fold, state.epoch, time.monotonic()
            folder, elapsed, start_times[fold] = (
                self.folders[fold],
                now - start_times[fold],
                now,
            )
            state = state.noting(ckpt_path=str(folder.file_for(epoch)), seconds=elapsed)
            state = self.states[fold] = state.following(self.states[fold])
            folder.save(state)
            # Until the final epoch, retain the latest checkpoint (for resuming) and the best.
            folder.retain(
                state, save_limit if epoch == num_epochs else max(save_limit, 2)
            )
            log.info(
                "fold %d, epoch %d: score %.6f", fold, epoch, state.history[-1]["score"]
            )
            if all(fold_state.epoch >= epoch for fold_state in self.states.values()):
                self.run_log.extend(self.states.values())

    def finish(self) -> Release:
        """Train the remaining epochs, write the reports, and publish the manifest last."""
        self.train(self.settings.num_epochs)
        entries, models = self._best_checkpoints()
        oof_df = materialize(self.data.out_of_fold(models), "out-of-fold")
        report_df = self._fold_report()
        reports = {
            OOF_FILENAME: oof_df.orderBy("smiles").select(out_of_fold_columns()),
            FOLD_METRICS_FILENAME: report_df.drop("epoch_scores").coalesce(1),
        }
        for filename, df in reports.items():
            if not (self.root / filename).exists():
                write_csv(df, str(self.root / filename))
        manifest_path = self.root / MANIFEST_NAME
        if not manifest_path.exists():
            manifest = Manifest(
                self.learner.name,
                self.settings.max_len,
                entries,
                canonicalizer=self.settings.canonicalizer,
            )
            manifest.publish(manifest_path)
        return Release(str(manifest_path), report_df, oof_df, self.run_log.read())

    def _best_checkpoints(self) -> tuple[tuple[ManifestEntry, ...], dict[int, Model]]:
        """Load each fold's best checkpoint according to the training log."""
        entries, models = [], {}
        best_df = summarize_folds(self.run_log.read()).select(
            "fold", "best_epoch", "best_score"
        )
        for fold, epoch, score in sorted(best_df.collect()):
            checkpoint = self.folders[fold].find(int(epoch))
            if checkpoint is None:
                raise FileNotFoundError(
                    f"the best checkpoint in {self.folders[fold].path} is lost"
                )
            path, best_state = checkpoint
            entries.append(ManifestEntry(fold, best_state.epoch, score, path))
            models[fold] = best_state.model
        return tuple(entries), models

    def _fold_report(self) -> DataFrame:
        records = [
            {
                "fold": fold,
                "n_train": self.data.n_train(fold),
                "n_val": self.data.folds[fold].size,
                "baseline_rmse": self.data.baseline_rmse(fold),
                "best_epoch": state.best_epoch,
                "epoch_scores": [metrics["score"] for metrics in state.history],
                **state.best_metrics,
            }
            for fold, state in self.states.items()
        ]
        return create_small_dataframe(self.root.spark, records, _FOLD_REPORT_SCHEMA)

    def _signature(self) -> dict:
        names = [
            field.name
            for field in fields(TrainSettings)
            if field.name not in _RESUME_OVERRIDABLE_SETTINGS
        ]
        return {
            "learner": self.learner.name,
            "settings": {name: getattr(self.settings, name) for name in names},
            "folds": [
                (fold, stats.size, f"{stats.mean:.7f}")
                for fold, stats in self.data.folds.items()
            ],
        }
