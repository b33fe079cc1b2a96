"""Fine-tune a released ensemble on new labels and publish the result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.models.loading import load_model
from assayfold.operators.scoring import Ensemble
from assayfold.runtime import constant
from assayfold.sources.configs import TrainSettings
from assayfold.sources.files import SharedPath
from assayfold.sources.manifests import MANIFEST_NAME, ManifestEntry, FileRegistry
from assayfold.training.checkpoints import CheckpointFolder
from assayfold.training.epochs import FoldState
from assayfold.training.examples import TrainingSet
from assayfold.training.minibatch import MinibatchTrainer


def warm_start(
    data: TrainingSet, ensemble: Ensemble, settings: TrainSettings
) -> DataFrame:
    """Fine-tune each manifest entry whose fold is in ``data``, holding that fold out.

    Write the new checkpoints and manifest to ``settings.output_root``. Return one row per
    fine-tuned entry, with the training and validation RMSE of the old and new checkpoints.
    """
    manifest = ensemble.manifest
    spark = data.rows.sparkSession
    entry_indices = [
        i for i, entry in enumerate(manifest.entries) if entry.fold in data.folds
    ]
    if not entry_indices:
        raise ValueError("none of the ensemble's folds occurs in the data")
    models = {
        i: load_model(ensemble.checkpoints[i], manifest.max_len) for i in entry_indices
    }
    states = [FoldState(manifest.entries[i].fold, model) for i, model in models.items()]
    trainer = MinibatchTrainer(data.rows, data.n_rows, settings)
    for _ in range(settings.num_epochs):
        states = trainer.train_epoch(states)

    root = SharedPath(spark, settings.output_root)
    models_by_fold = {
        fold: [state.model for state in states if state.fold == fold]
        for fold in data.folds
    }
    metrics = data.validate(models_by_fold)
    entries = []
    for i, state in zip(entry_indices, states):
        path = CheckpointFolder(root / f"entry{i + 1}", manifest.max_len).save(state)
        entries.append(
            ManifestEntry(
                state.fold, state.epoch, metrics[state.fold].pop(0)["score"], path
            )
        )
    replace(manifest, entries=tuple(entries)).publish(root / MANIFEST_NAME)

    fine_tuned = Ensemble.load(
        FileRegistry(spark), str(root / MANIFEST_NAME), batch_size=ensemble.batch_size
    )
    return _compare_ensembles(data, ensemble, fine_tuned, entry_indices)


def _compare_ensembles(
    data: TrainingSet, before: Ensemble, after: Ensemble, entry_indices: list[int]
) -> DataFrame:
    """Evaluate both ensembles in one pass; ``entry_indices`` maps new entries to old ones."""
    entry_pairs = [
        {
            "old": old_index,
            "new": new_index,
            "held_out": after.manifest.entries[new_index].fold,
        }
        for new_index, old_index in enumerate(entry_indices)
    ]
    scored = data.rows.select(
        "fold",
        "label",
        before.fold_predictions("input").alias("before"),
        after.fold_predictions("input").alias("after"),
    ).select(
        "*",
        F.inline(
            constant(entry_pairs, "array<struct<old int, new int, held_out int>>")
        ),
    )
    is_validation = F.col("fold") == F.col("held_out")
    split_filters = {"train": ~is_validation, "val": is_validation}
    errors = {
        "before": F.get("before", "old") - F.col("label"),
        "after": F.get("after", "new") - F.col("label"),
    }
    metrics = scored.groupBy((F.col("old") + 1).alias("entry_no"), "held_out").agg(
        *(
            F.count_if(in_split).alias(f"n_{split}")
            for split, in_split in split_filters.items()
        ),
        *(
            F.sqrt(F.avg(F.when(in_split, error * error))).alias(
                f"{split}_rmse_{stage}"
            )
            for stage, error in errors.items()
            for split, in_split in split_filters.items()
        ),
    )
    return metrics.withColumnRenamed("held_out", "fold")
