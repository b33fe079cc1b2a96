"""Queries that train sequence models on structures and release them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.functions.units import to_ic50_nm
from assayfold.jobs.cross_validation import Release
from assayfold.jobs.score import write_submission
from assayfold.jobs.train import train_on_structures
from assayfold.jobs.warm_start import warm_start
from assayfold.operators.scoring import Ensemble
from assayfold.operators.structures import with_structure
from assayfold.operators.train_logs import build_learning_curves
from assayfold.plans.scoring import BULK_BATCH_SIZE, load_released_ensemble
from assayfold.runtime import new_shared_path, spread
from assayfold.sources.configs import TrainConfig, TrainSettings
from assayfold.sources.manifests import (
    DEFAULT_SUBMISSION_NAME,
    FileRegistry,
    load_release,
)
from assayfold.sources.tables import read_table
from assayfold.training.examples import TrainingSet


def _load_structure_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of_structures(spread(read_table(spark, data_dir, "molecules")))


def _train(spark: SparkSession, data_dir: str, out_dir: str | None) -> Release:
    config = TrainConfig(
        dataset_path=f"{data_dir}/molecules.parquet",
        output_root=out_dir or new_shared_path(spark, "run"),
    )
    vocab = read_table(spark, data_dir, "vocab")
    return train_on_structures(
        _load_structure_training_set(spark, data_dir), config, vocab
    )


def train_given_folds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate a sequence model on user-supplied folds and return the per-fold report."""
    return _train(spark, data_dir, out_dir).fold_report


def train_logged_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on user-supplied folds and return per-epoch metrics from the training log."""
    release = _train(spark, data_dir, out_dir)
    manifest, _ = load_release(FileRegistry(spark), release.manifest_path)
    checkpoints = release.train_log.select("fold", "seq", "global_step", "ckpt_path")
    epochs = build_learning_curves(release.train_log).join(checkpoints, ["fold", "seq"])
    return epochs.join(F.broadcast(release.fold_report), "fold").select(
        "fold",
        F.col("epoch").cast("int"),
        "n_train",
        "n_val",
        "global_step",
        "ckpt_path",
        "train_loss",
        "eval_score",
        "best_so_far",
        F.col("ckpt_path")
        .isin([entry.checkpoint for entry in manifest.entries])
        .alias("released"),
    )


def train_then_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on user-supplied folds, reload from the saved manifest and score all candidates."""
    manifest_path = _train(spark, data_dir, out_dir).manifest_path
    registry = FileRegistry(spark)
    ensemble = Ensemble.load(registry, manifest_path, batch_size=BULK_BATCH_SIZE)
    candidates = with_structure(spread(read_table(spark, data_dir, "candidates")))
    n_entries = len(ensemble.manifest.entries)
    pic50 = sum(F.get("fold_preds", index) for index in range(n_entries)) / n_entries
    scored_df = candidates.withColumn(
        "fold_preds", ensemble.fold_predictions("structure")
    ).select(
        "cand_id",
        "ext_id",
        F.coalesce(F.array_size("fold_preds"), F.lit(0)).alias("n_models"),
        "fold_preds",
        pic50.alias("pic50"),
        to_ic50_nm(pic50).alias("ic50_nm"),
    )
    submission_path = registry.beside(manifest_path, DEFAULT_SUBMISSION_NAME)
    return write_submission(scored_df, "cand_id", submission_path).rows.drop("ext_id")


def warm_start_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fine-tune the current ensemble on the molecules and release it under a new manifest."""
    ensemble = load_released_ensemble(spark, data_dir)
    settings = TrainSettings(
        output_root=out_dir or new_shared_path(spark, "run"),
        learning_rate=0.02,
        max_steps_per_epoch=2,
    )
    return warm_start(_load_structure_training_set(spark, data_dir), ensemble, settings)
