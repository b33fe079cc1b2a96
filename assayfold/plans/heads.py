"""Queries that cross-validate simple regressors on the preassigned folds of ``molecules``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.functions.cells import COMPARISON_DECIMALS
from assayfold.functions.smiles import atom_count
from assayfold.jobs.cross_validation import OOF_FILENAME, CrossValidation
from assayfold.jobs.estimators import cross_validate_estimator
from assayfold.operators.folds import filter_assigned
from assayfold.operators.structures import extract_valid_structures
from assayfold.runtime import (
    new_shared_path,
    materialize,
    create_small_dataframe,
    spread,
)
from assayfold.sources.configs import DEFAULT_MAX_LEN, TrainSettings
from assayfold.sources.csv_files import out_of_fold_columns, write_csv
from assayfold.sources.files import SharedPath
from assayfold.sources.manifests import FileRegistry, load_release
from assayfold.sources.tables import read_table
from assayfold.training.checkpoints import CheckpointFolder
from assayfold.training.epochs import FoldState, run_epochs
from assayfold.training.examples import TrainingSet
from assayfold.training.least_squares import GradientDescent, compute_training_errors

HEAD_SETTINGS = TrainSettings(num_epochs=10, learning_rate=0.1, weight_decay=0.01)


def _load_embedding_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of_embeddings(read_table(spark, data_dir, "molecules"))


def _build_gradient_descent(data: TrainingSet) -> GradientDescent:
    errors = compute_training_errors(data)
    return GradientDescent(
        errors, HEAD_SETTINGS.weight_decay, HEAD_SETTINGS.learning_rate
    )


def size_baseline_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a linear regression of potency on atom count as a baseline for other models."""
    molecules = extract_valid_structures(
        filter_assigned(spread(read_table(spark, data_dir, "molecules")))
    )
    atom_counts = molecules.select(
        "fold",
        F.array(atom_count("structure")).alias("input"),
        F.col("pic50").alias("label"),
    )
    data = TrainingSet.of(materialize(atom_counts, "sizes"))
    models = {
        fold: error.minimiser(0.0)
        for fold, error in compute_training_errors(data).items()
    }
    metrics = data.validate({fold: [model] for fold, model in models.items()})
    rows = [
        {
            "fold": fold,
            "n_train": data.n_train(fold),
            "n_val": data.folds[fold].size,
            "slope": model.weights[0],
            "intercept": model.bias,
            **metrics[fold][0],
        }
        for fold, model in models.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "fold int, n_train bigint, n_val bigint, slope double, intercept double, rmse double, "
        "mae double",
    )


def ridge_cv_oof(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit and save a ridge head on the embeddings per fold, and write out-of-fold predictions."""
    data = _load_embedding_training_set(spark, data_dir)
    models = {
        fold: error.minimiser(penalty)
        for fold, error in compute_training_errors(data).items()
    }
    root = SharedPath(spark, out_dir or new_shared_path(spark, "ridge"))
    for fold, model in models.items():
        CheckpointFolder(root / f"fold{fold}", DEFAULT_MAX_LEN).save(
            FoldState(fold, model)
        )
    predictions = materialize(data.out_of_fold(models), "out-of-fold")
    write_csv(
        predictions.orderBy("smiles").select(out_of_fold_columns()),
        str(root / OOF_FILENAME),
    )
    return predictions.select("mol_id", "fold", "pic50_true", "pic50_oof")


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Grid-search the ridge penalty by mean fold score, using two passes over the data in total."""
    data, penalties = _load_embedding_training_set(spark, data_dir), sorted(penalties)
    errors = compute_training_errors(data)
    metrics = data.validate(
        {fold: list(map(errors[fold].minimiser, penalties)) for fold in errors}
    )
    rows = [
        {
            "penalty": penalty,
            "n_folds": len(fold_metrics),
            "mean_score": fmean(fold["score"] for fold in fold_metrics),
            "min_score": min(fold["score"] for fold in fold_metrics),
            "mean_rmse": fmean(fold["rmse"] for fold in fold_metrics),
        }
        for penalty, fold_metrics in zip(penalties, zip(*metrics.values()))
    ]
    best = max(rows, key=lambda row: round(row["mean_score"], COMPARISON_DECIMALS))
    return create_small_dataframe(
        spark,
        [{**row, "is_best": row is best} for row in rows],
        "penalty double, n_folds int, mean_score double, min_score double, mean_rmse double, "
        "is_best boolean",
    )


def gradient_descent_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear head per fold with gradient descent, and flag each fold's best epoch."""
    data = _load_embedding_training_set(spark, data_dir)
    learner = _build_gradient_descent(data)
    initial_states = [learner.start(fold) for fold in data.folds]
    trained_states = run_epochs(data, learner, initial_states, HEAD_SETTINGS.num_epochs)
    final_states = {state.fold: state for state in trained_states}
    rows = [
        {
            "fold": fold,
            "epoch": epoch,
            "train_loss": metrics["train_loss"],
            "val_rmse": metrics["rmse"],
            "val_score": metrics["score"],
            "is_best": epoch == state.best_epoch,
        }
        for fold, state in final_states.items()
        for epoch, metrics in enumerate(state.history, 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "fold int, epoch int, train_loss double, val_rmse double, val_score double, "
        "is_best boolean",
    )


def train_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: int = 4
) -> DataFrame:
    """Train the linear head with a stop and resume, and return the released fold models.

    The first job stops after epoch ``stop_after``; the second resumes from the checkpoints alone.
    """
    settings = replace(
        HEAD_SETTINGS, output_root=out_dir or new_shared_path(spark, "run")
    )

    def create_job() -> CrossValidation:
        data = _load_embedding_training_set(spark, data_dir)
        return CrossValidation(data, _build_gradient_descent(data), settings)

    create_job().train(until_epoch=stop_after)
    resumed_job = create_job()
    manifest, checkpoints = load_release(
        FileRegistry(spark), resumed_job.finish().manifest_path
    )
    rows = [
        {
            **asdict(entry),
            **checkpoint,
            "epochs_run": len(resumed_job.states[entry.fold].history),
        }
        for entry, checkpoint in zip(manifest.entries, checkpoints)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "fold int, best_epoch int, best_score double, bias double, weights array<double>, "
        "epochs_run int",
    )


def estimator_cv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Cross-validate a Spark ML regressor (default: random forest) and score rows with no fold."""
    estimator = estimator or RandomForestRegressor(
        numTrees=16, maxDepth=6, maxBins=16, seed=42
    )
    out_dir = out_dir or new_shared_path(spark, "estimator")
    return cross_validate_estimator(
        read_table(spark, data_dir, "molecules"), estimator, out_dir
    )
