"""Tests comparing regression heads on embeddings with NumPy reference implementations."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression, RandomForestRegressionModel
from pyspark.sql import functions as F

from assayfold.plans import heads
from assayfold.sources.tables import read_table
from assayfold.training.examples import TrainingSet
from assayfold.training.least_squares import compute_training_errors
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    read_csv_records,
    records,
    rmse,
    read_table_records,
)


def load_complete_embedding_rows(data_dir: str) -> list[dict]:
    rows = read_table_records(data_dir, "molecules")
    return [
        row
        for row in rows
        if sum(map(brute_force.finite, row["embedding"] or []))
        == 16
        == len(row["embedding"])
    ]


def load_training_arrays(data_dir: str) -> list[np.ndarray]:
    rows = load_complete_embedding_rows(data_dir)
    cv_rows = [
        row
        for row in rows
        if brute_force.finite(row["pic50"]) and row["fold"] is not None
    ]
    return [
        np.array([row[column] for row in cv_rows])
        for column in ("mol_id", "fold", "embedding", "pic50")
    ]


def predict_ridge_out_of_fold(folds, x, y, penalty: float) -> np.ndarray:
    design = np.column_stack([x, np.ones(len(y))])
    predictions = np.empty(len(y))
    for fold in set(folds):
        train_x = design[folds != fold]
        regularized_gram = train_x.T @ train_x / len(train_x) + np.diag(
            [penalty] * 16 + [0]
        )
        coefficients = np.linalg.solve(
            regularized_gram, train_x.T @ y[folds != fold] / len(train_x)
        )
        predictions[folds == fold] = design[folds == fold] @ coefficients
    return predictions


def descend(folds, x, y, fold: int) -> list[dict]:
    train_x = x[folds != fold]
    train_y = y[folds != fold]
    history = []
    weights, bias = np.zeros(16), train_y.mean()
    for epoch in range(1, 11):
        errors = train_x @ weights + bias - train_y
        weights = weights - 0.1 * (2 * errors @ train_x / len(errors) + 0.01 * weights)
        bias = float(bias - 0.2 * errors.mean())
        loss = float(np.mean((train_x @ weights + bias - train_y) ** 2))
        metrics = brute_force.metrics(
            x[folds == fold] @ weights + bias, y[folds == fold]
        )
        history.append(
            {
                "epoch": epoch,
                "loss": loss,
                "bias": bias,
                "weights": weights.tolist(),
                **metrics,
            }
        )
    return history


def select_best_candidate(candidates: list[dict], score_key: str = "score") -> dict:
    return max(candidates, key=lambda candidate: round(candidate[score_key], 9))


def test_ridge_oof_predictions_match_reference(spark, data_dir, tmp_path):
    ids, folds, x, y = load_training_arrays(data_dir)
    columns = (ids, folds, y, predict_ridge_out_of_fold(folds, x, y, 0.01))
    names = ("mol_id", "fold", "pic50_true", "pic50_oof")
    expected = [
        dict(zip(names, row)) for row in zip(*(column.tolist() for column in columns))
    ]
    assert_rows_equal(heads.ridge_cv_oof(spark, data_dir, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("fold*/checkpoint-*.json"))) == len(set(folds))
    assert len(read_csv_records(tmp_path / "oof_predictions.csv")) == len(y)


def test_penalty_search_matches_reference(spark, data_dir):
    _, folds, x, y = load_training_arrays(data_dir)
    results = []
    for penalty in (0.001, 0.01, 0.1, 1.0, 10.0):
        predictions = predict_ridge_out_of_fold(folds, x, y, penalty)
        fold_metrics = [
            brute_force.metrics(predictions[folds == fold], y[folds == fold])
            for fold in set(folds)
        ]
        results.append(
            {
                "penalty": penalty,
                "n_folds": len(fold_metrics),
                "mean_score": sum(metrics["score"] for metrics in fold_metrics)
                / len(fold_metrics),
                "min_score": min(metrics["score"] for metrics in fold_metrics),
                "mean_rmse": sum(metrics["rmse"] for metrics in fold_metrics)
                / len(fold_metrics),
            }
        )
    expected = [
        row | {"is_best": row is select_best_candidate(results, "mean_score")}
        for row in results
    ]
    assert_rows_equal(heads.ridge_penalty_search(spark, data_dir), expected)


def test_gradient_descent_matches_reference(spark, data_dir):
    _, folds, x, y = load_training_arrays(data_dir)
    expected = [
        {
            "fold": fold,
            "epoch": epoch["epoch"],
            "train_loss": epoch["loss"],
            "val_rmse": epoch["rmse"],
            "val_score": epoch["score"],
            "is_best": epoch is select_best_candidate(history),
        }
        for fold, history in (
            (fold, descend(folds, x, y, fold)) for fold in set(folds.tolist())
        )
        for epoch in history
    ]
    assert_rows_equal(heads.gradient_descent_cv(spark, data_dir), expected)


@pytest.mark.parametrize("stop_after", [0, 4, 10])
def test_resumed_training_matches_uninterrupted_run(spark, data_dir, stop_after):
    _, folds, x, y = load_training_arrays(data_dir)
    expected = [
        {
            "fold": fold,
            "best_epoch": best["epoch"],
            "best_score": best["score"],
            "bias": best["bias"],
            "weights": best["weights"],
            "epochs_run": 10,
        }
        for fold, best in (
            (fold, select_best_candidate(descend(folds, x, y, fold)))
            for fold in set(folds.tolist())
        )
    ]
    assert_rows_equal(
        heads.train_resume(spark, data_dir, stop_after=stop_after), expected
    )


def test_validation_labels_do_not_leak_into_fold_model(spark, small_dir):
    molecules = read_table(spark, small_dir, "molecules")
    perturbed = molecules.withColumn(
        "pic50", F.col("pic50") * F.when(F.col("fold") == 2, 1e9).otherwise(1)
    )
    models = [
        compute_training_errors(TrainingSet.of_embeddings(df))[2].minimiser(0.01)
        for df in (molecules, perturbed)
    ]
    assert json.dumps(models[0].to_checkpoint()) == json.dumps(
        models[1].to_checkpoint()
    )


def test_least_squares_is_stable_for_constant_and_large_offset_features(spark):
    rows = [(i % 2, [5.0, 1e8 + i], 2.0 * i) for i in range(20)]
    training_set = TrainingSet.of(
        spark.createDataFrame(rows, "fold int, input array<double>, label double")
    )
    assert compute_training_errors(training_set)[0].minimiser(
        0.0
    ).weights == pytest.approx([0, 2], abs=1e-7)


def test_training_set_requires_at_least_two_folds(spark, small_dir):
    with pytest.raises(ValueError, match="at least two folds"):
        TrainingSet.of_embeddings(
            read_table(spark, small_dir, "molecules").filter("fold = 1")
        )


def test_default_estimator_outperforms_mean_baseline(spark, medium_dir, tmp_path):
    predictions = records(heads.estimator_cv(spark, medium_dir, str(tmp_path)))
    oof_rows = [row for row in predictions if row["role"] == "oof"]
    assert rmse(oof_rows, "pic50_pred") <= 0.9 * np.std(
        [row["pic50_true"] for row in oof_rows]
    )
    assert RandomForestRegressionModel.load(str(tmp_path / "fold3")).numFeatures == 16
    assert len(read_csv_records(tmp_path / "fold_metrics.csv")) == 5


def test_custom_estimator_produces_oof_and_ensemble_predictions(spark, awkward_dir):
    _, folds, _, y = load_training_arrays(awkward_dir)
    train_means = {fold: float(y[folds != fold].mean()) for fold in set(folds.tolist())}
    expected = []
    for row in load_complete_embedding_rows(awkward_dir):
        label = row["pic50"] if brute_force.finite(row["pic50"]) else None
        is_oof = label is not None and row["fold"] is not None
        fold_predictions = (
            [train_means[row["fold"]]] if is_oof else list(train_means.values())
        )
        expected.append(
            {
                "mol_id": row["mol_id"],
                "role": "oof" if is_oof else "ensemble",
                "n_models": len(fold_predictions),
                "pic50_true": label,
                "pic50_pred": sum(fold_predictions) / len(fold_predictions),
            }
        )
    mean_estimator = LinearRegression(regParam=1e14, solver="normal")
    assert_rows_equal(
        heads.estimator_cv(spark, awkward_dir, estimator=mean_estimator), expected
    )
