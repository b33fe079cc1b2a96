"""Tests for the seven metrics and best-epoch selection, using hand-computable cases."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from assayfold.operators.evaluation import best_epochs
from assayfold.operators.metrics import METRICS, evaluate, metrics, pool_moments
from assayfold.runtime import create_small_dataframe
from tests import brute_force
from tests.support import assert_rows_equal, records


def pairs(spark, predictions, labels, n_parts: int = 1):
    rows = [
        {"run": 1, "part": index % n_parts, "prediction": prediction, "label": label}
        for index, (prediction, label) in enumerate(zip(predictions, labels))
    ]
    return create_small_dataframe(
        spark, rows, "run int, part int, prediction double, label double"
    )


@pytest.mark.parametrize(
    ("predictions", "labels", "expected"),
    [
        (
            [6, 7, 9],
            [6, 7, 9],
            {"score": 1, "a_nrmse": 0, "b_r2": 1, "rmse": 0, "r2": 1},
        ),
        ([7, 7], [7, 8], {"b_r2": 0, "mae": 0.5, "r2": -1, "a_nrmse": 0.5**0.5}),
        (
            [8, 8],
            [7, 7],
            {"score": 0, "a_nrmse": 90, "rmse_ic50": 90, "b_r2": 0, "r2": 0},
        ),
        ([8, 7], [7, 8], {"score": 0.6, "a_nrmse": 1, "b_r2": 1, "r2": -3}),
        ([7], [7], {"score": 0.4, "b_r2": 0, "r2": 0}),
        ([-400, 8], [7, 8], {"score": 0.6, "rmse_ic50": inf, "mae": 203.5}),
        ([nan, 8], [7, 8], dict.fromkeys(METRICS, nan) | {"b_r2": 0}),
        ([inf, 8], [7, 7], dict.fromkeys(METRICS, nan) | {"b_r2": 0, "r2": 0}),
    ],
    ids=[
        "perfect",
        "flat",
        "flat-labels",
        "reversed",
        "single",
        "overflow",
        "nan",
        "infinite",
    ],
)
def test_metrics_match_known_values(spark, predictions, labels, expected):
    (actual,) = records(
        evaluate(pairs(spark, predictions, labels), ["run"]).select(*expected)
    )
    assert actual == pytest.approx(expected, nan_ok=True)


def test_metrics_from_pooled_moments_match_full_dataset_metrics(spark):
    rng = np.random.default_rng(0)
    labels = rng.uniform(6, 7, 100) + np.arange(100) % 3
    predictions = labels + rng.normal(0.2, 0.3, 100)
    partial_moments = evaluate(
        pairs(spark, predictions, labels, n_parts=3), ["run", "part"]
    )
    pooled = (
        pool_moments(partial_moments, ["run"]).withColumns(metrics()).select(*METRICS)
    )
    assert_rows_equal(pooled, [brute_force.metrics(predictions, labels)])


def test_best_epoch_is_first_with_max_score_or_last_when_all_nan(spark):
    scores_by_fold = {
        1: [0.5, 0.9, 0.9],
        2: [0.9, 0.9 + 1e-12],
        3: [nan, 0.1, nan],
        4: [nan, nan, nan],
    }
    rows = [
        {"run_id": 1, "fold": fold, "epoch": epoch, "score": score}
        for fold, scores in scores_by_fold.items()
        for epoch, score in enumerate(scores, 1)
    ]
    epochs = create_small_dataframe(
        spark, rows, "run_id bigint, fold int, epoch int, score double"
    )
    actual = best_epochs(epochs).select("fold", "best_epoch")
    assert dict(actual.collect()) == {1: 2, 2: 1, 3: 2, 4: 3}
