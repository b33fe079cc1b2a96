"""Test ensembling of stored fold predictions against hand-computed results."""

from __future__ import annotations

from datetime import UTC, datetime
from math import nan

import pytest

from assayfold.operators import ensembles
from assayfold.runtime import create_small_dataframe
from assayfold.sources.tables import SCHEMAS


def create_attempts_df(spark, *rows: tuple[int, int, float | None, int]):
    """Build one run's scoring attempts from (candidate, fold, prediction, hour) tuples."""
    records = [
        {
            "run_id": 1,
            "cand_id": cand_id,
            "fold": fold,
            "pred": pred,
            "scored_at": datetime(2025, 1, 1, hour, tzinfo=UTC),
        }
        for cand_id, fold, pred, hour in rows
    ]
    return create_small_dataframe(spark, records, SCHEMAS["fold_predictions"])


def test_averages_latest_finite_predictions_before_unit_conversion(spark):
    retries = [(1, 1, 9, 0), (1, 1, 5, 1), (1, 1, 6, 1), (1, 1, nan, 2)]
    df = create_attempts_df(
        spark, *retries, (1, 2, 8, 0), (1, 2, 8, 0), (2, 1, None, 0)
    )
    actual = ensembles.average_folds(df).select(
        "cand_id", "n_folds", "pic50", "ic50_nm", "spread"
    )
    assert sorted(actual.collect()) == [(1, 2, 7, 100, 2), (2, 0, None, None, None)]


def test_reports_folds_without_finite_predictions(spark):
    df = create_attempts_df(
        spark,
        (1, 1, 7, 0),
        (1, 1, nan, 1),
        (2, 1, 7, 0),
        (2, 2, nan, 0),
        (2, 2, None, 1),
    )
    actual = ensembles.find_missing_predictions(df).select(
        "cand_id", "fold", "reason", "n_attempts"
    )
    assert sorted(actual.collect()) == [(1, 2, "absent", 0), (2, 2, "not_finite", 2)]


def test_pairwise_agreement_uses_only_shared_candidates(spark):
    df = create_attempts_df(
        spark, (1, 1, 6, 0), (1, 2, 7, 0), (2, 1, 8, 0), (2, 2, 9, 0), (3, 1, 6, 0)
    )
    (row,) = ensembles.pairwise_agreement(df).drop("run_id").collect()
    assert row.asDict() == pytest.approx(
        {"fold_a": 1, "fold_b": 2, "n_candidates": 2, "rmse": 1, "mae": 1, "b_r2": 1}
    )


def test_averaging_cancels_errors_of_opposite_sign(spark):
    ensemble_df = ensembles.average_folds(
        create_attempts_df(spark, (1, 1, 6, 0), (1, 2, 8, 0), (2, 1, 9, 0))
    )
    labels_df = create_small_dataframe(
        spark, [{"cand_id": 1, "label": 7}], "cand_id bigint, label double"
    )
    (row,) = ensembles.averaging_gain(ensemble_df, labels_df).collect()
    assert (row.n_labelled, row.ensemble_rmse, row.single_model_rmse) == (1, 0, 1)
