"""Tests for the training log operators against hand-computed results."""

from __future__ import annotations

from math import inf, nan

import pytest

from assayfold.operators import train_logs
from assayfold.runtime import create_small_dataframe
from assayfold.sources.tables import SCHEMAS


def create_log_df(spark, **columns: list):
    """Return a single-fold log with the given columns, with rows reversed and duplicated."""
    entries = [
        {
            "run_id": 1,
            "fold": 1,
            "seq": seq,
            "global_step": 10 * seq,
            **dict(zip(columns, values)),
        }
        for seq, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return create_small_dataframe(spark, entries[::-1] * 2, SCHEMAS["train_log"])


def create_config_df(spark, **settings: int):
    schema = "run_id bigint, n_folds int, save_total_limit int"
    return create_small_dataframe(spark, [{"run_id": 1, **settings}], schema)


@pytest.mark.parametrize(
    ("scores", "epochs", "expected"),
    [
        ([0.5, 0.9, 0.9], [1, 2, 3], (3, 2, True, 0.9)),
        ([nan, 0.5, None], [1, 2.5, 3], (2, 2.5, False, 0.5)),
        ([nan, -inf, None], [1, 2, 3], (2, 2, True, None)),
        ([0.9, 0.1], [None, 3.0000000002], (2, 3, True, 0.9)),
        ([0.9], [2.9999999997], (1, 2.9999999997, False, 0.9)),
        ([None], [1], (0, None, False, None)),
    ],
)
def test_best_evaluation(spark, scores, epochs, expected):
    (summary,) = train_logs.summarize_folds(
        create_log_df(spark, eval_score=scores, epoch=epochs)
    ).collect()
    assert (
        summary.n_evals,
        summary.best_epoch,
        summary.whole_epoch,
        summary.best_score,
    ) == expected


@pytest.mark.parametrize(
    ("scores", "limit", "kept"),
    [
        ([0.9, 0.1, 0.2, 0.3], 2, "ad"),
        ([0.1, 0.2, 0.3, 0.9], 2, "cd"),
        ([nan, nan, nan, nan], 3, "bcd"),
        ([0.1, 0.9, 0.2, 0.3], 0, "b"),
    ],
)
def test_retains_best_and_latest_checkpoints(spark, scores, limit, kept):
    log_df = create_log_df(spark, eval_score=scores, ckpt_path=list("abcd"))
    retention_df = train_logs.mark_retained_checkpoints(
        log_df, create_config_df(spark, save_total_limit=limit)
    )
    assert {row.ckpt_path for row in retention_df.collect() if row.keep} == set(kept)


def test_learning_curve_averages_loss_between_evaluations(spark):
    log_df = create_log_df(
        spark,
        loss=[4, nan, 2, None, 1, None, 9],
        eval_score=[None, None, 0.5, 0.5, None, 0.75, None],
    )
    curve_df = train_logs.build_learning_curves(log_df).select(
        "seq", "train_loss", "improved", "best_so_far"
    )
    assert sorted(curve_df.collect()) == [
        (2, 3, True, 0.5),
        (3, None, False, 0.5),
        (5, 1, True, 0.75),
    ]


def test_interrupted_fold_resumes_from_latest_checkpoint(spark):
    log_df = create_log_df(spark, ckpt_path=["a", "b", None, None])
    resume_points_df = train_logs.find_resume_points(
        log_df, create_config_df(spark, n_folds=2)
    ).drop("run_id")
    assert sorted(resume_points_df.collect()) == [
        (1, "stopped", "b", 10, 20),
        (2, "not_started", None, 0, 0),
    ]
