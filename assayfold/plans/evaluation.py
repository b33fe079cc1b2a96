"""Queries that evaluate past training runs from their outputs in ``val_predictions``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.functions.cells import is_finite
from assayfold.jobs.cross_validation import FOLD_METRICS_FILENAME, OOF_FILENAME
from assayfold.operators import evaluation
from assayfold.operators.custom_metrics import (
    ArrayMetric,
    Metric,
    MetricInputs,
    evaluate_custom,
)
from assayfold.operators.evaluation import EPOCH_KEYS, FOLD_KEYS
from assayfold.operators.metrics import METRICS, correlation
from assayfold.runtime import new_shared_path, materialize
from assayfold.sources.csv_files import out_of_fold_columns, write_csv
from assayfold.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_val_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "val_predictions")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven regression metrics for each run, fold and epoch."""
    return evaluation.evaluate_epochs(_read_val_predictions(spark, data_dir)).select(
        *EPOCH_KEYS, "n_rows", *METRICS
    )


def best_epoch_fold_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the metrics of every fold at its best epoch as CSV."""
    best_epochs = evaluation.best_epochs(epoch_metrics(spark, data_dir))
    table = materialize(
        best_epochs.select(*FOLD_KEYS, "best_epoch", "n_epochs", "n_rows", *METRICS),
        "folds",
    )
    write_csv(
        table, f"{out_dir or new_shared_path(spark, 'reports')}/{FOLD_METRICS_FILENAME}"
    )
    return table


def oof_assemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's out-of-fold predictions, taken at each fold's best epoch, as CSV."""
    smiles_lookup = read_table(spark, data_dir, "molecules").select("mol_id", "smiles")
    predictions = evaluation.out_of_fold(_read_val_predictions(spark, data_dir)).join(
        smiles_lookup, "mol_id", "left"
    )
    columns = [
        "run_id",
        "mol_id",
        "smiles",
        "fold",
        "pic50_true",
        "pic50_oof",
        "covered",
    ]
    table = materialize(predictions.select(columns), "out-of-fold")
    path = f"{out_dir or new_shared_path(spark, 'reports')}/{OOF_FILENAME}"
    write_csv(table.select(F.col("run_id").alias("run"), *out_of_fold_columns()), path)
    log.info(
        "wrote %s; %d rows are not covered",
        path,
        table.filter(~F.col("covered")).count(),
    )
    return table


def oof_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per run that each molecule was validated in exactly one fold, at all its epochs."""
    return evaluation.check_coverage(_read_val_predictions(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs by the score of their pooled out-of-fold predictions."""
    return evaluation.build_leaderboard(_read_val_predictions(spark, data_dir))


def oof_error_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold error metrics per chemical series across all runs."""
    predictions = evaluation.out_of_fold(_read_val_predictions(spark, data_dir))
    return evaluation.errors_by_series(
        predictions, read_table(spark, data_dir, "molecules")
    )


def rank_metrics(pairs: MetricInputs) -> dict[str, Column]:
    """Return two outlier-robust metrics: Spearman correlation and median absolute error."""
    return {
        "spearman": correlation(pairs.rank(pairs.prediction), pairs.rank(pairs.label)),
        "median_abs_error": pairs.median(F.abs(pairs.prediction - pairs.label)),
    }


def custom_metric_callback(
    spark: SparkSession, data_dir: str, metric: Metric | ArrayMetric = rank_metrics
) -> DataFrame:
    """Evaluate the finite predictions of each fold and epoch with a custom metric function."""
    pairs = evaluation.get_valid_pairs(_read_val_predictions(spark, data_dir)).filter(
        is_finite("prediction")
    )
    return evaluate_custom(pairs, EPOCH_KEYS, metric)
