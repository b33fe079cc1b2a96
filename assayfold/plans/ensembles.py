"""Queries that ensemble and validate the outputs of past scoring runs in ``fold_predictions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.jobs.stored_tables import ScoreTable
from assayfold.operators import ensembles
from assayfold.operators.curation import structure_medians, with_label
from assayfold.operators.ordering import split_by_range, compute_range_boundaries
from assayfold.runtime import new_shared_path, materialize
from assayfold.sources.csv_files import submission_columns, write_csv
from assayfold.sources.tables import read_table


def _read_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_predictions")


def _read_labelled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = structure_medians(with_label(read_table(spark, data_dir, "assays")))
    return ensembles.label_candidates(read_table(spark, data_dir, "candidates"), labels)


def soft_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average fold predictions per run and candidate, and write IC50s with external IDs as CSV."""
    ids = read_table(spark, data_dir, "candidates").select("cand_id", "ext_id")
    results = ensembles.average_folds(_read_fold_predictions(spark, data_dir)).join(
        ids, "cand_id", "left"
    )
    table = materialize(
        results.select(
            "run_id", "cand_id", "ext_id", "n_folds", "pic50", "ic50_nm", "spread"
        ),
        "ensemble",
    )
    submissions = table.select(F.col("run_id").alias("run"), *submission_columns())
    write_csv(
        submissions, f"{out_dir or new_shared_path(spark, 'reports')}/submissions.csv"
    )
    return table


def ensemble_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or non-finite fold predictions that leave a run's ensemble incomplete."""
    return ensembles.find_missing_predictions(_read_fold_predictions(spark, data_dir))


def fold_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise agreement between each run's fold models."""
    return ensembles.pairwise_agreement(_read_fold_predictions(spark, data_dir))


def submission_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run's ensemble against the median measured potency of its candidates."""
    results = ensembles.average_folds(_read_fold_predictions(spark, data_dir))
    return ensembles.evaluate_submissions(
        results, _read_labelled_candidates(spark, data_dir)
    )


def ensemble_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ensemble and single-model RMSE per run, and correlate fold spread with error."""
    results = ensembles.average_folds(_read_fold_predictions(spark, data_dir))
    return ensembles.averaging_gain(results, _read_labelled_candidates(spark, data_dir))


def score_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert each candidate's latest score into the score table, batched by ``run_id`` range."""
    table = ScoreTable(spark, out_dir or new_shared_path(spark, "scores"))
    predictions = _read_fold_predictions(spark, data_dir)
    for batch in split_by_range(
        predictions,
        "run_id",
        compute_range_boundaries(predictions, "run_id", n_batches),
    ):
        table.merge(batch)
    return table.read()
