"""Ensembling and validation of the per-fold predictions stored by scoring runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import is_finite
from assayfold.functions.smiles import extract_structure
from assayfold.functions.units import to_ic50_nm
from assayfold.operators.joins import skew_safe_join
from assayfold.operators.metrics import METRICS, correlation, evaluate
from assayfold.runtime import MAX_FOLDS, materialize

CANDIDATE_KEYS = ["run_id", "cand_id"]


def latest_prediction(condition: Column) -> Column:
    """Aggregate rows matching ``condition`` to the latest finite ``pred`` and its ``scored_at``.

    Timestamp ties go to the highest prediction. Duplicate rows do not affect the result.
    """
    attempt = F.struct("scored_at", F.col("pred").cast("double").alias("pred"))
    return F.max(F.when(condition & is_finite("pred"), attempt))


def get_latest_fold_predictions(fold_predictions: DataFrame) -> DataFrame:
    """Return :func:`latest_prediction` per run, candidate and fold; null if no attempt was finite.

    Two stages over primitive columns allow hash aggregation, whereas a struct would force a sort.
    Any downstream per-candidate aggregation reuses the second stage's shuffle.
    """
    max_pred = F.max(F.when(is_finite("pred"), F.col("pred").cast("double"))).alias(
        "pred"
    )
    attempts = fold_predictions.groupBy(*CANDIDATE_KEYS, "fold", "scored_at").agg(
        max_pred
    )
    succeeded_at = F.when(F.isnotnull("pred"), F.col("scored_at"))
    return (
        attempts.repartition(*CANDIDATE_KEYS)
        .groupBy(*CANDIDATE_KEYS, "fold")
        .agg(
            F.max(succeeded_at).alias("scored_at"),
            F.max_by("pred", succeeded_at).alias("pred"),
        )
    )


def average_folds(fold_predictions: DataFrame) -> DataFrame:
    """Return the ensemble prediction for each run and candidate.

    The folds are averaged in pIC50 before converting, which makes the IC50 a geometric mean.
    """
    by_candidate = get_latest_fold_predictions(fold_predictions).groupBy(
        *CANDIDATE_KEYS
    )
    return by_candidate.agg(
        F.count("pred").cast("int").alias("n_folds"),
        F.avg("pred").alias("pic50"),
        to_ic50_nm(F.avg("pred")).alias("ic50_nm"),
        (F.max("pred") - F.min("pred")).alias("spread"),
        F.var_pop("pred").alias("variance"),
        F.max("scored_at").alias("scored_at"),
    )


def find_missing_predictions(fold_predictions: DataFrame) -> DataFrame:
    """Return each run's (candidate, fold) pairs that have no finite prediction.

    The full input is reduced to a set of folds per candidate before shuffling; attempts are
    counted only for failures.
    """
    finite = is_finite("pred")
    runs = fold_predictions.groupBy("run_id").agg(
        _check_fold_count(F.collect_set("fold")).alias("expected")
    )
    candidates = fold_predictions.groupBy(*CANDIDATE_KEYS).agg(
        F.collect_set(F.when(finite, F.col("fold"))).alias("answered")
    )
    missing = skew_safe_join(
        candidates, materialize(runs, "run-folds"), ["run_id"]
    ).select(
        *CANDIDATE_KEYS, F.explode(F.array_except("expected", "answered")).alias("fold")
    )
    failed = fold_predictions.filter(~finite).groupBy(*CANDIDATE_KEYS, "fold")
    attempts = failed.agg(
        F.count_distinct("scored_at").alias("n_attempts"),
        F.max("scored_at").alias("last_attempt_at"),
    )
    return missing.join(attempts, [*CANDIDATE_KEYS, "fold"], "left").select(
        *CANDIDATE_KEYS,
        "fold",
        F.when(F.isnull("n_attempts"), "absent")
        .otherwise("not_finite")
        .alias("reason"),
        F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        "last_attempt_at",
    )


def pairwise_agreement(fold_predictions: DataFrame) -> DataFrame:
    """Compare each pair of folds in a run on the candidates that both have scored.

    Pairs are exploded from each candidate's array of predictions (at most one per fold) and
    partially aggregated in the same task. There is no self-join, and no pairs are shuffled.
    """
    latest = get_latest_fold_predictions(fold_predictions.filter(is_finite("pred")))
    candidates = latest.groupBy(*CANDIDATE_KEYS).agg(
        _check_fold_count(F.sort_array(F.collect_list(F.struct("fold", "pred")))).alias(
            "answers"
        )
    )
    exploded = candidates.select(
        "run_id", "answers", F.posexplode("answers").alias("index", "a")
    )
    later_folds = F.slice("answers", F.col("index") + 2, F.size("answers"))
    a, b = F.col("a.pred"), F.col("b.pred")
    return (
        exploded.withColumn("b", F.explode(later_folds))
        .groupBy(
            "run_id", F.col("a.fold").alias("fold_a"), F.col("b.fold").alias("fold_b")
        )
        .agg(
            F.count("*").alias("n_candidates"),
            F.sqrt(F.avg((a - b) * (a - b))).alias("rmse"),
            F.avg(F.abs(a - b)).alias("mae"),
            (correlation(a, b) ** 2).alias("b_r2"),
        )
    )


def label_candidates(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Look up each candidate's ``label`` by exact ``structure`` string, dropping unmatched rows."""
    structures = candidates.select(
        "cand_id", extract_structure("smiles").alias("structure")
    )
    return skew_safe_join(structures, labels, ["structure"], "inner").select(
        "cand_id", "label"
    )


def evaluate_submissions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate each run's :func:`average_folds` output against :func:`label_candidates` labels."""
    pairs = (
        predictions.filter(F.isnotnull("pic50"))
        .join(labels, "cand_id", "left")
        .withColumn("prediction", F.when(F.isnotnull("label"), F.col("pic50")))
    )
    run_metrics = evaluate(pairs, ["run_id"], F.count("*").alias("n_predicted"))
    return run_metrics.filter(F.col("n_rows") > 0).select(
        "run_id", "n_predicted", F.col("n_rows").alias("n_labelled"), *METRICS
    )


def averaging_gain(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare each run's ensemble error with that of a randomly chosen single fold model.

    The single-model MSE is the ensemble MSE plus the variance between the folds.
    ``spread_correlation`` is the correlation between fold spread and absolute ensemble error.
    """
    pairs = predictions.filter(F.isnotnull("pic50")).join(labels, "cand_id")
    error = F.abs(F.col("pic50") - F.col("label"))
    return pairs.groupBy("run_id").agg(
        F.count("*").alias("n_labelled"),
        F.sqrt(F.avg(error * error)).alias("ensemble_rmse"),
        F.sqrt(F.avg(error * error + F.col("variance"))).alias("single_model_rmse"),
        correlation(F.col("spread"), error).alias("spread_correlation"),
    )


def _check_fold_count(fold_array: Column) -> Column:
    """Return a per-fold array unchanged, failing the query if its size exceeds ``MAX_FOLDS``."""
    error = F.raise_error(f"a run has more than {MAX_FOLDS} folds")
    return F.when(F.size(fold_array) <= MAX_FOLDS, fold_array).otherwise(error)
