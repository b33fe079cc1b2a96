"""Metrics, best epochs and out-of-fold tables from the raw validation outputs of training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import (
    comparable,
    finite_or_null,
    fill_null_group,
    is_finite,
)
from assayfold.operators.joins import skew_safe_join
from assayfold.operators.metrics import METRICS, evaluate, metrics, pool_moments
from assayfold.operators.ordering import with_exclusive_prefix_sum
from assayfold.runtime import materialize

FOLD_KEYS = ["run_id", "fold"]
EPOCH_KEYS = [*FOLD_KEYS, "epoch"]

# Scores lie between 0 and 1, so runs are split into about this many buckets for ranking.
_SCORE_SLICES = 4096


def outputs(val_predictions: DataFrame) -> DataFrame:
    """Select the key columns, ``label`` (null unless finite) and ``prediction``."""
    return val_predictions.select(
        *EPOCH_KEYS,
        "mol_id",
        finite_or_null(F.col("pic50_true")).alias("label"),
        F.get("logits", 0).cast("double").alias("prediction"),
    )


def get_valid_pairs(val_predictions: DataFrame) -> DataFrame:
    """Return the deduplicated outputs that have both a label and a prediction."""
    return outputs(val_predictions).filter(_has_label_and_prediction()).distinct()


def evaluate_epochs(val_predictions: DataFrame) -> DataFrame:
    """Return the moments and metrics of each run, fold and epoch."""
    return evaluate(get_valid_pairs(val_predictions), EPOCH_KEYS)


def best_epochs(epoch_metrics: DataFrame) -> DataFrame:
    """Keep each fold's highest-scoring epoch (the earliest on ties) and add ``n_epochs``.

    NaN scores rank last; a fold with only NaN scores falls back to its last epoch.
    """
    scored = ~F.isnan("score")
    epoch = F.col("epoch").cast("bigint")
    sort_key = F.struct(
        F.when(scored, comparable("score")), F.when(scored, -epoch).otherwise(epoch)
    )
    epoch_row = F.struct(
        *(column for column in epoch_metrics.columns if column not in FOLD_KEYS)
    )
    folds = epoch_metrics.groupBy(*FOLD_KEYS).agg(
        F.max_by(epoch_row, sort_key).alias("best"),
        F.count("*").cast("int").alias("n_epochs"),
    )
    return folds.select(*FOLD_KEYS, "n_epochs", "best.*").withColumnRenamed(
        "epoch", "best_epoch"
    )


def out_of_fold(val_predictions: DataFrame) -> DataFrame:
    """Return the prediction for each run and molecule at its fold's best epoch.

    If a run validated a molecule in several folds, the highest fold is used. A molecule without
    such a prediction gets 0 and ``covered`` is false. The best epochs are materialized first so
    that Spark knows their size and can broadcast them if small, without shuffling the raw rows.
    """
    best = best_epochs(evaluate_epochs(val_predictions).select(*EPOCH_KEYS, "score"))
    best_epoch_lookup = materialize(
        best.select(*FOLD_KEYS, "best_epoch"), "best-epochs"
    )
    joined = skew_safe_join(outputs(val_predictions), best_epoch_lookup, FOLD_KEYS)
    fold = F.when(
        _has_label_and_prediction() & (F.col("epoch") == F.col("best_epoch")),
        F.col("fold"),
    )
    return joined.groupBy("run_id", "mol_id").agg(
        F.max(fold).alias("fold"),
        F.max("label").alias("pic50_true"),
        F.coalesce(F.max_by("prediction", fold), F.lit(0.0)).alias("pic50_oof"),
        F.max(fold).isNotNull().alias("covered"),
    )


def errors_by_series(predictions: DataFrame, molecules: DataFrame) -> DataFrame:
    """Summarize errors by chemical series over the covered, finite rows of :func:`out_of_fold`."""
    valid_predictions = predictions.filter(F.col("covered") & is_finite("pic50_oof"))
    error = F.col("pic50_oof") - F.col("pic50_true")
    return (
        valid_predictions.join(molecules.select("mol_id", "series"), "mol_id", "left")
        .groupBy(fill_null_group("series"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("mol_id").alias("n_molecules"),
            F.count_distinct("run_id").alias("n_runs"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def check_coverage(val_predictions: DataFrame) -> DataFrame:
    """Check that each molecule in a run is in one fold and has an output for each of its epochs.

    A fold's missing outputs are counted as (molecules x epochs - rows), which avoids generating
    the expected rows.
    """
    output = F.struct(
        "fold", "epoch", (F.isnull("label") | ~is_finite("prediction")).alias("bad")
    )
    by_molecule = outputs(val_predictions).groupBy("run_id", "mol_id")
    molecule_outputs = by_molecule.agg(
        F.sort_array(F.collect_set(output)).alias("outputs")
    )
    # Outputs are sorted by fold, so a molecule is counted once per fold, at its first output there.
    exploded = molecule_outputs.select(
        "run_id",
        F.col("outputs.fold").alias("folds"),
        F.posexplode("outputs").alias("at", "output"),
    )
    fold = F.col("output.fold")
    is_first = F.col("at") == 0
    epochs = exploded.groupBy("run_id", fold, "output.epoch").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~fold.eqNullSafe(F.get("folds", F.col("at") - 1))).alias(
            "n_members"
        ),
        F.count_if(is_first).alias("n_molecules"),
        F.count_if(is_first & (fold != F.element_at("folds", -1))).alias(
            "n_multi_fold"
        ),
        F.count_if("output.bad").alias("n_unusable"),
    )
    sums = {name: F.sum(name).alias(name) for name in epochs.drop(*EPOCH_KEYS).columns}
    folds = epochs.groupBy(*FOLD_KEYS).agg(
        F.count("*").alias("n_epochs"), *sums.values()
    )
    runs = folds.groupBy("run_id").agg(
        F.count("*").cast("int").alias("n_folds"),
        sums["n_molecules"],
        sums["n_multi_fold"],
        F.sum(F.col("n_members") * F.col("n_epochs") - F.col("n_rows")).alias(
            "n_absent"
        ),
        sums["n_unusable"],
    )
    return runs.withColumn(
        "complete", F.greatest("n_multi_fold", "n_absent", "n_unusable") == 0
    )


def build_leaderboard(val_predictions: DataFrame) -> DataFrame:
    """Rank runs by the score of their best-epoch predictions pooled across folds.

    The folds' moments are pooled, so the validation rows are read only once.
    """
    epochs = evaluate_epochs(val_predictions).drop(*set(METRICS) - {"score"})
    folds = best_epochs(epochs).filter(~F.isnan("score"))
    pooled_metrics = metrics()
    runs = pool_moments(
        folds,
        ["run_id"],
        F.count("*").cast("int").alias("n_folds"),
        F.avg("score").alias("mean_fold_score"),
        F.min("score").alias("min_fold_score"),
    ).select(
        "run_id",
        "n_folds",
        "mean_fold_score",
        "min_fold_score",
        "n_rows",
        pooled_metrics["score"].alias("pooled_score"),
        pooled_metrics["rmse"].alias("pooled_rmse"),
    )
    runs = materialize(
        runs.withColumn("demerit", -comparable("pooled_score")), "run-scores"
    )
    sort_key = F.col("demerit")
    score_counts = runs.groupBy("demerit").count()
    cumulative = with_exclusive_prefix_sum(
        score_counts,
        [],
        sort_key,
        F.rint(sort_key * _SCORE_SLICES),
        F.col("count"),
        "ahead",
    )
    ranks = cumulative.select("demerit", (F.col("ahead") + 1).alias("place"))
    return skew_safe_join(runs, ranks, ["demerit"]).drop("demerit")


def _has_label_and_prediction() -> Column:
    return F.isnotnull("label") & F.isnotnull("prediction")
