"""Cross-validation of any Spark ML regressor on embeddings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import finite_or_null
from assayfold.jobs.cross_validation import FOLD_METRICS_FILENAME
from assayfold.operators.metrics import METRICS, evaluate
from assayfold.runtime import materialize
from assayfold.sources.csv_files import write_csv
from assayfold.training.examples import TrainingSet, is_valid_embedding


def cross_validate_estimator(
    molecules_df: DataFrame,
    estimator: Estimator,
    output_root: str,
    parallelism: int = 5,
) -> DataFrame:
    """Fit a copy of ``estimator`` per fold and score every molecule with a valid embedding.

    The estimator must read ``features`` and ``label`` and write ``prediction``. Labelled molecules
    assigned to a fold get an out-of-fold prediction (role 'oof'). All others get the mean
    prediction of all models (role 'ensemble'). Models and fold metrics are saved to ``output_root``.
    """
    label = finite_or_null(F.col("pic50"))
    features_df = molecules_df.filter(is_valid_embedding("embedding")).select(
        "mol_id",
        F.when(label.isNotNull(), F.col("fold")).alias("fold"),
        label.alias("label"),
        array_to_vector("embedding").alias("features"),
    )
    data = TrainingSet.of(features_df.filter(F.isnotnull("fold")))

    def fit_fold(fold: int) -> Model:
        model = estimator.copy().fit(data.rows.filter(F.col("fold") != fold))
        model.save(f"{output_root}/fold{fold}")
        return model

    with ThreadPoolExecutor(parallelism) as pool:
        models = list(
            pool.map(
                inheritable_thread_target(features_df.sparkSession)(fit_fold),
                data.folds,
            )
        )

    predictions_df = features_df.withColumn("by_model", F.array().cast("array<double>"))
    for model in models:
        by_model = F.array_append("by_model", F.col("prediction")).alias("by_model")
        predictions_df = model.transform(predictions_df).select(
            *features_df.columns, by_model
        )
    is_oof = F.isnotnull("fold")
    fold_index = (
        F.array_position(F.lit(list(data.folds)), F.col("fold")).cast("int") - 1
    )
    oof_pred = F.get("by_model", fold_index)
    mean_pred = F.aggregate("by_model", F.lit(0.0), lambda acc, x: acc + x) / len(
        models
    )
    predictions_df = materialize(
        predictions_df.select(
            "mol_id",
            "fold",
            "label",
            F.when(is_oof, oof_pred).otherwise(mean_pred).alias("prediction"),
        ),
        "predictions",
    )
    metrics_df = evaluate(predictions_df.filter(is_oof), ["fold"]).select(
        "fold", "n_rows", *METRICS
    )
    write_csv(metrics_df, f"{output_root}/{FOLD_METRICS_FILENAME}")
    return predictions_df.select(
        "mol_id",
        F.when(is_oof, "oof").otherwise("ensemble").alias("role"),
        F.when(is_oof, 1).otherwise(len(models)).alias("n_models"),
        F.col("label").alias("pic50_true"),
        F.col("prediction").alias("pic50_pred"),
    )
