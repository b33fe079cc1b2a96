"""Labelled training data with cross-validation folds and out-of-fold prediction."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import is_finite
from assayfold.models.base import Model
from assayfold.models.inputs import InputBatch
from assayfold.operators.folds import filter_assigned
from assayfold.operators.metrics import METRICS, evaluate
from assayfold.operators.structures import extract_valid_structures
from assayfold.runtime import MAX_FOLDS, BoundedBroadcast, collect_bounded, materialize

EMBEDDING_WIDTH = 16


def is_valid_embedding(embedding: Column | str, width: int = EMBEDDING_WIDTH) -> Column:
    """Check whether an embedding has exactly ``width`` values, all of them finite."""
    return (F.array_size(embedding) == width) & F.forall(embedding, is_finite)


class FoldLabelStats(NamedTuple):
    """Summary statistics for the labels in one fold."""

    size: int
    mean: float
    variance: float
    least: float
    greatest: float


@dataclass(frozen=True)
class TrainingSet:
    """A DataFrame with ``fold``, ``input`` and ``label`` columns, plus per-fold label statistics.

    Each input is a structure or a vector of length ``width``. ``batch_size`` is the number of rows
    per prediction batch and does not affect the results.
    """

    rows: DataFrame
    folds: dict[int, FoldLabelStats]
    width: int = 1
    batch_size: int = 1024

    @classmethod
    def of(cls, df: DataFrame, width: int = 1) -> TrainingSet:
        """Build a training set with per-fold statistics; raise if there are fewer than two folds."""
        agg_exprs = [
            agg_fn("label") for agg_fn in (F.count, F.avg, F.var_pop, F.min, F.max)
        ]
        fold_stats = sorted(
            collect_bounded(df.groupBy("fold").agg(*agg_exprs), MAX_FOLDS, "folds")
        )
        if len(fold_stats) < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {len(fold_stats)}"
            )
        return cls(
            df, {fold: FoldLabelStats(*values) for fold, *values in fold_stats}, width
        )

    @classmethod
    def of_structures(cls, molecules: DataFrame) -> TrainingSet:
        """Build a training set from labelled molecules with a fold and a valid structure."""
        examples_df = _select_examples(
            extract_valid_structures(filter_assigned(molecules)), "structure"
        )
        return cls.of(materialize(examples_df, "examples"))

    @classmethod
    def of_embeddings(
        cls, molecules: DataFrame, width: int = EMBEDDING_WIDTH
    ) -> TrainingSet:
        """Build a training set from labelled molecules with a fold and a valid embedding."""
        valid_df = filter_assigned(molecules).filter(
            is_valid_embedding("embedding", width)
        )
        return cls.of(_select_examples(valid_df, "embedding"), width)

    @property
    def n_rows(self) -> int:
        """The total row count across all folds."""
        return sum(stats.size for stats in self.folds.values())

    @property
    def structures(self) -> DataFrame:
        """The rows with ``input`` renamed to ``structure``, for training sets of structures."""
        return self.rows.withColumnRenamed("input", "structure")

    def n_train(self, fold: int) -> int:
        """Return the number of training rows when ``fold`` is held out."""
        return self.n_rows - self.folds[fold].size

    def train_mean(self, fold: int) -> float:
        """Return the mean training label when ``fold`` is held out."""
        return sum(
            stats.size * stats.mean for stats in self._others(fold)
        ) / self.n_train(fold)

    def train_range(self, fold: int) -> tuple[float, float]:
        """Return the minimum and maximum training label when ``fold`` is held out."""
        train_stats = self._others(fold)
        return min(stats.least for stats in train_stats), max(
            stats.greatest for stats in train_stats
        )

    def baseline_rmse(self, fold: int) -> float:
        """Return the fold's RMSE for a baseline that always predicts the mean training label."""
        val_stats = self.folds[fold]
        return math.sqrt(
            val_stats.variance + (val_stats.mean - self.train_mean(fold)) ** 2
        )

    def out_of_fold(self, models: Mapping[int, Model]) -> DataFrame:
        """Return each row with its label ``pic50_true`` and out-of-fold prediction ``pic50_oof``."""
        models_by_fold = {fold: [model] for fold, model in models.items()}
        broadcast_models = BoundedBroadcast(models_by_fold, "the fold models")
        predictions_df = self.rows.withColumn(
            "pic50_oof", _predict_by_fold(broadcast_models, self.batch_size)[0]
        )
        return predictions_df.drop("input").withColumnRenamed("label", "pic50_true")

    def validate(
        self, models: Mapping[int, Sequence[Model]]
    ) -> dict[int, list[dict[str, float]]]:
        """Compute metrics for each fold's models on that fold's rows, in a single pass."""
        with BoundedBroadcast(models, "the fold models") as broadcast_models:
            prediction_array = _predict_by_fold(broadcast_models, self.batch_size)
            predictions = F.posexplode(prediction_array).alias("place", "prediction")
            metrics_df = evaluate(
                self.rows.select("fold", "label", predictions), ["fold", "place"]
            )
            metric_rows = metrics_df.select("fold", "place", *METRICS).collect()
        results: dict[int, list[dict[str, float]]] = {fold: [] for fold in models}
        for fold, _, *values in sorted(metric_rows):
            results[fold].append(dict(zip(METRICS, values)))
        return results

    def _others(self, fold: int) -> list[FoldLabelStats]:
        return [stats for other_fold, stats in self.folds.items() if other_fold != fold]


def _select_examples(molecules: DataFrame, input_column: str) -> DataFrame:
    return molecules.select(
        "mol_id",
        "smiles",
        "fold",
        F.col(input_column).alias("input"),
        F.col("pic50").alias("label"),
    )


def _predict_by_fold(
    broadcast_models: BoundedBroadcast[Mapping[int, Sequence[Model]]], batch_size: int
) -> Column:
    """Return an array column with one prediction per model for the row's fold."""

    @F.arrow_udf("array<double>")
    def predict_with_fold_models(folds: pa.Array, inputs: pa.Array) -> pa.Array:
        models = broadcast_models.value
        fold_ids = folds.to_numpy()
        indices_by_fold = {fold: np.flatnonzero(fold_ids == fold) for fold in models}
        list_lengths = np.zeros(len(folds) + 1, np.int32)
        for fold, row_indices in indices_by_fold.items():
            list_lengths[row_indices + 1] = len(models[fold])
        offsets = list_lengths.cumsum(dtype=np.int32)
        values = np.empty(offsets[-1])
        for fold, row_indices in indices_by_fold.items():
            for start in range(0, len(row_indices), batch_size):
                batch_indices = row_indices[start : start + batch_size]
                batch = InputBatch(inputs.take(batch_indices))
                for model_index, model in enumerate(models[fold]):
                    values[offsets[batch_indices] + model_index] = model.predict(batch)
        return pa.ListArray.from_arrays(offsets, values)

    return predict_with_fold_models("fold", "input")
