"""Shared classifier training utilities: size-limited sampling and the Adam optimiser."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm.documents import hint_shuffle_hash, get_column_type
from assayfold.runtime import collect_bounded, create_small_dataframe

MAX_CLASSES = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the document count and total text size of a classifier's training sample."""

    max_docs: int = 4000
    max_bytes: int = 12 * 2**20
    seed: int = 0


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample whole documents within ``limits``, roughly balancing classes that have enough rows.

    ``labels`` has ``doc_id`` and ``label`` columns. The result adds ``text`` and a sample
    ``weight`` that restores the original class distribution. Null ids, labels and texts are
    excluded. If an id has several labels or texts, the maximum is used. The sample is independent
    of the input partitioning.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", "label").dropna()
    label_field = f"label {get_column_type(labels, 'label')}"
    class_rows = collect_bounded(
        labels.groupBy("label").count(), MAX_CLASSES, "classes"
    )
    class_counts = create_small_dataframe(
        spark, [row.asDict() for row in class_rows], f"{label_field}, count long"
    )

    doc_sizes = docs.select("doc_id", F.octet_length("text").alias("bytes")).dropna()
    uniform_hash = F.xxhash64("doc_id", F.lit(limits.seed)) / 2.0**64 + 0.5
    candidates = (
        doc_sizes.join(hint_shuffle_hash(labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.max("bytes").alias("bytes"))
        .join(F.broadcast(class_counts), "label")
        .orderBy(uniform_hash * F.col("count"), "doc_id")
        .limit(limits.max_docs)
    )
    sampled_rows = []
    remaining_bytes = limits.max_bytes
    for row in candidates.collect():
        if row["bytes"] <= remaining_bytes:
            sampled_rows.append(row.asDict())
            remaining_bytes -= row["bytes"]
    sampled_counts = Counter(row["label"] for row in sampled_rows)
    sample = create_small_dataframe(
        spark,
        [
            row | {"weight": row["count"] / sampled_counts[row["label"]]}
            for row in sampled_rows
        ],
        f"doc_id {get_column_type(candidates, 'doc_id')}, {label_field}, weight double",
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates named weight arrays in place."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rates: Mapping[str, float]
    ) -> None:
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def descend(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                self._rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )


def scatter_add_columns(
    values: np.ndarray, indices: np.ndarray, n_columns: int
) -> np.ndarray:
    """Scatter-add the columns of ``values`` at ``indices``, giving a table lookup's gradient."""
    return np.stack(
        [np.bincount(indices, row, n_columns).astype(values.dtype) for row in values]
    )
