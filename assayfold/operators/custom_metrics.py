"""Evaluation of grouped predictions with user-defined metrics."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from assayfold.operators.joins import skew_safe_join
from assayfold.operators.ordering import large_groups, value_ranks
from assayfold.runtime import materialize


class MetricInputs:
    """The prediction and label columns of a group, passed to a metric function.

    Also provides the order statistics that Spark's aggregates lack. Their computation is
    distributed, so a metric built from them scales to groups of any size.
    """

    def __init__(self) -> None:
        self.prediction = F.col("prediction")
        self.label = F.col("label")
        self.ranked: dict[str, Column] = {}

    def rank(self, value: Column) -> Column:
        """Return each row's 1-based rank within its group, using the average rank for ties."""
        _, first, last = self._positions(value)
        return (first + last) / 2 + 1

    def median(self, value: Column) -> Column:
        """Aggregate ``value`` to its exact median."""
        value, first, last = self._positions(value)
        max_index = F.col("_group_size") - 1
        lower = F.max(F.when(2 * first <= max_index, value))
        upper = F.min(F.when(2 * last >= max_index, value))
        return (lower + upper) / 2

    def _positions(self, value: Column) -> tuple[Column, Column, Column]:
        name = f"_ranked{len(self.ranked)}"
        self.ranked[name] = value
        return F.col(name), F.col(f"{name}_first"), F.col(f"{name}_last")


Metric = Callable[[MetricInputs], Mapping[str, Column]]
ArrayMetric = Callable[[np.ndarray, np.ndarray], Mapping[str, float]]


def evaluate_custom(
    pairs: DataFrame, keys: list[str], metric: Metric | ArrayMetric
) -> DataFrame:
    """Evaluate a column or array metric, dispatching on its number of required arguments.

    An array metric is first called on dummy data to infer its output names.
    """
    parameters = inspect.signature(metric).parameters.values()
    if sum(parameter.default is parameter.empty for parameter in parameters) < 2:
        return evaluate_with(pairs, keys, metric)
    names = list(metric(np.array([6.5, 8.0, 7.5]), np.array([6.0, 7.0, 8.0])))
    return evaluate_arrays(pairs, keys, metric, names)


def evaluate_with(pairs: DataFrame, keys: list[str], metric: Metric) -> DataFrame:
    """Compute ``n_rows`` and the named aggregates returned by ``metric`` for each group."""
    inputs = MetricInputs()
    metric_aggs = [expr.alias(name) for name, expr in metric(inputs).items()]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *metric_aggs)

    if not inputs.ranked:
        return aggregate(pairs)
    materialized = materialize(pairs.select(*keys, "prediction", "label"), "pairs")
    df = materialized.withColumns(inputs.ranked)
    names = list(inputs.ranked)
    large_keys = large_groups(materialized, keys)
    if large_keys is None:
        return aggregate(_rank_in_one_task(df, keys, names))
    ranked_small = _rank_in_one_task(
        skew_safe_join(df, large_keys, keys, "left_anti"), keys, names
    )
    ranked_large = _rank_across_tasks(
        skew_safe_join(df, large_keys, keys, "inner"), keys, names
    )
    return aggregate(ranked_small).union(aggregate(ranked_large))


def evaluate_arrays(
    pairs: DataFrame, keys: list[str], metric: ArrayMetric, names: Sequence[str]
) -> DataFrame:
    """Call ``metric(predictions, labels)`` on each group and return the outputs in ``names``.

    The metric needs a whole group in memory, so a group over the per-task limit raises
    ``ValueError``. :func:`evaluate_with` has no such limit.
    """
    materialized = materialize(pairs.select(*keys, "prediction", "label"), "pairs")
    if large_groups(materialized, keys) is not None:
        raise ValueError(
            "a group is too large for one task; write the metric for evaluate_with"
        )

    def evaluate_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["label", "prediction"])
        results = metric(group["prediction"].to_numpy(), group["label"].to_numpy())
        return pd.DataFrame(
            [(*key, len(group), *(float(results[name]) for name in names))]
        )

    fields = [materialized.schema[key] for key in keys] + [
        StructField("n_rows", LongType())
    ]
    fields += [StructField(name, DoubleType()) for name in names]
    return materialized.groupBy(*keys).applyInPandas(evaluate_group, StructType(fields))


def _rank_in_one_task(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    positions = {"_group_size": F.count("*").over(window)}
    for name in names:
        positions[f"{name}_first"] = F.rank().over(window.orderBy(name)) - 1
        positions[f"{name}_last"] = F.count("*").over(window.orderBy(name)) - 1
    return df.withColumns(positions)


def _rank_across_tasks(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Rank all named columns in a single sort and join the ranks back to each row."""
    result = df.withColumns({name: F.col(name).cast("double") for name in names})
    values = result.unpivot(keys, names, "_column", "_value")
    ranks = materialize(value_ranks(values, ["_column", *keys], "_value"), "ranks")
    for name in names:
        positions = ranks.where(F.col("_column") == name).select(
            *keys,
            F.col("_value").alias(name),
            F.col("n_below").alias(f"{name}_first"),
            (F.col("n_below") + F.col("n_equal") - 1).alias(f"{name}_last"),
        )
        result = skew_safe_join(result, positions, [*keys, name])
    return result
