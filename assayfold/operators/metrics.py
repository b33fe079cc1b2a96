"""Seven regression metrics, computed from moments that Spark aggregates in one pass.

* ``rmse``, ``mae`` and ``r2`` compare prediction and label in pIC50.
* ``rmse_ic50`` is their RMSE in nM; ``a_nrmse`` divides it by the range of the labels in nM.
* ``b_r2`` is their squared Pearson correlation, 0 if either is constant.
* ``score`` combines ``a_nrmse`` and ``b_r2``. It selects the best epoch; higher is better.

A NaN or infinite prediction makes ``b_r2`` 0 and the other metrics NaN, except that constant
labels always give an ``r2`` of 0.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayfold.functions.cells import is_finite
from assayfold.functions.units import to_ic50_nm

METRICS = ("score", "a_nrmse", "b_r2", "rmse_ic50", "rmse", "mae", "r2")

# Weights of the normalised error and of the correlation in the score.
ERROR_WEIGHT, CORRELATION_WEIGHT = 0.4, 0.6
# Label ranges up to this value (in nM) are treated as zero, and the error is not normalised.
MIN_IC50_RANGE = 1e-12


@functools.cache
def error_moments() -> list[Column]:
    """Return the aggregates of ``prediction`` and ``label``; rows to skip must be null in both."""
    prediction = F.col("prediction")
    label = F.col("label")
    error = prediction - label
    ic50_error = to_ic50_nm(prediction) - to_ic50_nm(label)
    moments = {
        "n_rows": F.count(label),
        "mean_label": F.avg(label),
        "mean_prediction": F.avg(prediction),
        "var_label": F.var_pop(label),
        "var_prediction": F.var_pop(prediction),
        "covariance": F.covar_pop(prediction, label),
        "min_label": F.min(label),
        "max_label": F.max(label),
        "min_prediction": F.min(prediction),
        "max_prediction": F.max(prediction),
        "absolute_error": F.avg(F.abs(error)),
        "squared_error": F.avg(error * error),
        "squared_ic50_error": F.avg(ic50_error * ic50_error),
    }
    return [moment.alias(name) for name, moment in moments.items()]


def pool_moments(
    partials: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial :func:`error_moments` per key, as if computed over all the underlying rows."""
    window = Window.partitionBy(*keys)
    n_rows = F.col("n_rows")

    def center(mean_column: str) -> Column:
        return F.col(mean_column) - F.sum(n_rows * F.col(mean_column)).over(
            window
        ) / F.sum(n_rows).over(window)

    def pool(name: str, correction: Column | float = 0.0) -> Column:
        return (F.sum(n_rows * (F.col(name) + correction)) / F.sum(n_rows)).alias(name)

    centered = partials.withColumns(
        {"_dy": center("mean_label"), "_dp": center("mean_prediction")}
    )
    label_delta = F.col("_dy")
    prediction_delta = F.col("_dp")
    return centered.groupBy(*keys).agg(
        F.sum(n_rows).alias("n_rows"),
        pool("var_label", label_delta * label_delta),
        pool("var_prediction", prediction_delta * prediction_delta),
        pool("covariance", label_delta * prediction_delta),
        *map(pool, ("absolute_error", "squared_error", "squared_ic50_error")),
        *(F.min(name).alias(name) for name in ("min_label", "min_prediction")),
        *(F.max(name).alias(name) for name in ("max_label", "max_prediction")),
        *extra_aggs,
    )


@functools.cache
def metrics() -> dict[str, Column]:
    """Return the seven metrics as expressions over the columns of :func:`error_moments`."""
    has_non_finite = ~(is_finite("min_prediction") & is_finite("max_prediction")) & (
        F.col("n_rows") > 0
    )
    labels_vary = F.col("min_label") < F.col("max_label")
    predictions_vary = F.col("min_prediction") < F.col("max_prediction")

    def nan_if_non_finite(metric: Column) -> Column:
        return F.when(has_non_finite, math.nan).otherwise(metric)

    rmse_ic50 = F.sqrt("squared_ic50_error")
    ic50_range = to_ic50_nm(F.col("min_label")) - to_ic50_nm(F.col("max_label"))
    a_nrmse = rmse_ic50 / F.when(ic50_range > MIN_IC50_RANGE, ic50_range).otherwise(1.0)
    squared_correlation = F.try_divide(
        F.col("covariance") ** 2, F.col("var_label") * F.col("var_prediction")
    )
    b_r2 = F.when(
        ~has_non_finite & labels_vary & predictions_vary, squared_correlation
    ).otherwise(0.0)
    capped_error = F.when((a_nrmse > 1) & ~F.isnan(a_nrmse), 1.0).otherwise(a_nrmse)
    r2 = 1 - F.try_divide("squared_error", "var_label")
    return {
        "score": nan_if_non_finite(
            ERROR_WEIGHT * (1 - capped_error) + CORRELATION_WEIGHT * b_r2
        ),
        "a_nrmse": nan_if_non_finite(a_nrmse),
        "b_r2": b_r2,
        "rmse_ic50": nan_if_non_finite(rmse_ic50),
        "rmse": nan_if_non_finite(F.sqrt("squared_error")),
        "mae": nan_if_non_finite(F.col("absolute_error")),
        "r2": F.when(labels_vary, nan_if_non_finite(r2)).otherwise(0.0),
    }


def evaluate(predictions: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Compute moments and metrics of ``prediction`` and ``label`` per key, plus ``extra_aggs``."""
    return (
        predictions.groupBy(*keys)
        .agg(*error_moments(), *extra_aggs)
        .withColumns(metrics())
    )


def correlation(x: Column, y: Column) -> Column:
    """Return a Pearson correlation aggregate, which is 0 if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(both_vary, pearson).otherwise(0.0)
