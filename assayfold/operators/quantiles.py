"""Exact quantiles for groups of any size.

The input is a frequency table, where ``n_rows`` counts the occurrences of each value in a group.
Spark's ``percentile`` holds one counter per distinct value of a group in a single task. This is
the default path, since measurements with a few decimals have low cardinality, however often a
control compound is replicated. For high-cardinality input, the quantiles of large groups are
computed from a distributed ranking instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.operators.joins import skew_safe_join
from assayfold.operators.ordering import large_groups, value_ranks
from assayfold.runtime import materialize, get_max_group_rows

# A large table has too many input partitions for a single task to merge all their sketches.
_SKETCH_MERGE_TASKS = 512


def sketch_merge_key() -> Column:
    """Return the grouping key for the first stage of merging per-partition sketches."""
    return F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_TASKS))


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows by ``columns`` as ``n_rows``, which distributes a large group across tasks."""
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def with_quantiles(
    value_counts: DataFrame,
    keys: list[str],
    value_column: str,
    quantiles: dict[str, float],
    *extra_aggs: Column,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Compute the named, linearly interpolated ``quantiles`` and ``extra_aggs`` for each group.

    ``value_column`` must be finite. Its cardinality is estimated up front; pass ``superset`` to
    run that check on a cheaper table that contains all the values.
    """
    weight = F.col("n_rows")

    def aggregate(df: DataFrame, group_keys: list[str], value: Column) -> DataFrame:
        percentiles = F.percentile(value, list(quantiles.values()), weight)
        quantile_aggs = [
            percentiles[index].alias(name) for index, name in enumerate(quantiles)
        ]
        return df.groupBy(*group_keys).agg(*quantile_aggs, *extra_aggs)

    all_values = value_counts if superset is None else superset
    if all_values.agg(F.approx_count_distinct(value_column)).first()[
        0
    ] <= get_max_group_rows(all_values.sparkSession):
        return aggregate(value_counts, keys, F.col(value_column))

    # Add a constant join key so that the joins below also work without grouping keys.
    group_keys = ["_all", *keys]
    materialized = materialize(
        value_counts.withColumn("_all", F.lit(0)), "quantile-input"
    )
    oversized = large_groups(materialized, group_keys, weight)
    if oversized is None:
        return aggregate(materialized, keys, F.col(value_column))

    ranks = value_ranks(
        skew_safe_join(materialized, oversized, group_keys, "inner"),
        [*group_keys, "_group_size"],
        value_column,
        weight,
    )
    large_group_quantiles = ranks.groupBy(*group_keys).agg(
        F.array(
            *(
                _quantile_from_ranks(value_column, probability)
                for probability in quantiles.values()
            )
        ).alias("_ranked")
    )
    small_group_value = F.when(F.isnull("_group_size"), F.col(value_column))
    aggregated = aggregate(
        skew_safe_join(materialized, oversized, group_keys),
        group_keys,
        small_group_value,
    )
    merged_quantiles = {
        name: F.coalesce(name, F.get("_ranked", index))
        for index, name in enumerate(quantiles)
    }
    combined = skew_safe_join(
        aggregated, materialize(large_group_quantiles, "quantiles"), group_keys
    )
    return combined.withColumns(merged_quantiles).drop("_all", "_ranked")


def _quantile_from_ranks(value_column: str, probability: float) -> Column:
    """Interpolate the quantile at ``probability`` from a group's ranked values."""
    position = probability * (F.col("_group_size") - 1)
    lower = F.max(F.when(F.col("n_below") <= F.floor(position), F.col(value_column)))
    upper = F.max(F.when(F.col("n_below") <= F.ceil(position), F.col(value_column)))
    return lower + F.max(position - F.floor(position)) * (upper - lower)
