"""Distributed row numbers, range splits and ranks that never move a table or group to one task."""

from __future__ import annotations

from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayfold.runtime import constant, materialize, get_max_group_rows, get_parallelism

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(df: DataFrame, order_by: str, output_column: str) -> DataFrame:
    """Add consecutive zero-based row numbers as ``output_column``, ordered by ``order_by``.

    A row's number is its index within its range partition plus the sizes of the preceding
    partitions. Only the partition sizes are collected to the driver.
    """
    partitioned = _range_partition(df, order_by)
    sizes = dict(partitioned.groupBy("_range").count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = constant(list(accumulate(ordered_sizes, initial=0)), "array<bigint>")
    numbered = partitioned.withColumn(
        output_column, F.get(offsets, "_range") + F.col("_place")
    )
    return numbered.drop("_range", "_place")


def compute_range_boundaries(df: DataFrame, column: str, n_ranges: int) -> list[Any]:
    """Return the values of ``column`` that split the rows into ranges of roughly equal size."""
    if n_ranges < 2:
        return []
    probabilities = [step / n_ranges for step in range(1, n_ranges)]
    return (
        df.agg(F.percentile_approx(column, probabilities, 10 * n_ranges)).first()[0]
        or []
    )


def split_by_range(
    df: DataFrame, column: str, boundaries: list[Any]
) -> list[DataFrame]:
    """Split ``df`` into ranges of a non-null column, with filters that allow predicate pushdown."""
    lower_filters = [
        F.lit(True),
        *(F.col(column) > boundary for boundary in boundaries),
    ]
    upper_filters = [
        *(F.col(column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def large_groups(
    df: DataFrame, keys: list[str], weight: Column | None = None
) -> DataFrame | None:
    """Return the groups with too many rows for one task, or None if there are none.

    ``_group_size`` holds each group's row count, or its total ``weight`` if given. The result is
    materialized so that Spark knows its size when deciding whether to broadcast it.
    """
    size = F.count("*") if weight is None else F.sum(weight)
    sizes = df.groupBy(*keys).agg(
        size.alias("_group_size"), F.count("*").alias("_n_rows")
    )
    oversized = sizes.filter(
        F.col("_n_rows") > get_max_group_rows(df.sparkSession)
    ).drop("_n_rows")
    materialized = materialize(oversized, "large-groups")
    return None if materialized.isEmpty() else materialized


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: list[str],
    order_by: Column,
    slice_id: Column,
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the total ``weight`` of the group's rows with a lower ``order_by``.

    ``order_by`` must be unique within a group, and ``slice_id`` non-decreasing in that order. Each
    slice of a group is summed independently, then offset by the totals of the preceding slices.
    The join and the window sum share one shuffle of the rows.
    """
    sliced = df.withColumn("_slice", slice_id)
    partition_key = F.struct(*keys, "_slice").alias("_part")
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            partition_key,
            _sum_preceding(F.col("_weight"), keys, F.col("_slice")).alias("_offset"),
        )
    )
    return (
        sliced.select("*", partition_key)
        .join(offsets, "_part", "left")
        .withColumn(
            output_column,
            F.col("_offset") + _sum_preceding(weight, ["_part"], order_by),
        )
        .drop("_part", "_slice", "_offset")
    )


def value_ranks(
    df: DataFrame, keys: list[str], value_column: str, weight: Column | None = None
) -> DataFrame:
    """Return ``n_equal`` and ``n_below`` for each distinct value of ``value_column`` per group.

    Equal values are aggregated before ranking, so any number of ties takes a single row. Range
    partitioning adapts to the data, so tasks stay balanced even if values are tightly clustered.
    """
    n_equal = F.count("*") if weight is None else F.sum(weight)
    value_counts = df.groupBy(*keys, value_column).agg(n_equal.alias("n_equal"))
    partitioned = _range_partition(value_counts, *keys, value_column).drop("_place")
    ranked = with_exclusive_prefix_sum(
        partitioned,
        keys,
        F.col(value_column),
        F.col("_range"),
        F.col("n_equal"),
        "n_below",
    )
    return ranked.drop("_range")


def _range_partition(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and zero-based index ``_place``.

    Spark samples the data to choose range boundaries, so the result is materialized to keep them
    stable.
    """
    partitioned = df.repartitionByRange(get_parallelism(df.sparkSession), *order_by)
    indexed = partitioned.sortWithinPartitions(*order_by).withColumns(
        {
            "_range": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id() % 2**_ROW_BITS,
        }
    )
    return materialize(indexed, "ranges")


def _sum_preceding(weight: Column, keys: list[str], order_by: Column) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
