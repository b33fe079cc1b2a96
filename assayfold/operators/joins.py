"""Skew-safe joins of per-group aggregates back to their source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, tolerating skewed join keys.

    Adaptive query execution can split a skewed partition, or switch to a broadcast join at runtime,
    only if both sides come directly from a shuffle. An aggregate joined on its own grouping columns
    does not, because it runs inside the join's stage. Joining on a struct of the keys forces a
    separate shuffle and also makes the join null-safe.
    """
    join_key = F.struct(*keys).alias("_key")
    return (
        df.select("*", join_key)
        .join(lookup.select("*", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )
