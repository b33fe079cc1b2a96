"""Reports on the quality and growth of raw assay data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayfold.functions.cells import (
    comparable,
    fill_null_group,
    is_finite,
    is_missing,
    parse_number,
)
from assayfold.functions.smiles import is_valid, extract_structure
from assayfold.functions.units import to_ic50_nm, to_pic50
from assayfold.operators.curation import (
    MAX_PIC50,
    MIN_PIC50,
    accepted,
    filter_plausible_labels,
    with_label,
)
from assayfold.operators.quantiles import sketch_merge_key
from assayfold.runtime import create_small_dataframe

# A row's two activity values conflict if they differ by more than this, in pIC50 units.
CONFLICT_GAP = 0.1

# These sizes give a 0.8% standard error for distinct counts and ~0.02% rank error for quantiles.
_HLL_LG_CONFIG_K = 14
_QUANTILE_SKETCH_SIZE = 16_384


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def with_activities(assays: DataFrame) -> DataFrame:
    """Add the parsed pIC50 and IC50 values, and each one converted to the other's unit."""
    parsed = assays.withColumns(
        {
            "pic50_value": parse_number(F.col("pic50")),
            "ic50_value": parse_number(F.col("ic50_nm")),
        }
    )
    return parsed.withColumns(
        {
            "pic50_from_ic50": to_pic50(F.col("ic50_value")),
            "ic50_from_pic50": to_ic50_nm(F.col("pic50_value")),
        }
    )


def count_activity_conflicts(assays: DataFrame) -> DataFrame:
    """Count each lab's rows by which activity values are finite, and how many of them conflict."""
    has_pic50 = is_finite("pic50_value")
    has_ic50 = is_finite("ic50_value")
    gap = F.when(
        has_pic50 & has_ic50, F.abs(F.col("pic50_value") - F.col("pic50_from_ic50"))
    )
    is_conflict = (F.col("gap") > CONFLICT_GAP) & (comparable("gap") > CONFLICT_GAP)
    return (
        with_activities(assays)
        .withColumn("gap", gap)
        .groupBy(fill_null_group("lab"))
        .agg(
            F.count_if(has_pic50 & has_ic50).alias("n_both"),
            F.count_if(has_pic50 & ~has_ic50).alias("n_only_pic50"),
            F.count_if(~has_pic50 & has_ic50).alias("n_only_ic50"),
            F.count_if(~has_pic50 & ~has_ic50).alias("n_neither"),
            F.count_if(is_conflict).alias("n_conflicts"),
            comparable(F.max("gap")).alias("max_gap"),
        )
    )


def cleaning_funnel(assays: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning step, per lab and overall.

    Rows are pre-aggregated by structure and lab. Each structure is validated only once, on the row
    of its top-ranked lab.
    """
    label = F.col("label")
    structure_lab_counts = (
        with_label(assays)
        .groupBy(extract_structure("smiles").alias("structure"), fill_null_group("lab"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_missing(F.col("smiles")) & label.isNotNull()).alias(
                "n_complete"
            ),
            F.count_if(label.between(MIN_PIC50, MAX_PIC50)).alias("n_in_range"),
        )
    )
    window = Window.partitionBy("structure").orderBy(F.desc("n_in_range"))
    is_top_lab, valid = F.col("leads"), F.col("valid")
    validated = (
        structure_lab_counts.withColumn("leads", F.row_number().over(window) == 1)
        .withColumn(
            "valid", F.first(is_top_lab & is_valid(F.col("structure"))).over(window)
        )
        .withColumn("is_total", F.explode(F.array(F.lit(False), F.lit(True))))
    )
    is_total = F.col("is_total")
    counts = {
        "n_rows": F.col("n_rows"),
        "n_complete": F.col("n_complete"),
        "n_valid": F.when(valid, F.col("n_complete")),
        "n_in_range": F.when(valid, F.col("n_in_range")),
        "n_structures": F.when(
            valid & (F.col("n_in_range") > 0) & (is_top_lab | ~is_total), 1
        ),
    }
    empty_total = create_small_dataframe(
        assays.sparkSession, [{"is_total": True}], "is_total boolean"
    )
    return (
        validated.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(
            F.when(is_total, "ALL").otherwise(F.col("lab")).alias("lab"), "is_total"
        )
        .agg(
            *(
                F.coalesce(F.sum(count), F.lit(0)).alias(name)
                for name, count in counts.items()
            )
        )
    )


def approximate_deciles(assays: DataFrame) -> DataFrame:
    """Estimate the deciles of the plausible labels in one pass; the min and max are exact."""
    partial_sketches = (
        filter_plausible_labels(with_label(assays))
        .groupBy(sketch_merge_key())
        .agg(
            F.count("*").alias("n_values"),
            F.min("label").alias("least"),
            F.max("label").alias("greatest"),
            F.kll_sketch_agg_double("label", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    # Pass the size explicitly, or a task with no input would shrink the result to the default size.
    merged = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    inner = F.kll_sketch_get_quantile_double(
        merged, F.lit([step / 10 for step in range(1, 10)])
    )
    edges = F.concat(F.array(F.min("least")), inner, F.array(F.max("greatest")))
    summary = partial_sketches.agg(
        F.sum("n_values").alias("n_values"),
        F.when(F.count("*") > 0, edges).alias("edges"),
    )
    deciles = summary.select(F.posexplode("edges").alias("decile", "edge"), "n_values")
    return deciles.select("decile", "n_values", "edge")


def estimate_structure_growth(assays: DataFrame) -> DataFrame:
    """Estimate the number of distinct accepted structures, per load month and cumulatively.

    Only HLL sketches are shuffled. The running total unions them over one row per month.
    """
    partial_sketches = (
        accepted(with_label(assays))
        .groupBy(
            F.trunc(utc_date("loaded_at"), "month").alias("load_month"),
            sketch_merge_key(),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("structure", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    monthly_sketches = partial_sketches.groupBy("load_month").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("load_month"))
    return monthly_sketches.select(
        "load_month",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("n_structures"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_structures_to_date"),
    )
