"""Queries that clean, aggregate and profile the raw measurements in ``assays``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.jobs.stored_tables import MedianTable
from assayfold.operators import assay_reports, curation, structure_reports, structures
from assayfold.operators.ordering import (
    split_by_range,
    compute_range_boundaries,
    with_row_number,
)
from assayfold.runtime import new_shared_path, spread
from assayfold.sources.tables import read_table, write_table


def _read_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assays")


def curate_pic50(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each compound's median pIC50, sorted and numbered by its lexicographically first SMILES."""
    compounds = curation.compound_medians(
        curation.with_label(_read_assays(spark, data_dir))
    )
    numbered = with_row_number(compounds, "smiles", "row_index")
    return write_table(
        numbered.orderBy("smiles"), out_dir or new_shared_path(spark, "curated")
    )


def curate_ic50(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each compound's median label using only the IC50 readings, converted to pIC50."""
    readings = _read_assays(spark, data_dir).select("smiles", "ic50_nm")
    compounds = curation.compound_medians(curation.with_label(readings))
    return write_table(
        compounds.orderBy("smiles"), out_dir or new_shared_path(spark, "curated")
    )


def activity_parse_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pIC50 and IC50 columns, and convert each to the other's unit."""
    return assay_reports.with_activities(_read_assays(spark, data_dir)).select(
        "assay_id", "pic50_value", "ic50_value", "pic50_from_ic50", "ic50_from_pic50"
    )


def assay_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows partitioned by outcome and reject reason, and return the rejected assays.

    ``outcome=accepted`` and ``outcome=quarantine`` are written in one pass, so no row is in both.
    """
    validated = curation.with_reject_reason(
        spread(_read_assays(spark, data_dir))
    ).withColumns(
        {
            "outcome": F.when(F.isnull("reason"), "accepted").otherwise("quarantine"),
            "reason": F.coalesce("reason", F.lit("none")),
        }
    )
    written = write_table(
        validated, out_dir or new_shared_path(spark, "intake"), "outcome", "reason"
    )
    rejected = written.filter(F.col("outcome") == "quarantine")
    counts = rejected.groupBy("assay_id", "reason", "smiles", "pic50").count()
    return counts.select(
        "assay_id", "reason", F.col("count").alias("n_copies"), "smiles", "pic50"
    )


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning step, per lab and overall."""
    return assay_reports.cleaning_funnel(_read_assays(spark, data_dir))


def canonical_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct valid structure to its compound's key and lexicographically first SMILES."""
    return structures.build_canonical_mapping(_read_assays(spark, data_dir))


def valence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bonding patterns per atom type in the assayed structures, and flag invalid valences."""
    return structure_reports.count_bonding_patterns(_read_assays(spark, data_dir))


def replicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each structure's median label and the spread of its replicates."""
    return curation.replicate_spread(curation.with_label(_read_assays(spark, data_dir)))


def activity_column_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IC50-only rows and pIC50/IC50 conflicts per lab to show the impact of preferring pIC50."""
    return assay_reports.count_activity_conflicts(_read_assays(spark, data_dir))


def custom_key_medians(
    spark: SparkSession,
    data_dir: str,
    key_rule: curation.KeyFunction = curation.strip_salts,
) -> DataFrame:
    """Compute median labels by a custom grouping key, by default the salt-stripped structure."""
    return curation.medians_by_key(
        curation.with_label(_read_assays(spark, data_dir)), key_rule
    )


def curated_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert assay batches into the median label table in ``loaded_at`` order, and return it."""
    table = MedianTable(spark, out_dir or new_shared_path(spark, "medians"))
    assays = _read_assays(spark, data_dir)
    for batch in split_by_range(
        assays, "loaded_at", compute_range_boundaries(assays, "loaded_at", n_loads)
    ):
        table.merge(batch)
    return table.read().drop("last_measured_at")


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of the labels with a mergeable sketch."""
    return assay_reports.approximate_deciles(_read_assays(spark, data_dir))


def approx_replicate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each structure's median label with a fixed-size sketch."""
    return curation.approximate_medians(
        curation.with_label(_read_assays(spark, data_dir))
    )


def approx_distinct_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct structures."""
    return assay_reports.estimate_structure_growth(
        spread(_read_assays(spark, data_dir))
    )
