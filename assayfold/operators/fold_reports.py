"""Reports on a cross-validation split: train/validation sets, label balance and data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.operators.bins import LabelBins
from assayfold.operators.folds import filter_assigned
from assayfold.operators.structures import (
    compound_key,
    extract_scaffold,
    with_structure,
)
from assayfold.runtime import MAX_FOLDS, collect_bounded, constant


def train_val_sets(molecules: DataFrame) -> DataFrame:
    """Return a row per molecule and ``fold``; ``split`` is 'val' in its own fold, else 'train'."""
    assigned = filter_assigned(molecules)
    fold_rows = collect_bounded(assigned.select("fold").distinct(), MAX_FOLDS, "folds")
    folds = constant(sorted(row.fold for row in fold_rows), "array<int>")
    exploded = assigned.withColumnRenamed("fold", "own_fold").withColumn(
        "fold", F.explode(folds)
    )
    split = F.when(F.col("fold") == F.col("own_fold"), "val").otherwise("train")
    return exploded.withColumn("split", split).drop("own_fold")


def series_profile(molecules: DataFrame, n_folds: int) -> DataFrame:
    """Count each series' molecules per label bin, and flag series above the average fold size."""
    bins = LabelBins.fit(molecules)
    counts = F.col("bin_counts")
    return bins.count_groups(
        bins.assign(molecules), fill_null_group("series")
    ).withColumns(
        {
            "main_bin": (F.array_position(counts, F.array_max(counts)) - 1).cast("int"),
            "oversized": F.col("n_molecules") * n_folds > bins.n_labels,
        }
    )


def bin_balance(molecules: DataFrame) -> DataFrame:
    """Return the molecule count and proportions per (fold, label bin), including empty pairs."""
    bins = LabelBins.fit(molecules)
    fold_counts = bins.count_groups(bins.assign(filter_assigned(molecules)), "fold")
    fold_bin_counts = fold_counts.select(
        "fold",
        F.col("n_molecules").alias("in_fold"),
        F.posexplode("bin_counts").alias("bin", "n_molecules"),
    )
    bin_window = Window.partitionBy("bin")
    count = F.col("n_molecules")
    totals = fold_bin_counts.withColumns(
        {
            "in_bin": F.sum(count).over(bin_window),
            "n_folds": F.count("*").over(bin_window),
        }
    )
    bin_share = count / F.col("in_bin")
    return totals.filter(F.col("in_bin") > 0).select(
        "fold",
        "bin",
        count,
        bin_share.alias("bin_share"),
        (count / F.col("in_fold")).alias("fold_share"),
        (bin_share * F.col("n_folds")).alias("ratio"),
    )


def audit_leakage(molecules: DataFrame) -> DataFrame:
    """Count each fold's molecules whose compound, scaffold or series also appears in another fold.

    All three key types are counted in one aggregation, so each key has at most one row per fold
    when the folds are compared.
    """
    key_types = ("compound", "scaffold", "series")
    keyed = with_structure(filter_assigned(molecules)).select(
        "fold",
        compound_key("structure").alias("compound"),
        extract_scaffold("structure")["key"].alias("scaffold"),
        "series",
    )
    counts = (
        keyed.unpivot("fold", key_types, "kind", "key")
        .groupBy("kind", "key", "fold")
        .count()
    )
    spans_folds = F.isnotnull("key") & (
        F.count("*").over(Window.partitionBy("kind", "key")) > 1
    )
    leaks = counts.withColumn(
        "leaked", F.when(spans_folds, F.col("count")).otherwise(0)
    )
    audit = leaks.groupBy("fold").agg(
        F.sum(F.when(F.col("kind") == "series", F.col("count"))).alias("n_val"),
        *(
            F.sum(F.when(F.col("kind") == key_type, F.col("leaked"))).alias(
                f"n_{key_type}_leaks"
            )
            for key_type in key_types
        ),
    )
    return audit.withColumn("leak_free", F.col("n_scaffold_leaks") == 0)
