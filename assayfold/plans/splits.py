"""Queries that bin, group, split, validate and encode the labelled dataset in ``molecules``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.jobs.stored_tables import FoldTable
from assayfold.operators import encoding, fold_reports, folds, structures
from assayfold.operators.bins import LabelBins, labelled
from assayfold.runtime import new_shared_path, create_small_dataframe, spread
from assayfold.sources.configs import DEFAULT_MAX_LEN
from assayfold.sources.tables import read_table, write_table


def _read_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "molecules")


def label_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantile bin edges for the labels, merging duplicate edges."""
    edges = LabelBins.fit(_read_molecules(spark, data_dir)).edges
    rows = [
        {"edge_no": edge_no, "edge": edge, "n_merged": n_merged}
        for edge_no, (edge, n_merged) in enumerate(edges.items())
    ]
    return create_small_dataframe(spark, rows, "edge_no int, edge double, n_merged int")


def label_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled molecule to its quantile bin."""
    molecules = _read_molecules(spark, data_dir)
    return LabelBins.fit(molecules).assign(molecules).select("mol_id", "pic50", "bin")


def scaffold_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group molecules by ring scaffold; a group must not span cross-validation folds."""
    return structures.group_by_scaffold(spread(_read_molecules(spark, data_dir)))


def scaffold_cv_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Write a fold table stratified by label, keeping each scaffold in a single fold."""
    molecules = spread(_read_molecules(spark, data_dir)).drop("series", "embedding")
    assignments = folds.assign_scaffold_folds(molecules, "mol_id", n_folds, seed)
    fold_table = assignments.select("mol_id", "bin", "group_id", "fold")
    return write_table(fold_table, out_dir or new_shared_path(spark, "folds"))


def series_bin_counts(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Count molecules per series and label bin, and flag series too large for a balanced fold."""
    return fold_reports.series_profile(_read_molecules(spark, data_dir), n_folds)


def repeated_series_folds(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    seeds: Sequence[int] = (42, 43, 44),
) -> DataFrame:
    """Assign stratified folds grouped by series, once per seed, for repeated cross-validation."""
    return folds.assign_series_folds(_read_molecules(spark, data_dir), n_folds, seeds)


def fold_train_val_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each fold's training and validation sets, then read them back and summarize them."""
    molecules = _read_molecules(spark, data_dir).select(
        "mol_id", "smiles", "pic50", "series", "fold"
    )
    splits = fold_reports.train_val_sets(molecules)
    saved_splits = write_table(
        splits, out_dir or new_shared_path(spark, "sets"), "fold", "split"
    )
    return saved_splits.groupBy("fold", "split").agg(
        F.count("*").alias("n_molecules"),
        F.count_distinct(fill_null_group("series")).alias("n_series"),
        F.avg("pic50").alias("mean_pic50"),
        F.min("pic50").alias("min_pic50"),
        F.max("pic50").alias("max_pic50"),
    )


def fold_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly each label bin is distributed across the user-supplied folds."""
    return fold_reports.bin_balance(_read_molecules(spark, data_dir))


def fold_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fold's molecules whose compound, scaffold or series is in its training set."""
    return fold_reports.audit_leakage(spread(_read_molecules(spark, data_dir)))


def fold_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the molecules into a stored fold table, assigning folds where they are missing."""
    fold_table = FoldTable(spark, out_dir or new_shared_path(spark, "folds"))
    fold_table.merge(_read_molecules(spark, data_dir))
    known_fold = F.when(F.col("origin") != "new", F.col("fold"))
    return fold_table.read().select(
        "mol_id", "origin", known_fold.alias("known_fold"), "fold"
    )


def encode_training_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_len: int = DEFAULT_MAX_LEN,
) -> DataFrame:
    """Write padded token IDs, attention masks and labels for the labelled structures.

    The structures are encoded once for all folds.
    """
    vocabulary = encoding.read_vocabulary(read_table(spark, data_dir, "vocab"))
    valid_df = structures.extract_valid_structures(
        labelled(spread(_read_molecules(spark, data_dir)))
    )
    encoded_df = encoding.with_token_ids(valid_df, vocabulary, max_len).select(
        "mol_id",
        "input_ids",
        "attention_mask",
        F.col("pic50").cast("float").alias("labels"),
    )
    return write_table(encoded_df, out_dir or new_shared_path(spark, "encoded"))
