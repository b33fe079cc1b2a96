"""Queries over the uploaded training and test files in ``csv_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayfold.operators.curation import compound_medians
from assayfold.operators.scoring import with_scores
from assayfold.plans.scoring import load_released_ensemble
from assayfold.runtime import new_shared_path, materialize, get_parallelism, spread
from assayfold.sources import uploads
from assayfold.sources.csv_files import submission_columns, write_csv_per_key
from assayfold.sources.tables import read_table, write_table


def _read_and_quarantine_uploads(
    spark: SparkSession, data_dir: str, kind: str, out_dir: str
) -> DataFrame:
    """Write rejected files of the given ``kind`` to ``quarantine`` and return all uploads."""
    files = read_table(spark, data_dir, "csv_files")
    uploads.get_rejected_files(files, kind).write.parquet(f"{out_dir}/quarantine")
    return spread(files)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for required columns and identify the activity column used for training."""
    return uploads.describe_files(spread(read_table(spark, data_dir, "csv_files")))


def csv_read_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the training files into one table of SMILES and pIC50, using each file's header."""
    files = _read_and_quarantine_uploads(
        spark, data_dir, "train", out_dir or new_shared_path(spark, "uploads")
    )
    return uploads.parse_labelled_records(files).withColumnRenamed("label", "pic50")


def csv_read_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the test files into one table, using row numbers as IDs if a file has no ID column."""
    files = _read_and_quarantine_uploads(
        spark, data_dir, "test", out_dir or new_shared_path(spark, "uploads")
    )
    return uploads.parse_unlabelled_records(files)


def curate_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate all training files (pIC50 or IC50) into a sorted table of per-compound medians."""
    out_dir = out_dir or new_shared_path(spark, "uploads")
    records = uploads.parse_labelled_records(
        _read_and_quarantine_uploads(spark, data_dir, "train", out_dir)
    )
    compounds = compound_medians(records, n_files="file_id")
    return write_table(compounds.orderBy("smiles"), f"{out_dir}/curated")


def score_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each test file with the current ensemble and write one submission per file.

    A file with no records produces a header-only submission.
    """
    ensemble = load_released_ensemble(spark, data_dir)
    out_dir = out_dir or new_shared_path(spark, "uploads")
    files = _read_and_quarantine_uploads(spark, data_dir, "test", out_dir)
    scored_df = with_scores(
        uploads.repartition_records(uploads.parse_unlabelled_records(files)), ensemble
    )
    scores = materialize(
        scored_df.select("file_id", "row_no", "ext_id", "ic50_nm"), "scores"
    )
    submissions = (
        scores.repartitionByRange(get_parallelism(spark), "file_id", "row_no")
        .sortWithinPartitions("file_id", "row_no")
        .select("file_id", *submission_columns())
    )
    accepted_file_ids = uploads.get_accepted_files(files, "test").select("file_id")
    write_csv_per_key(submissions, accepted_file_ids, f"{out_dir}/submissions")
    return scores
