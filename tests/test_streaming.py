"""Tests that streaming results match batch queries after redeliveries, restarts and crashes."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayfold.operators.curation import accepted, with_label
from assayfold.operators.scoring import with_scores
from assayfold.plans import curation, ensembles, evaluation, runs, scoring
from assayfold.sources.tables import read_table
from assayfold.sources.uploads import parse_labelled_records, get_rejected_files
from assayfold.streaming.intake import AssayIntake, MedianStream, UploadInbox
from assayfold.streaming.monitoring import EpochMetricsStream, FoldProgressStream
from assayfold.streaming.scoring import CandidateScorer, FoldCombiner
from tests.support import assert_rows_equal, records


def run_with_simulated_crash(spark, data_dir: str, work_dir: Path, job_factory):
    """Stream a table newest first, crash once, and return the restarted job.

    The crash occurs after a micro-batch is written but before it is committed.
    """
    input_dir = work_dir / "inbox"
    output_dir = str(work_dir / "out")
    input_dir.mkdir()
    job = job_factory(spark, output_dir)
    table = pq.read_table(f"{data_dir}/{job.table}.parquet")
    for file_index in range(3):
        pq.write_table(
            table.take(list(range(len(table) - 1 - file_index, -1, -3))),
            input_dir / f"{file_index}.parquet",
        )
    original_store = job.store

    def store_and_crash(batch, batch_id):
        original_store(batch, batch_id)
        if batch_id == 1:
            raise OSError("lost")

    job.store = store_and_crash
    with pytest.raises(Exception, match="lost"):
        job.catch_up(str(input_dir), files_per_batch=1)
    restarted_job = job_factory(spark, output_dir)
    restarted_job.catch_up(str(input_dir), files_per_batch=1)
    return restarted_job


def assert_stream_matches_batch(stream_result, batch_result):
    common_columns = [
        column for column in stream_result.columns if column in batch_result.columns
    ]
    assert len(common_columns) >= 3
    assert_rows_equal(
        stream_result.select(common_columns),
        records(batch_result.select(common_columns)),
    )


def test_median_stream_matches_batch(spark, small_dir, tmp_path):
    job = run_with_simulated_crash(spark, small_dir, tmp_path, MedianStream)
    assert_stream_matches_batch(job.read(), curation.curated_upsert(spark, small_dir))


def test_assay_ingestion_matches_batch(spark, small_dir, tmp_path):
    job = run_with_simulated_crash(spark, small_dir, tmp_path, AssayIntake)
    assays = read_table(spark, small_dir, "assays").distinct()
    assert_stream_matches_batch(job.accepted.read(), accepted(with_label(assays)))
    assert_stream_matches_batch(
        job.quarantine.read(), curation.assay_quarantine(spark, small_dir)
    )
    assert (
        sum(day.n_accepted + day.n_rejected for day in job.read().collect())
        == assays.count()
    )


def test_upload_ingestion_matches_batch(spark, awkward_dir, tmp_path):
    job = run_with_simulated_crash(spark, awkward_dir, tmp_path, UploadInbox)
    files = read_table(spark, awkward_dir, "csv_files")
    assert_stream_matches_batch(
        job.records.read(), accepted(parse_labelled_records(files))
    )
    assert_stream_matches_batch(
        job.quarantine.read(), get_rejected_files(files, "train")
    )
    assert job.read().count() == files.filter("kind = 'train'").count()


def test_candidate_scorer_matches_batch(spark, small_dir, tmp_path):
    ensemble = scoring.load_released_ensemble(spark, small_dir)
    job = run_with_simulated_crash(
        spark, small_dir, tmp_path, partial(CandidateScorer, ensemble=ensemble)
    )
    assert_stream_matches_batch(
        job.read(), with_scores(read_table(spark, small_dir, "candidates"), ensemble)
    )


def test_fold_progress_stream_matches_batch(spark, awkward_dir, tmp_path):
    job = run_with_simulated_crash(spark, awkward_dir, tmp_path, FoldProgressStream)
    assert_stream_matches_batch(job.read(), runs.best_checkpoint(spark, awkward_dir))


def test_fold_combiner_matches_batch(spark, small_dir, tmp_path):
    job = run_with_simulated_crash(spark, small_dir, tmp_path, FoldCombiner)
    assert_stream_matches_batch(
        job.read(), ensembles.soft_ensemble(spark, small_dir).filter("n_folds = 5")
    )


def test_epoch_metrics_stream_matches_batch(spark, small_dir, tmp_path):
    stream_result = run_with_simulated_crash(
        spark, small_dir, tmp_path, EpochMetricsStream
    ).read()
    valid_metrics = evaluation.epoch_metrics(spark, small_dir).filter(~F.isnan("score"))
    assert_stream_matches_batch(
        stream_result.join(valid_metrics, evaluation.EPOCH_KEYS, "left_semi"),
        valid_metrics,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
