"""Tests for loading ensembles, scoring files and compound libraries, and writing submissions."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from assayfold import runtime
from assayfold.jobs.score import run_scoring
from assayfold.jobs.screening import ScreeningJob
from assayfold.operators.scoring import Ensemble, with_compound_scores, with_scores
from assayfold.plans import runs, scoring, uploads
from assayfold.sources.configs import ScoreConfig
from assayfold.sources.manifests import FileRegistry, ManifestError, load_release
from assayfold.sources.tables import read_table
from tests import brute_force
from tests.support import read_csv_records, records


def score_file(spark, data_dir, work_dir, text: str, **settings):
    (work_dir / "test.csv").write_bytes(text.encode())
    config = ScoreConfig(
        manifest_path=scoring.CURRENT_MANIFEST, test_csv_path=str(work_dir / "test.csv")
    )
    return run_scoring(
        spark,
        replace(config, **settings),
        scoring.build_table_registry(spark, data_dir, str(work_dir)),
    )


def test_load_release_matches_bulk_manifest_validation(spark, data_dir):
    registry = scoring.build_table_registry(spark, data_dir)
    for row in runs.manifest_validate(spark, data_dir).collect():
        try:
            manifest, checkpoints = load_release(registry, row.manifest_path)
        except ManifestError as error:
            assert error.status == row.status
        else:
            assert row.status == "ok"
            assert (manifest.max_len, len(checkpoints)) == (row.max_len, row.n_entries)


def test_checkpoints_over_broadcast_limit_fail_on_load(spark, small_dir, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    with pytest.raises(ValueError, match="checkpoints take"):
        scoring.load_released_ensemble(spark, small_dir)


def test_submission_preserves_order_and_ids_and_scores_min_smiles_per_compound(
    spark, awkward_dir, tmp_path
):
    text = '\ufeffID,Note,Smiles\r\n007,"x\r\ny",OCC\r\n"a,""b""",,bad\r\n\r\n007,, C(C)O ethanol\r\n'
    submission = score_file(spark, awkward_dir, tmp_path, text)
    checkpoints, max_len = brute_force.load_current_release(awkward_dir)
    predictions = [
        brute_force.pooled_prediction(checkpoint, "C(C)O", max_len)
        for checkpoint in checkpoints
    ]
    ic50 = 10 ** (9 - np.mean(predictions))
    assert submission.path == f"{tmp_path}/models/current/submission.csv"
    assert submission.n_unscored == 1
    actual = [
        (row["ID"], float(row["ASK1_IC50_nM"] or 0))
        for row in read_csv_records(submission.path)
    ]
    assert actual == [
        ("007", pytest.approx(ic50)),
        ('a,"b"', 0),
        ("007", pytest.approx(ic50)),
    ]


def test_generated_ids_are_consecutive_from_zero_across_file_splits(
    spark, configure, small_dir, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    structures = ["C" * (1 + i % 50) if i % 7 else "bad" for i in range(500)]
    submission = score_file(
        spark, small_dir, tmp_path, "\n".join(["Smiles", *structures])
    )
    actual = [
        (row["ID"], bool(row["ASK1_IC50_nM"]))
        for row in read_csv_records(submission.path)
    ]
    assert actual == [(str(i), i % 7 > 0) for i in range(500)]


def test_generated_ids_follow_full_file_path_order(spark, small_dir, tmp_path):
    for subdir, text in {"a": "Smiles\nC\n", "b": "Smiles\r\nbad\nbad\r\n"}.items():
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "t.csv").write_bytes(text.encode())
    submission = score_file(
        spark, small_dir, tmp_path, "", test_csv_path=f"{tmp_path}/*/t.csv"
    )
    actual = [
        (row["ID"], bool(row["ASK1_IC50_nM"]))
        for row in read_csv_records(submission.path)
    ]
    assert actual == [("0", True), ("1", False), ("2", False)]


def test_submission_prefers_config_name_over_manifest_and_is_never_overwritten(
    spark, awkward_dir, tmp_path
):
    def score_and_get_filename(**settings) -> str:
        submission = score_file(
            spark,
            awkward_dir,
            tmp_path,
            "Smiles\nC",
            manifest_path=scoring.PREVIOUS_MANIFEST,
            **settings,
        )
        return submission.path.removeprefix(f"{tmp_path}/models/previous/")

    assert (
        score_and_get_filename(submission_name="mine.csv"),
        score_and_get_filename(),
    ) == ("mine.csv", "old.csv")
    with pytest.raises(FileExistsError):
        score_and_get_filename()


@pytest.mark.parametrize(
    ("manifest", "text", "message"),
    [
        ("absent.json", "Smiles\nC", "manifest_not_found"),
        ("a/lost.json", "Smiles\nC", "checkpoint_not_found"),
        ("top.json", "smiles\nC", "missing column Smiles"),
        ("top.json", "", "no header"),
    ],
)
def test_invalid_input_fails_before_writing_output(
    spark, awkward_dir, tmp_path, manifest, text, message
):
    with pytest.raises(ValueError, match=message):
        score_file(spark, awkward_dir, tmp_path, text, manifest_path=manifest)
    assert [path.name for path in tmp_path.iterdir()] == ["test.csv"]


def test_custom_loader_reads_arbitrary_checkpoint_directories(spark, tmp_path):
    folds = []
    for value in (6, 8):
        (tmp_path / f"model{value}").mkdir()
        (tmp_path / f"model{value}/value.txt").write_text(str(value))
        folds.append(
            {"checkpoint": str(tmp_path / f"model{value}"), "best_score": -np.inf}
        )
    (tmp_path / "manifest.json").write_text(
        json.dumps({"model_name": "m", "folds": folds})
    )
    (tmp_path / "test.csv").write_text("Smiles\nC\nCC\nCCC\n")

    def load_constant_model(checkpoint, max_len):
        value = np.loadtxt(f"{checkpoint['ckpt_path']}/value.txt")
        return SimpleNamespace(predict=lambda batch: [[value] for _ in batch.texts[:2]])

    config = ScoreConfig(
        manifest_path=f"{tmp_path}/manifest.json",
        test_csv_path=f"{tmp_path}/test.csv",
        eval_batch_size=2,
    )
    scored = run_scoring(spark, config, loader=load_constant_model).rows
    assert [row.ic50_nm for row in scored.collect()] == [100] * 3


def test_scores_with_large_checkpoint_from_table_and_file_registries(
    spark, small_dir, tmp_path
):
    (checkpoint, *_), max_len = brute_force.load_current_release(small_dir)
    # Pad the checkpoint to 70 MB with a dummy token that does not occur in any structure.
    padding = {"token": "x" * 70 * 2**20, "vec": [0.0] * 8}
    ckpt_path = tmp_path / "large.json"
    manifest_path = tmp_path / "manifest.json"
    large_checkpoint = checkpoint | {
        "ckpt_path": str(ckpt_path),
        "token_vectors": [*checkpoint["token_vectors"], padding],
    }
    manifest = {
        "model_name": "m",
        "max_len": max_len,
        "folds": [{"checkpoint": str(ckpt_path)}],
    }
    ckpt_path.write_text(json.dumps({"model": large_checkpoint}))
    manifest_path.write_text(json.dumps(manifest))
    manifest_row = {
        "manifest_path": str(manifest_path),
        "json_text": manifest_path.read_text(),
    }
    for name, row in {
        "checkpoints": large_checkpoint,
        "manifests": manifest_row,
    }.items():
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / f"{name}.parquet")

    df = spark.range(1, numPartitions=1).select(F.lit("CCO").alias("smiles"))
    for registry in (
        scoring.build_table_registry(spark, str(tmp_path)),
        FileRegistry(spark),
    ):
        actual = (
            with_scores(df, Ensemble.load(registry, str(manifest_path))).first().pic50
        )
        assert actual == pytest.approx(
            brute_force.pooled_prediction(checkpoint, "CCO", max_len)
        )


def test_small_library_scoring_is_distributed_across_partitions(spark, small_dir):
    def load_partition_id_model(checkpoint, max_len):
        partition_id = TaskContext.get().partitionId()
        return SimpleNamespace(predict=lambda batch: [partition_id] * len(batch))

    ensemble = scoring.load_released_ensemble(
        spark, small_dir, loader=load_partition_id_model
    )
    scored = with_compound_scores(read_table(spark, small_dir, "candidates"), ensemble)
    assert scored.select("pic50").dropna().distinct().count() >= 8


def test_scores_are_identical_across_batch_sizes_and_checkpoint_order(spark, small_dir):
    ensemble = scoring.load_released_ensemble(spark, small_dir)
    candidates = read_table(spark, small_dir, "candidates")
    variants = [
        ensemble,
        replace(ensemble, batch_size=1),
        replace(ensemble, batch_size=7, checkpoints=ensemble.checkpoints[::-1]),
    ]
    baseline, *variant_results = (
        with_scores(candidates, variant).select("smiles", "pic50").collect()
        for variant in variants
    )
    assert variant_results == [baseline, baseline]
    assert len(set(baseline)) == len({row.smiles for row in baseline})


def test_each_upload_produces_ordered_submission_or_is_quarantined(
    spark, awkward_dir, tmp_path
):
    scored = uploads.score_csv_files(spark, awkward_dir, str(tmp_path))
    expected_by_file = defaultdict(list)
    for row in scored.orderBy("file_id", "row_no").collect():
        expected_by_file[row.file_id].append((row.ext_id or "", row.ic50_nm or 0))
    for file_id, expected in expected_by_file.items():
        actual = read_csv_records(tmp_path / f"submissions/file_id={file_id}")
        assert [
            (row["ID"], float(row["ASK1_IC50_nM"] or 0)) for row in actual
        ] == expected
    files = read_table(spark, awkward_dir, "csv_files")
    header_checks = uploads.csv_header_check(spark, awkward_dir).join(files, "file_id")
    for (file_id,) in (
        header_checks.filter("kind = 'test' AND status = 'ok'")
        .select("file_id")
        .collect()
    ):
        part_file, *_ = (tmp_path / f"submissions/file_id={file_id}").glob("part-*")
        assert part_file.read_text().startswith("ID,ASK1_IC50_nM\n")
    invalid_files = header_checks.filter("kind = 'test' AND status <> 'ok'").select(
        "file_id", "status"
    )
    quarantined = pq.read_table(tmp_path / "quarantine").to_pylist()
    assert {row["file_id"]: row["reason"] for row in quarantined} == dict(
        invalid_files.collect()
    )


def test_screening_job_resumes_after_mid_batch_failure(spark, small_dir, tmp_path):
    ensemble = scoring.load_released_ensemble(spark, small_dir)
    candidates = read_table(spark, small_dir, "candidates")
    ids = sorted(row["cand_id"] for row in records(candidates))
    is_middle_row = F.col("cand_id") == ids[len(ids) // 2]
    failing_col = F.when(is_middle_row, F.raise_error("lost")).otherwise(F.col("deck"))
    with pytest.raises(Exception, match="lost"):
        ScreeningJob(
            candidates.withColumn("deck", failing_col),
            ensemble,
            str(tmp_path),
            n_batches=3,
        ).run()

    restarted_job = ScreeningJob(candidates, ensemble, str(tmp_path), n_batches=7)
    assert restarted_job.pending() == [1, 2]
    restarted_job.run()
    assert sorted(pq.read_table(tmp_path)["cand_id"].to_pylist()) == ids
    files_before_rerun = set(tmp_path.rglob("*"))
    ScreeningJob(candidates, ensemble, str(tmp_path), n_batches=3).run()
    assert set(tmp_path.rglob("*")) == files_before_rerun
    previous_ensemble = scoring.load_released_ensemble(
        spark, small_dir, scoring.PREVIOUS_MANIFEST
    )
    with pytest.raises(ValueError, match="another ensemble"):
        ScreeningJob(candidates, previous_ensemble, str(tmp_path), n_batches=3)
