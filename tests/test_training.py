"""Tests for training accuracy, output artifacts and resuming interrupted runs."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from assayfold.jobs.cross_validation import CrossValidation
from assayfold.jobs.train import train_on_structures
from assayfold.models.inputs import SPECIAL_TOKENS, Tokenizer
from assayfold.models.pooled import PooledNetwork
from assayfold.operators.encoding import (
    learn_vocabulary,
    read_vocabulary,
    with_token_ids,
)
from assayfold.plans import curation_sql, runs, sequence_models
from assayfold.sources.configs import TrainSettings
from assayfold.sources.tables import read_table
from assayfold.training.epochs import FoldState
from assayfold.training.examples import TrainingSet
from assayfold.training.least_squares import ConjugateGradient, compute_training_errors
from assayfold.training.minibatch import NetworkLearner
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    read_csv_records,
    records,
    run_reference_sql,
    read_table_records,
)


def load_usable_molecules(data_dir: str) -> list[dict]:
    return [
        row | {"structure": structure}
        for row in read_table_records(data_dir, "molecules")
        if brute_force.finite(row["pic50"]) and row["fold"] is not None
        if (structure := brute_force.valid_structure(row["smiles"]))
    ]


def list_checkpoint_epochs(fold_dir: Path) -> list[int]:
    return sorted(
        int(path.name.split("-")[1]) for path in fold_dir.glob("checkpoint-*.json")
    )


@pytest.fixture(scope="module")
def data(spark, small_dir) -> TrainingSet:
    return TrainingSet.of_structures(read_table(spark, small_dir, "molecules"))


def test_training_on_predefined_folds(spark, medium_dir, tmp_path):
    report = records(
        sequence_models.train_given_folds(spark, medium_dir, str(tmp_path))
    )
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    molecules = load_usable_molecules(medium_dir)
    oof_rows = read_csv_records(tmp_path / "oof_predictions.csv")
    assert sorted(
        (row["Smiles"], float(row["pIC50_true"])) for row in oof_rows
    ) == sorted((row["smiles"], row["pic50"]) for row in molecules)
    assert [row["Smiles"] for row in oof_rows] == sorted(
        row["Smiles"] for row in oof_rows
    )
    squared_error = sum(
        (float(row["pIC50_oof"]) - float(row["pIC50_true"])) ** 2 for row in oof_rows
    )
    assert sum(row["n_val"] * row["rmse"] ** 2 for row in report) == pytest.approx(
        squared_error
    )
    fold_metrics = read_csv_records(tmp_path / "fold_metrics.csv")
    assert [float(row["score"]) for row in fold_metrics] == [
        row["score"] for row in report
    ]
    assert (manifest["n_folds"], manifest["max_len"]) == (5, 256)

    for row, entry in zip(report, manifest["folds"], strict=True):
        y_val = np.array(
            [
                molecule["pic50"]
                for molecule in molecules
                if molecule["fold"] == row["fold"]
            ]
        )
        y_train = np.array(
            [
                molecule["pic50"]
                for molecule in molecules
                if molecule["fold"] != row["fold"]
            ]
        )
        assert (row["n_val"], row["n_train"]) == (len(y_val), len(y_train))
        assert row["baseline_rmse"] == pytest.approx(
            math.sqrt(np.mean((y_val - y_train.mean()) ** 2))
        )
        assert row["rmse"] <= 0.9 * row["baseline_rmse"]
        scores = row["epoch_scores"]
        assert (
            len(scores) == 10
            and scores[row["best_epoch"] - 1] == max(scores) == row["score"]
        )
        assert (entry["fold"], entry["best_epoch"]) == (row["fold"], row["best_epoch"])
        assert entry["best_score"] == row["score"]
        assert list_checkpoint_epochs(Path(entry["checkpoint"]).parent) == [
            min(row["best_epoch"], 9),
            10,
        ]


def test_run_reports_on_generated_training_log(spark, small_dir, tmp_path):
    epochs = records(sequence_models.train_logged_run(spark, small_dir, str(tmp_path)))
    epochs.sort(key=lambda row: (row["fold"], row["global_step"]))
    assert [row["epoch"] for row in epochs] == list(range(1, 11)) * 5
    assert len({row["ckpt_path"] for row in epochs}) == 50
    for first_epoch, last_epoch in zip(epochs[::10], epochs[9::10]):
        assert first_epoch["train_loss"] > last_epoch["train_loss"] > 0

    manifest_entries = json.loads((tmp_path / "manifest.json").read_text())["folds"]
    best_df = runs.best_checkpoint(spark, str(tmp_path)).orderBy("fold")
    best_checkpoints = best_df.select(
        "fold", "best_epoch", "best_score", "ckpt_path"
    ).collect()
    assert best_checkpoints == [tuple(entry.values()) for entry in manifest_entries]
    assert [row["ckpt_path"] for row in epochs if row["released"]] == [
        row[3] for row in best_checkpoints
    ]
    retained_checkpoints = (
        runs.checkpoint_retention(spark, str(tmp_path)).filter("keep").collect()
    )
    assert {row.ckpt_path for row in retained_checkpoints} == set(
        map(str, tmp_path.glob("fold*/checkpoint-*"))
    )
    assert runs.run_resume_points(spark, str(tmp_path)).count() == 0
    assert runs.hyperparameter_comparison(spark, str(tmp_path)).first().n_runs == 1


def test_network_predictions_are_independent_of_partitioning_and_eval_batch_size(
    data, tmp_path
):
    oof_results = []
    for n_partitions, batch_size in ((4, 64), (64, 3)):
        settings = TrainSettings(
            model_name="pooled",
            output_root=str(tmp_path / str(n_partitions)),
            num_epochs=1,
            max_steps_per_epoch=3,
            learning_rate=0.05,
            eval_batch_size=batch_size,
        )
        repartitioned_data = replace(data, rows=data.rows.repartition(n_partitions))
        oof_results.append(
            records(train_on_structures(repartitioned_data, settings).out_of_fold)
        )
    assert_rows_equal(*oof_results)


def test_large_vocabularies_are_not_truncated(spark):
    tokens = [f"[{mass}C]" for mass in range(5000)]
    structures_df = spark.createDataFrame(
        [(token,) for token in tokens[-400:]], "structure string"
    )
    assert set(learn_vocabulary(structures_df)) == {*SPECIAL_TOKENS, *tokens[-400:]}
    vocab_rows = list(enumerate([*tokens, *SPECIAL_TOKENS]))
    vocabulary = read_vocabulary(
        spark.createDataFrame(vocab_rows, "token_id long, token string")
    )
    encoded_rows = with_token_ids(structures_df, vocabulary, 4).collect()
    assert [row.input_ids for row in encoded_rows] == [
        [5002, n, 5003, 5000] for n in range(4600, 5000)
    ]


def test_scoring_loads_trained_models_from_manifest(spark, medium_dir, tmp_path):
    scored_rows = records(
        sequence_models.train_then_score(spark, medium_dir, str(tmp_path))
    )
    structures = {
        row["cand_id"]: brute_force.valid_structure(row["smiles"])
        for row in read_table_records(medium_dir, "candidates")
    }
    measured_pic50 = {
        row["structure"]: row["median_pic50"]
        for row in run_reference_sql(medium_dir, curation_sql.REPLICATE_SUMMARY)
    }
    assert (
        len(scored_rows)
        == len(structures)
        == len(read_csv_records(tmp_path / "submission.csv"))
    )
    distinct_scores = {
        (structures[row["cand_id"]], row["pic50"]) for row in scored_rows
    }
    assert len(distinct_scores) == len(set(structures.values()))
    prediction_label_pairs = []
    for cand_id, n_models, fold_preds, pic50, ic50_nm in map(dict.values, scored_rows):
        if structures[cand_id] is None:
            assert (n_models, fold_preds, pic50, ic50_nm) == (0, None, None, None)
            continue
        assert n_models == len(fold_preds) == 5
        assert (pic50, ic50_nm) == pytest.approx(
            (np.mean(fold_preds), 10 ** (9 - pic50))
        )
        if structures[cand_id] in measured_pic50:
            prediction_label_pairs.append((pic50, measured_pic50[structures[cand_id]]))
    assert np.corrcoef(np.transpose(prediction_label_pairs))[0, 1] >= 0.4


@pytest.mark.parametrize("kind", ["linear", "network"])
def test_resume_skips_truncated_checkpoint(data, tmp_path, kind):
    settings = TrainSettings(
        output_root=str(tmp_path / "unbroken"),
        num_epochs=5,
        learning_rate=0.02,
        train_batch_size=128,
    )
    tokenizer = Tokenizer(tuple(learn_vocabulary(data.structures)), settings.max_len)
    if kind == "linear":
        learner = ConjugateGradient(compute_training_errors(data, tokenizer), 0.01)
    else:
        learner = NetworkLearner(PooledNetwork.fresh(tokenizer, 1), data, settings)
    uninterrupted = CrossValidation(data, learner, settings).finish()

    settings = replace(
        settings, output_root=str(tmp_path / "stopped"), save_total_limit=9
    )
    CrossValidation(data, learner, settings).train(until_epoch=3)
    assert not (tmp_path / "stopped/manifest.json").exists()
    # Truncate the checkpoint to simulate a crash during the write.
    (latest_checkpoint,) = tmp_path.glob("stopped/fold2/checkpoint-3-*.json")
    latest_checkpoint.write_text(latest_checkpoint.read_text()[:700])

    restarted = CrossValidation(data, learner, settings)
    epoch_by_fold = {fold: state.epoch for fold, state in restarted.states.items()}
    assert epoch_by_fold == {1: 3, 2: 2, 3: 3, 4: 3, 5: 3}
    resumed = restarted.finish()
    assert_rows_equal(resumed.fold_report, records(uninterrupted.fold_report))
    assert_rows_equal(resumed.out_of_fold, records(uninterrupted.out_of_fold))
    log_columns = ["fold", "seq", "global_step", "epoch", "loss", "eval_score"]
    assert_rows_equal(
        resumed.train_log.select(log_columns),
        records(uninterrupted.train_log.select(log_columns)),
    )
    assert list_checkpoint_epochs(tmp_path / "stopped/fold1") == [1, 2, 3, 4, 5]

    paths_before_rerun = set(tmp_path.rglob("*"))
    CrossValidation(data, learner, settings).finish()
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_rejects_output_dir_from_run_with_different_settings(data, tmp_path):
    settings = TrainSettings(
        output_root=str(tmp_path), num_epochs=3, save_total_limit=1
    )
    for row in train_on_structures(data, settings).fold_report.collect():
        assert list_checkpoint_epochs(tmp_path / f"fold{row.fold}") == [row.best_epoch]
    with pytest.raises(ValueError, match="other settings"):
        train_on_structures(data, replace(settings, weight_decay=1.0))
    with pytest.raises(ValueError, match="model_name must be"):
        train_on_structures(data, replace(settings, model_name="no/such-model"))


@pytest.mark.parametrize(
    ("scores", "best"),
    [
        ([0.5, 0.9, 0.9], 2),
        ([0.9, 0.9 + 1e-12], 1),
        ([math.nan, 0.1, math.nan], 2),
        ([math.nan] * 3, 3),
    ],
)
def test_best_epoch(scores, best):
    history = tuple({"score": score} for score in scores)
    assert FoldState(1, None, len(scores), history=history).best_epoch == best


def test_warm_start(spark, data_dir, tmp_path):
    actual = records(
        sequence_models.warm_start_training(spark, data_dir, str(tmp_path))
    )
    molecules, (pretrained_models, max_len) = load_usable_molecules(
        data_dir
    ), brute_force.load_current_release(data_dir)
    folds, labels = (
        np.array([row[column] for row in molecules]) for column in ("fold", "pic50")
    )
    warm_start_models = [
        (entry_no, entry)
        for entry_no, entry in enumerate(pretrained_models, 1)
        if entry["fold"] in set(folds)
    ]
    manifest_entries = json.loads((tmp_path / "manifest.json").read_text())["folds"]
    expected = []
    for (entry_no, initial_model), entry in zip(
        warm_start_models, manifest_entries, strict=True
    ):
        fine_tuned_model = json.loads(Path(entry["checkpoint"]).read_text())["model"]
        val_mask = folds == entry["fold"]
        row = {
            "entry_no": entry_no,
            "fold": initial_model["fold"],
            "n_train": int(sum(~val_mask)),
            "n_val": int(sum(val_mask)),
        }
        for stage, checkpoint in (
            ("before", initial_model),
            ("after", fine_tuned_model),
        ):
            predictions = [
                brute_force.pooled_prediction(checkpoint, m["structure"], max_len)
                for m in molecules
            ]
            for split, mask in (("train", ~val_mask), ("val", val_mask)):
                row[f"{split}_rmse_{stage}"] = math.sqrt(
                    np.mean((predictions - labels)[mask] ** 2)
                )
        assert row["train_rmse_after"] < row["train_rmse_before"]
        assert row["val_rmse_after"] <= 1.2 * row["val_rmse_before"]
        expected.append(row)
    assert_rows_equal(actual, expected)
