"""Test the CLI end to end, from config files to a submission."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from assayfold.cli import main
from assayfold.sources.configs import ScoreConfig, TrainConfig, parse_config
from tests.support import read_csv_records

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a command with the given config and returns the printed path."""

    def run_command(command: str, **config: object) -> str:
        path = tmp_path / f"{command}.yaml"
        path.write_text("".join(f"{key}: {value}\n" for key, value in config.items()))
        main([command, "--config", str(path)])
        return capsys.readouterr().out.splitlines()[-1]

    return run_command


def test_train_fine_tune_and_score(run, small_dir, tmp_path):
    assays = pd.read_parquet(
        f"{small_dir}/assays.parquet", columns=["smiles", "ic50_nm", "note"]
    )
    assays.to_csv(
        tmp_path / "train.csv", header=["Smiles", "ic50_nM", "Note"], index=False
    )
    (tmp_path / "test.csv").write_text("ID,Smiles\nT1,Cc1ccccc1\nT2,c1ccccc1C\nT3,\n")
    config = {"dataset_path": tmp_path / "train.csv", "num_epochs": 1, "n_folds": 3}
    first = Path(
        run("train", **config, output_root=tmp_path / "first", model_name="pooled")
    )
    pretrained = json.loads(first.read_text())["folds"][0]["checkpoint"]
    manifest = run(
        "train", **config, output_root=tmp_path / "run", model_name=pretrained
    )
    assert json.loads((tmp_path / "run/manifest.json").read_text())["n_folds"] == 3
    submission = run(
        "score", manifest_path=manifest, test_csv_path=tmp_path / "test.csv"
    )
    first, second, third = (row["ASK1_IC50_nM"] for row in read_csv_records(submission))
    assert first == second and float(first) > 0 and third == ""


def test_train_and_score_accept_parquet_tables(run, small_dir, tmp_path):
    assays = f"{small_dir}/assays.parquet"
    candidates = f"{small_dir}/candidates.parquet"
    manifest = run("train", dataset_path=assays, output_root=tmp_path, num_epochs=1)
    written = read_csv_records(
        run("score", manifest_path=manifest, test_csv_path=candidates)
    )
    ids = pq.read_table(candidates).sort_by("cand_id")["ext_id"].fill_null("")
    assert [row["ID"] for row in written] == ids.to_pylist()


def test_custom_canonicalizer_defines_compound_key(run, tmp_path):
    # str.upper is a stub canonicalizer: it maps an aromatic ring to its saturated form.
    options = {"canonicalizer": "builtins:str.upper"}
    rows = "c1ccccc1 name,7\nC1CCCCC1,9\nC1CC1,6\nCCO,7\nCCl,8\nNA,8\n"
    (tmp_path / "rows.csv").write_text(f"Smiles,pIC50\n{rows}")
    manifest = run(
        "train",
        dataset_path=tmp_path / "rows.csv",
        output_root=tmp_path,
        n_folds=3,
        **options,
    )
    oof_rows = read_csv_records(tmp_path / "oof_predictions.csv")
    labels = {row["Smiles"]: float(row["pIC50_true"]) for row in oof_rows}
    assert labels == {"C1CCCCC1": 8, "C1CC1": 6, "CCO": 7}

    with pytest.raises(SystemExit, match="canonicalizer of the training"):
        run("score", manifest_path=manifest, test_csv_path=tmp_path / "rows.csv")
    path = run(
        "score", manifest_path=manifest, test_csv_path=tmp_path / "rows.csv", **options
    )
    scores = [row["ASK1_IC50_nM"] for row in read_csv_records(path)]
    assert scores[0] == scores[1] != scores[2] and scores[4:] == ["", ""]


def test_invalid_config_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="must set dataset_path"):
        run("train", n_folds=5)
    with pytest.raises(SystemExit, match="n_folds must be of type int"):
        run("train", dataset_path="train.csv", n_folds="five")


def test_query_and_stream(spark, small_dir, tmp_path):
    query_dir, input_dir, stream_dir = (
        tmp_path / name for name in ("best", "inbox", "live")
    )
    main(["query", "best_checkpoint", "--data", small_dir, "--out", str(query_dir)])
    input_dir.mkdir()
    shutil.copyfile(f"{small_dir}/train_log.parquet", input_dir / "log.parquet")
    main(
        [
            "stream",
            "progress",
            "--inbox",
            str(input_dir),
            "--out",
            str(stream_dir),
            "--once",
        ]
    )
    assert (
        len(pq.read_table(query_dir)) == len(pq.read_table(stream_dir / "current")) > 0
    )


def test_example_score_config_points_to_training_manifest():
    train = parse_config((EXAMPLES / "train.yaml").read_text(), TrainConfig)
    score = parse_config((EXAMPLES / "score.yaml").read_text(), ScoreConfig)
    assert score.manifest_path == f"{train.output_root}/manifest.json"
