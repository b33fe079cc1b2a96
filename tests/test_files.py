"""Test config parsing, CSV I/O and report output."""

from __future__ import annotations

import csv
import io
import json
import random
import time
from dataclasses import asdict

import pytest

from assayfold.plans import ensembles, evaluation, runs, runs_sql
from assayfold.sources.configs import ScoreConfig, TrainConfig, parse_config
from assayfold.sources.csv_files import (
    read_assay_csv,
    read_csv,
    write_csv,
    write_csv_per_key,
)
from assayfold.sources.manifests import FileRegistry, ManifestError, load_release
from assayfold.sources.uploads import parse_unlabelled_records
from tests.awkward_tables import IDS, SMILES_CELLS
from tests.support import (
    assert_rows_equal,
    read_csv_records,
    get_executed_plan,
    records,
    run_reference_sql,
    read_table_records,
)


def test_parse_config_matches_train_config_resolve(spark, data_dir):
    texts = {
        row["run_id"]: row["yaml_text"]
        for row in read_table_records(data_dir, "run_configs")
    }
    for row in records(runs.train_config_resolve(spark, data_dir)):
        text = texts[row.pop("run_id")]
        status = row.pop("status")
        if status == "ok":
            assert row.items() <= asdict(parse_config(text, TrainConfig)).items()
        else:
            with pytest.raises(ValueError):
                parse_config(text, TrainConfig)


def test_score_config_requires_both_paths():
    config = parse_config("manifest_path: m\ntest_csv_path: 't'\nfp16: 1", ScoreConfig)
    assert config == ScoreConfig(manifest_path="m", test_csv_path="t")
    with pytest.raises(ValueError, match="test_csv_path"):
        parse_config("manifest_path: m", ScoreConfig)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    cells = [*IDS, *SMILES_CELLS, "\r", "a\rb", '"', '""', "#1", "\\N", "\ufeff"]
    df = spark.createDataFrame(
        [(cell, str(index)) for index, cell in enumerate(cells)], "ID string, n string"
    )
    write_csv(df, str(tmp_path / "cells.csv"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "cells.csv")), records(df))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("ic50_nM,pIC50,Smiles,pIC50\n1,7,C,9", {"smiles": "C", "pic50": "7"}),
        (
            "\nsmiles,Smiles,pic50,ic50_nM\nx,C,7,1,surplus",
            {"smiles": "C", "ic50_nm": "1"},
        ),
        ('\ufeff"Smiles","pIC50"\r\nC\r\n', {"smiles": "C", "pic50": None}),
    ],
)
def test_selects_activity_column_by_exact_name(spark, tmp_path, text, expected):
    (tmp_path / "train.csv").write_bytes(text.encode())
    assert records(read_assay_csv(spark, str(tmp_path / "train.csv"))) == [expected]
    assert records(read_assay_csv(spark, str(tmp_path))) == [expected]


@pytest.mark.parametrize(
    ("header", "message"), [("SMILES,pIC50", "Smiles"), ("Smiles,IC50", "no activity")]
)
def test_rejects_training_file_missing_required_columns(
    spark, tmp_path, header, message
):
    (tmp_path / "train.csv").write_text(f"{header}\nC,7\n")
    with pytest.raises(ValueError, match=message):
        read_assay_csv(spark, str(tmp_path / "train.csv"))


def test_rejects_directory_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Smiles,pIC50\nC,7\n")
    (tmp_path / "b.csv").write_text("Smiles,ic50_nM\nC,7\n")
    with pytest.raises(Exception, match="header"):
        read_assay_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("split_bytes", [200, 2**27])
@pytest.mark.parametrize("with_breaks", [False, True])
def test_read_csv_is_consistent_across_line_endings_and_split_sizes(
    spark, configure, tmp_path, split_bytes, with_breaks
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng, cells = random.Random(0), ["plain", '5" plate', '"a,""b"""', '"x"', "é"]
    if with_breaks:
        cells += [
            '"two\nlines"',
            '"quote""\r\n,"',
            '"\n\n5"" plate\n"',
            '"' + "1,2\n" * 120 + '"',
        ]
    lines = ["a,b", *(",".join(rng.choices(cells, k=2)) for _ in range(30))]
    for index, endings in enumerate([["\n"], ["\r\n"], ["\n", "\r\n", "\n\r\n"]]):
        text = "".join(line + rng.choice(endings) for line in lines)
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    expected = list(csv.reader(io.StringIO("\n".join(lines), newline="")))[1:]
    df = read_csv(spark, str(tmp_path), "position")
    actual = sorted(df.collect())
    assert [[row.a, row.b] for row in actual] == expected * 3
    assert any(row.position["split"] > 0 for row in actual) == (split_bytes == 200)
    assert ("Exchange" in get_executed_plan(df)) == with_breaks


def test_writes_header_only_file_for_key_without_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "id long, name string")
    write_csv_per_key(df, spark.range(1, 3), str(tmp_path / "out"))
    texts = {
        part.parent.name: part.read_text() for part in tmp_path.glob("out/*/part-*")
    }
    assert texts == {"id=1": "name\nx\n", "id=2": "name\n"}


def test_preserves_data_row_identical_to_header(spark, tmp_path):
    (tmp_path / "test.csv").write_text("Smiles\nC\nSmiles\n")
    assert sorted(read_csv(spark, str(tmp_path)).collect()) == [("C",), ("Smiles",)]


def test_quote_inside_unquoted_upload_field_is_literal(spark):
    files_df = spark.createDataFrame(
        [(1, "test", 'ID,Smiles\n5" plate,C\nb\rc,CC\n"open,CCC')],
        "file_id long, kind string, csv_text string",
    )
    actual = parse_unlabelled_records(files_df).select("ext_id", "smiles").collect()
    assert list(map(tuple, actual)) == [
        ('5" plate', "C"),
        ("b\rc", "CC"),
        ("open,CCC", None),
    ]


def test_built_manifests_are_valid_json_with_integer_epochs(spark, data_dir, tmp_path):
    entries = runs.manifest_build(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        entries.drop("created_at"),
        run_reference_sql(data_dir, runs_sql.FINISHED_RUN_ENTRIES),
    )
    paths = [str(path) for path in tmp_path.glob("out/run_id=*")]
    manifest_texts = list(map(FileRegistry(spark).manifest_text, paths))
    # Loading fails because the logged checkpoints don't exist here and some configs lack a model.
    for path, text in zip(paths, manifest_texts):
        expected_error = (
            "checkpoint" if json.loads(text)["model_name"] else "no_model_name"
        )
        with pytest.raises(ManifestError, match=expected_error):
            load_release(FileRegistry(spark), path)
    assert len(manifest_texts) == entries.select("run_id").distinct().count() > 0
    for manifest in (
        json.loads(text, parse_constant=pytest.fail) for text in manifest_texts
    ):
        assert manifest["created_at"] == pytest.approx(time.time(), abs=600)
        assert [entry["fold"] for entry in manifest["folds"]] == list(
            range(1, manifest["n_folds"] + 1)
        )
        epochs = [entry["best_epoch"] for entry in manifest["folds"]]
        assert not any(
            isinstance(epoch, float) and epoch.is_integer() for epoch in epochs
        )


@pytest.mark.parametrize(
    ("query", "name", "header"),
    [
        (
            evaluation.oof_assemble,
            "oof_predictions.csv",
            ["run", "Smiles", "pIC50_true", "pIC50_oof"],
        ),
        (
            evaluation.best_epoch_fold_metrics,
            "fold_metrics.csv",
            ["run_id", "fold", "best_epoch", "n_epochs"],
        ),
        (ensembles.soft_ensemble, "submissions.csv", ["run", "ID", "ASK1_IC50_nM"]),
    ],
)
def test_reports_contain_all_rows(spark, awkward_dir, tmp_path, query, name, header):
    n_rows = query(spark, awkward_dir, str(tmp_path)).count()
    written = read_csv_records(tmp_path / name)
    assert (len(written), list(written[0])[:4]) == (n_rows, header)
