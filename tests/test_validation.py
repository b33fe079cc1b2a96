"""Tests for split strategy comparison and time-split backtesting."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayfold.plans import curation_sql, validation
from tests import brute_force
from tests.support import (
    assert_folds_balanced,
    read_csv_records,
    records,
    rmse,
    run_reference_sql,
)


def test_scaffold_leakage_inflates_random_split_score(spark, tmp_path):
    # Each synthetic scaffold has a unique token, which is the only feature that predicts potency.
    rng = random.Random(1)
    scaffold_ids = range(100, 140)
    potency = {scaffold_id: rng.uniform(6, 9) for scaffold_id in scaffold_ids}
    molecules = [
        {
            "mol_id": mol_id,
            "smiles": f"C1CC[{scaffold_id}C]1" + "O" * rng.randint(0, 5),
            "pic50": potency[scaffold_id] + rng.gauss(0, 0.1),
            "series": str(scaffold_id // 2) if scaffold_id > 101 else None,
        }
        for mol_id, scaffold_id in enumerate(rng.choices(scaffold_ids, k=1200))
    ]
    invalid_rows = [
        {"mol_id": -1, "smiles": "C(", "pic50": 7.0},
        {"mol_id": -2, "smiles": "C"},
    ]
    tokens = [
        "[PAD]",
        "[UNK]",
        "[CLS]",
        "[SEP]",
        *(f"[{mass}C]" for mass in range(5000)),
    ]
    pq.write_table(
        pa.Table.from_pylist(molecules + invalid_rows), tmp_path / "molecules.parquet"
    )
    pq.write_table(
        pa.table({"token": tokens, "token_id": range(5004)}), tmp_path / "vocab.parquet"
    )

    rows = records(
        validation.split_comparison(spark, str(tmp_path), str(tmp_path / "out"))
    )
    key_fns = {"random": lambda m: m["mol_id"], "series": lambda m: m["series"]}
    for split, key_fn in (
        key_fns | {"scaffold": lambda m: m["smiles"].rstrip("O")}
    ).items():
        split_rows = sorted(
            (row for row in rows if row["split"] == split),
            key=lambda row: row["mol_id"],
        )
        min_id_by_group = {
            key_fn(molecule): molecule["mol_id"] for molecule in reversed(molecules)
        }
        assert [row["group_id"] for row in split_rows] == [
            min_id_by_group[key_fn(molecule)] for molecule in molecules
        ]
        assert_folds_balanced([(row["group_id"], 0, row["fold"]) for row in split_rows])
    score_gaps = {row["split"]: row["score_gap"] for row in rows}
    assert (
        score_gaps["random"] > 0.4
        and score_gaps["scaffold"] == 0
        and abs(score_gaps["series"]) < 0.2
    )
    csv_rows = read_csv_records(tmp_path / "out/comparison.csv")
    assert {row["split"]: float(row["score_gap"]) for row in csv_rows} == score_gaps


def test_backtest_scores_only_compounds_unseen_before_cutoff(
    spark, medium_dir, tmp_path
):
    actual = records(validation.time_split_backtest(spark, medium_dir, str(tmp_path)))
    actual.sort(key=lambda row: row["row_no"])
    curated_rows = run_reference_sql(
        medium_dir,
        "SELECT structure, label, epoch(loaded_at) AS time "
        f"FROM {curation_sql.PARSED_ASSAYS} WHERE kept",
    )
    structures = {row["structure"] for row in curated_rows}
    compound_keys = brute_force.canonicalize_by_isomorphism(structures)
    scaffold_keys = brute_force.canonicalize_by_isomorphism(
        structures, brute_force.scaffold
    )
    pre_cutoff = defaultdict(list)
    post_cutoff = defaultdict(list)
    for row in curated_rows:
        split = (
            pre_cutoff
            if row["time"] < validation.DEFAULT_CUT_OFF.timestamp()
            else post_cutoff
        )
        split[compound_keys[row["structure"]]].append(row)
    known_scaffolds = {scaffold_keys[smiles] for smiles in pre_cutoff}
    expected = sorted(
        (
            min(row["structure"] for row in replicates),
            scaffold_keys[key] not in known_scaffolds,
            median(row["label"] for row in replicates),
        )
        for key, replicates in post_cutoff.items()
        if key not in pre_cutoff
    )
    assert [(row["smiles"], row["new_scaffold"]) for row in actual] == [
        row[:2] for row in expected
    ]
    assert [row["pic50_true"] for row in actual] == pytest.approx(
        [row[2] for row in expected]
    )
    assert all(
        row["pic50_pred"] == pytest.approx(sum(row["fold_preds"]) / 5) for row in actual
    )
    assert rmse(actual, "pic50_pred") <= 0.9 * np.std(
        [row["pic50_true"] for row in actual]
    )

    submission_rows = read_csv_records(tmp_path / "submission.csv")
    assert [
        (int(row["ID"]), float(row["ASK1_IC50_nM"])) for row in submission_rows
    ] == [(index, row["ic50_nm"]) for index, row in enumerate(actual)]
    metric_rows = read_csv_records(tmp_path / "backtest_metrics.csv")
    row_counts = {row["rows"]: int(row["n_rows"]) for row in metric_rows}
    assert row_counts == {"new_compounds": len(actual), "out_of_fold": len(pre_cutoff)}
