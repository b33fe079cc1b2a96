"""Tests for queries on small synthetic tables against hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayfold.plans.catalog import discover_queries
from assayfold.sources.tables import SCHEMAS
from tests.support import assert_rows_equal

NAN = math.nan
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)
CURRENT = "models/current/manifest.json"
PREVIOUS = "models/previous/manifest.json"
TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "C", "O", "Cl"]
LONG_SMILES = "C" * 300


def checkpoint(path: str, bias: float, oxygen_weight: float) -> tuple:
    """Build a checkpoint row that predicts ``bias``, plus ``oxygen_weight`` if oxygen is present."""
    embeddings = [
        {"token": token, "vec": [1e6 * (token == "O")] * 8} for token in TOKENS
    ]
    return path, bias, [oxygen_weight] + [0.0] * 7, embeddings


def manifest(*checkpoint_paths: str, **extra_fields: object) -> str:
    scores = [0.5, -math.inf, 0.7]
    folds = [
        {"fold": fold, "best_score": score, "checkpoint": path}
        for fold, (path, score) in enumerate(zip(checkpoint_paths, scores), 1)
    ]
    return json.dumps({"model_name": "m", "folds": folds, **extra_fields})


TABLES = {
    "assays: assay_id smiles pic50 ic50_nm lab": [
        (1, "CO", "9", "1", "a"),
        (1, "CO", "9", "1", "a"),
        (2, "CC name", "7", "10", "a"),
        (3, "C(", "7", "NA", "a"),
        (4, "CO", "11", None, None),
        (5, "CC", "7", ">10", None),
        (6, "CC", "7,5", "100", None),
        (7, "NA", "inf", "", None),
    ],
    "molecules: mol_id smiles pic50 series fold": [
        (1, "CCl", 6.0, "s", 1),
        (2, "C[nH]", 6.0, "s", 2),
        (3, LONG_SMILES, 6.0, "s", 2),
        (4, None, 8.0, "t", 2),
        (5, "C(", 8.0, None, None),
        (6, "C", NAN, "t", 1),
    ],
    "val_predictions: run_id fold epoch mol_id pic50_true logits": [
        (1, 1, 1, 1, 6.0, [7.0]),
        (1, 1, 1, 2, 7.0, [7.0]),
        (1, 1, 1, 3, 8.0, [7.0]),
        (1, 1, 2, 1, 6.0, [6.0]),
        (1, 1, 2, 2, 7.0, [7.0]),
        (1, 1, 2, 2, 7.0, [7.0]),
        (2, 1, 1, 1, 7.0, [6.0]),
        (2, 1, 1, 99, 8.0, [7.0]),
        (2, 2, 1, 1, 7.0, [NAN]),
        (3, 1, 1, 2, 7.0, [7.0]),
    ],
    "candidates: cand_id smiles deck": [
        (1, "CC", "d"),
        (2, "CO", "d"),
        (3, " CO x", "d"),
        (4, "NCN", None),
        (5, LONG_SMILES + "N", None),
        (6, "C(", "d"),
    ],
    "fold_predictions: run_id cand_id fold pred scored_at": [
        (1, 1, 1, 5.0, NOON),
        (1, 1, 2, 7.0, NOON),
        (1, 2, 1, 8.0, NOON),
        (1, 3, 1, NAN, NOON),
        (1, 4, 1, 7.0, NOON),
        (2, 4, 1, 7.0, NOON),
    ],
    "run_configs: run_id job yaml_text": [
        (1, "train", "dataset_path: x\nn_folds: 2"),
        (2, "train", "dataset_path: x\nn_folds: 1\nlearning_rate: 0.00002"),
        (3, "train", "dataset_path: x\nn_folds: 2\nlearning_rate: 0.1"),
        (4, "submit", f"manifest_path: {CURRENT}\ntest_csv_path: t"),
        (5, "submit", f"manifest_path: {PREVIOUS}\ntest_csv_path: t"),
        (6, "submit", f"manifest_path: {CURRENT}"),
        (7, "submit", "manifest_path: broken"),
        (8, "submit", "manifest_path: absent"),
        (9, "submit", ""),
    ],
    "train_log: run_id fold seq global_step eval_score": [
        (1, 1, 1, 1, 0.2),
        (1, 1, 2, 2, 0.4),
        (1, 2, 1, 1, 0.6),
        (2, 1, 1, 1, 0.7),
        (3, 1, 1, 1, 0.9),
        (3, 2, 1, 1, NAN),
    ],
    "vocab: token token_id": [
        (token, 10 + index) for index, token in enumerate(TOKENS)
    ],
    "checkpoints: ckpt_path bias head token_vectors": [
        checkpoint("low", 6.0, 1.0),
        checkpoint("high", 8.0, 3.0),
    ],
    "manifests: manifest_path json_text": [
        (CURRENT, manifest("low", "high")),
        (PREVIOUS, manifest("low", max_len=9, submission_name="old.csv")),
        ("reordered", manifest("high", "low")),
        ("broken", manifest("gone")),
    ],
}


def encoded(mol_id: int, *token_ids: int) -> tuple:
    input_ids = [12, *token_ids, 13]
    pad_length = 254 - len(token_ids)
    return (
        mol_id,
        input_ids + [10] * pad_length,
        [1] * len(input_ids) + [0] * pad_length,
        6.0,
    )


def metrics(ic50_errors: tuple[int, int], rmse: float, mae: float, r2: float) -> tuple:
    """Return metrics for two high-error predictions correlated with labels of 100 and 1 nM."""
    rmse_ic50 = math.hypot(*ic50_errors) / math.sqrt(2)
    return 0.6, rmse_ic50 / 99, 1.0, rmse_ic50, rmse, mae, r2


PERFECT_METRICS = (1.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0)

EXPECTED = {
    "activity_column_conflicts": [
        ("a", 3, 1, 0, 0, 1, 1.0),
        ("NONE", 0, 2, 1, 1, 0, None),
    ],
    "curation_funnel": [
        ("a", False, 4, 4, 3, 3, 2),
        ("NONE", False, 4, 2, 2, 1, 1),
        ("ALL", True, 8, 6, 5, 4, 2),
    ],
    # The five labels produce bin edges 6, 6.8 and 8, so there are two bins.
    "series_bin_counts": [
        ("s", 3, [3, 0], 0, True),
        ("t", 1, [0, 1], 1, False),
        ("NONE", 1, [0, 1], 1, False),
    ],
    "fold_train_val_sets": [
        (1, "val", 1, 1, 6.0, 6.0, 6.0),
        (1, "train", 3, 2, 20 / 3, 6.0, 8.0),
        (2, "val", 3, 2, 20 / 3, 6.0, 8.0),
        (2, "train", 1, 1, 6.0, 6.0, 6.0),
    ],
    "fold_balance_report": [
        (1, 0, 1, 1 / 3, 1.0, 2 / 3),
        (1, 1, 0, 0.0, 0.0, 0.0),
        (2, 0, 2, 2 / 3, 2 / 3, 4 / 3),
        (2, 1, 1, 1.0, 1 / 3, 2.0),
    ],
    "encode_training_rows": [
        encoded(1, 14, 16),
        encoded(2, 14, 11),
        encoded(3, *[14] * 254),
    ],
    "oof_assemble": [
        (1, 1, "CCl", 1, 6.0, 6.0, True),
        (1, 2, "C[nH]", 1, 7.0, 7.0, True),
        (1, 3, LONG_SMILES, None, 8.0, 0.0, False),
        (2, 1, "CCl", 2, 7.0, NAN, True),
        (2, 99, None, 1, 8.0, 7.0, True),
        (3, 2, "C[nH]", 1, 7.0, 7.0, True),
    ],
    "oof_coverage_check": [
        (1, 1, 3, 0, 1, 0, False),
        (2, 2, 2, 1, 0, 1, False),
        (3, 1, 1, 0, 0, 0, True),
    ],
    "run_leaderboard": [
        (1, 1, 1.0, 1.0, 2, 1.0, 0.0, 1),
        (2, 1, 0.6, 0.6, 2, 0.6, 1.0, 2),
        (3, 1, 0.4, 0.4, 1, 0.4, 0.0, 3),
    ],
    "oof_error_by_series": [
        ("s", 3, 2, 2, 0.0, 0.0, 0.0),
        ("NONE", 1, 1, 1, -1.0, 1.0, 1.0),
    ],
    "submission_evaluate": [(1, 3, 2, *metrics((900, 9), 1.0, 1.0, 0.0))],
    "submit_preflight": [
        (4, CURRENT, "ok", "models/current/submission.csv", "default"),
        (5, PREVIOUS, "ok", "models/previous/old.csv", "manifest"),
        (6, CURRENT, "no_test_path", None, None),
        (7, "broken", "bad_manifest", None, None),
        (8, "absent", "manifest_not_found", None, None),
        (9, None, "no_manifest_path", None, None),
    ],
    "scoring_plan": [
        (4, 1, 1, None, 0.5, "low", 256, 0.5),
        (4, 2, 2, None, None, "high", 256, 0.5),
        (5, 1, 1, None, 0.5, "low", 9, 1.0),
    ],
    "hyperparameter_comparison": [(2e-5, 32, 2, 0.6, 0.5, 0.7, 2)],
    "top_candidates": [
        ("d", 1, "CO", 2, 2, 9.0, 1.0),
        ("d", 2, "CC", 1, 1, 7.0, 100.0),
        ("NONE", 1, LONG_SMILES + "N", 5, 1, 7.0, 100.0),
        ("NONE", 2, "NCN", 4, 1, 7.0, 100.0),
    ],
    "release_comparison": [
        ("d", 3, 20 / 3, 25 / 3, 5 / 3, 2.0, 2),
        ("NONE", 2, 6.0, 7.0, 1.0, 1.0, 0),
    ],
    "release_benchmark": [
        (CURRENT, 2, 2, 0.5, *PERFECT_METRICS, 1),
        ("reordered", 2, 2, 0.5, *PERFECT_METRICS, 1),
        (PREVIOUS, 1, 2, 0.5, *metrics((900, 99), math.sqrt(2.5), 1.5, -1.5), 3),
    ],
    "truncation_report": [
        *(
            ("d", max_len, 3, 2, 0, 0, 3 * (max_len - 4))
            for max_len in (64, 128, 256, 512)
        ),
        ("NONE", 64, 2, 301, 1, 239, 59),
        ("NONE", 128, 2, 301, 1, 175, 123),
        ("NONE", 256, 2, 301, 1, 47, 251),
        ("NONE", 512, 2, 301, 0, 0, 716),
    ],
    "unknown_token_report": [("N", 3, 2, 2, 4)],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("worked")
    for table_spec, rows in TABLES.items():
        table_name, columns = table_spec.split(": ")
        row_dicts = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(
            row_dicts, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
        pq.write_table(table, tables_dir / f"{table_name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(spark, worked_dir, name):
    result_df = discover_queries()[name](spark, worked_dir)
    assert_rows_equal(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )
