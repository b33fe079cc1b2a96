"""Small edge-case tables with many ties, duplicates, nulls and malformed values.

All content is synthetic test data, including the deliberately corrupted values and documents.
"""

from __future__ import annotations

import json
import math
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf

VALID_CELLS = [
    "OCC",
    "C(C)O",
    " CCO ethanol",
    "\tCCO\t",
    "C",
    "Cl",
    "BrCCl",
    "[13CH3]O",
    "[2H]O[2H]",
    "Cc1ccccc1",
    "c1ccc(O)cc1.Cl",
    "Cl.Oc1ccccc1",
    "c1:c:c:c:c:c1-C",
    "C%10CC%10",
    "C1CC1",
    "C=1CC1",
    "C1CC=1",
    "O=C1CCC1",
    "CC=C1CCC1",
    "C1.C1",
    "CC",
    "F/C=C/F",
    "F/C=C\\F",
    "C[C@H](N)O",
    "C[C@@H](N)O",
    "[Se]1CC1.[Na+]",
    "CN.CO",
    "C1CCC2CCCCC2C1",
    "C1CCCC1C1CCCC1",
    "c1ccccc1" + "OCC" * 120 + "[Te]",
    "C(" * 14 + "C" + ")C" * 14,
]
INVALID_CELLS = [
    None,
    "",
    "  ",
    "NA",
    "#N/A N/A",
    "None",
    "C(",
    "C)C(C",
    "C1CC",
    "C=",
    "C()C",
    "C..C",
    "=C",
    "C%1C%1",
    "[]",
    "Cr",
    "CCO\n",
    "구조",
    "see note",
    'C,"C"',
]
SMILES_CELLS = VALID_CELLS * 2 + INVALID_CELLS
PIC50_CELLS = [
    "6",
    "10",
    "7.",
    "+7.5",
    " 8.25\t",
    ".7e1",
    "1E+1",
    "6.5",
    "9",
    "8",
    "7.1",
    "5.999",
    "10.001",
    "inf",
    "-Infinity",
    "-400",
    "NaN",
    "8d",
    "1_0",
    "7,5",
    "0x1p3",
    ">7",
    "",
    " ",
    "NA",
    None,
    "7\n",
]
IC50_CELLS = [
    "1000",
    "0.1",
    "1",
    "100",
    "10",
    "79.43",
    "0",
    "-5",
    "1e4",
    "INF",
    "x",
    "n/a",
    None,
]
GROUPS = ["a", "A", "a ", "b", "NONE", "ALL", "", None]
IDS = [
    "007",
    "Q1",
    "Q1",
    "a,b",
    'say "hi"',
    "two\nlines",
    "dos\r\nlines",
    " pad ",
    "NA",
    "",
    None,
    "é\\",
]

CSV_TEXTS = [
    "",
    "\n\r\n",
    "\ufeff",
    "Smiles,pIC50",
    "Smiles;pIC50\nCCO;7",
    " Smiles,pIC50\nCCO,7",
    '\ufeff\n"Smiles","ID"\r\n\r\n"CCO","01"\r\n""\r\n,\r\n \r\n',
    "pIC50,Smiles,pIC50,\n7,CCO,9\n8\n9,CC,1,2,3,4\n",
]
CONFIG_LINES = [
    "dataset_path: a.csv",
    "dataset_path: 'b #c.csv'",
    "dataset_path: a#b: c",
    "n_folds: 2",
    'n_folds: "3"  # three',
    "n_folds: 0",
    "n_folds: 4",
    "# n_folds: 9",
    "N_folds: x",
    "n_folds:",
    "save_total_limit: 0",
    "save_total_limit: 1",
    "save_total_limit: 003\t",
    "seed: ''",
    "learning_rate: 0.00002",
    "learning_rate: 1E-4",
    "train_batch_size: 64",
    "model_name: \"'m'\"",
    'model_name: "a\\b"c"',
    "just words",
    "",
]
BAD_CONFIG_LINES = [
    "dataset_path: # none",
    "seed: -1",
    "seed: 1234567890",
    "max_len: 2.0",
    "warmup_ratio: inf",
]


def write_edge_case_tables(output_dir: Path, model_dir: str, seed: int = 0) -> str:
    """Write all standard tables, copying the vocabulary and checkpoints from ``model_dir``."""
    for name in ("vocab", "checkpoints"):
        shutil.copyfile(f"{model_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    rng = Random(seed)
    checkpoint_paths = pq.read_table(f"{model_dir}/checkpoints.parquet")[
        "ckpt_path"
    ].to_pylist()
    manifests = _generate_manifests(sorted(checkpoint_paths))
    tables = {
        "assays": _with_duplicates(rng, _generate_assays(rng)),
        "csv_files": _generate_csv_files(rng),
        "molecules": _generate_molecules(rng),
        "candidates": _generate_candidates(rng),
        "run_configs": _generate_run_configs(rng, [path for path, _ in manifests]),
        "train_log": _with_duplicates(rng, _generate_train_log(rng)),
        "val_predictions": _with_duplicates(rng, _generate_val_predictions(rng)),
        "fold_predictions": _with_duplicates(rng, _generate_fold_predictions(rng)),
        "manifests": manifests,
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{model_dir}/{name}.parquet")
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)


def _random_timestamp(rng: Random) -> datetime:
    hours = rng.choice([0, 1, 72, 73, 24 * 40])
    return datetime(2025, 1, 31, 23, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=hours % 2
    )


def _generate_assays(rng: Random) -> list[tuple]:
    column_choices = (SMILES_CELLS, PIC50_CELLS, IC50_CELLS, GROUPS)
    return [
        (
            assay_id,
            *map(rng.choice, column_choices),
            rng.choice([_random_timestamp(rng), None]),
            _random_timestamp(rng),
            None,
        )
        for assay_id in range(900)
    ]


def _generate_csv_files(rng: Random) -> list[tuple]:
    column_choices = {
        "Smiles": SMILES_CELLS,
        "pIC50": PIC50_CELLS,
        "ic50_nM": IC50_CELLS,
        "ID": IDS,
        "id": IDS,
    }

    def format_csv_field(cell: str | None) -> str:
        skip_quoting = not set(cell or "") & set('",\r\n') and rng.random() < 0.8
        return (
            (cell or "")
            if skip_quoting
            else '"' + (cell or "").replace('"', '""') + '"'
        )

    texts = list(CSV_TEXTS)
    for _ in range(30):
        header = rng.sample(list(column_choices), rng.randint(2, 5))
        rows = [
            [rng.choice(column_choices[name]) for name in header]
            for _ in range(rng.randint(0, 25))
        ]
        line_end = rng.choice(["\n", "\r\n"])
        texts.append(
            line_end.join(
                ",".join(map(format_csv_field, row)) for row in [header, *rows]
            )
        )
    uploads = [
        (kind, "upload.csv", text, _random_timestamp(rng))
        for text in texts
        for kind in ("train", "test")
    ]
    return [(file_id, *upload) for file_id, upload in enumerate(uploads)]


def _generate_molecules(rng: Random) -> list[tuple]:
    rows = []
    for mol_id in range(-5, 300):
        vector = [rng.gauss(0, 1) for _ in range(15)] + [0.5]
        invalid_embeddings = [
            None,
            [],
            vector[1:],
            [*vector, 1.0],
            *([invalid_value, *vector[1:]] for invalid_value in (NAN, INF, None)),
        ]
        label = rng.choice(
            [6.0, 6.0, 6.0 + 1e-12, None, NAN, -INF, *[round(7 + vector[0], 2)] * 9]
        )
        series = rng.choice(GROUPS + [f"s{rng.randint(0, 60)}"] * 4)
        fold = rng.choice([1, 2, 2, 7, 0, None, None])
        smiles = rng.choice(SMILES_CELLS)
        embedding = rng.choice([vector] * 30 + invalid_embeddings)
        rows.append((mol_id, smiles, label, series, fold, embedding))
    return rows


def _generate_candidates(rng: Random) -> list[tuple]:
    return [
        (
            cand_id,
            *map(rng.choice, (IDS, SMILES_CELLS, GROUPS[3:])),
            _random_timestamp(rng),
        )
        for cand_id in [-(2**62), *range(0, 900, 3), 2**62]
    ]


def _generate_run_configs(rng: Random, manifest_paths: list[str]) -> list[tuple]:
    configs = [("train", ""), ("submit", "")]
    for _ in range(50):
        lines = [
            "dataset_path: x",
            "n_folds: 2",
            *rng.choices(CONFIG_LINES * 4 + BAD_CONFIG_LINES, k=5),
        ]
        configs.append(("train", rng.choice(["\n", "\r\n"]).join(lines)))
    for path in [*manifest_paths, "absent.json", ""] * 3:
        extra_lines = rng.choices(
            ["test_csv_path: t.csv", "submission_name: 'my s.csv'", "# no"], k=3
        )
        configs.append(("submit", "\n".join([f"manifest_path: {path}", *extra_lines])))
    return [
        (run_id, job, text, _random_timestamp(rng))
        for run_id, (job, text) in enumerate(configs)
    ]


def _generate_train_log(rng: Random) -> list[tuple]:
    column_choices = (
        [None, 1.0, 2.5, 3.0000000002, 2.9999999997],
        [None, None, 0.5, 2.0, 0.125, NAN, INF],
        [None],
        [None] * 6 + [0.5, 0.9, 0.9, -1.0, 0.25, NAN, -INF, INF],
        [None, None, "a", "b", "c", "d", ""],
        [None, None, 12.0],
    )
    return [
        (
            run_id,
            fold,
            seq,
            rng.randint(0, 99),
            *map(rng.choice, column_choices),
            _random_timestamp(rng),
        )
        for run_id in range(-2, 48)
        for fold in rng.sample(range(5), 4)
        for seq in rng.sample(
            [*range(-3, 9), *range(65_530, 65_540), 10**6, 2**60, 2**60 + 1],
            rng.randint(1, 12),
        )
    ]


def _generate_val_predictions(rng: Random) -> list[tuple]:
    edge_case_predictions = [None, [], [None], [NAN], [INF], [-400.0]]
    rows = []
    for run_id in range(40):
        for fold in rng.sample(range(1, 4), rng.randint(1, 3)):
            mol_ids = rng.sample([*range(8), 999], rng.randint(1, 6))
            labels = {
                mol_id: rng.choice([6.0, 6.0, 7.1, 7.1, 8.3, 9.0, None, NAN])
                for mol_id in mol_ids
            }
            for epoch in range(1, rng.randint(2, 5)):
                prediction_choices = rng.choice(
                    [[[7.0]], [[6.5], [7.25, 1.0], [8.1]] * 8 + edge_case_predictions]
                )
                rows += [
                    (
                        run_id,
                        fold,
                        epoch,
                        mol_id,
                        label,
                        rng.choice(prediction_choices),
                        _random_timestamp(rng),
                    )
                    for mol_id, label in labels.items()
                    if rng.random() < 0.95
                ]
    return rows


def _generate_fold_predictions(rng: Random) -> list[tuple]:
    prediction_choices = [6.0, 8.0, 7.3, 7.3, 9.1] * 3 + [None, NAN, INF, -INF]
    return [
        (run_id, cand_id, fold, rng.choice(prediction_choices), _random_timestamp(rng))
        for run_id in range(12)
        for cand_id in rng.sample([*range(0, 60, 3), 1], rng.randint(1, 12))
        for fold in (range(1, 6), range(1, 4), range(7))[run_id % 3]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 3]))
    ]


def _generate_manifests(checkpoint_paths: list[str]) -> list[tuple[str, str]]:
    def make_fold_entry(
        fold: int | None, checkpoint: str | None, score: float | None = 0.5
    ) -> dict:
        return {
            "fold": fold,
            "best_epoch": 2.5,
            "best_score": score,
            "checkpoint": checkpoint,
        }

    def make_manifest(*folds: dict | None, **fields: object) -> str:
        return json.dumps(
            {"model_name": "m", "n_folds": 9, "folds": folds, **fields}, indent=1
        )

    fold_1 = make_fold_entry(1, checkpoint_paths[0], -INF)
    fold_2 = make_fold_entry(2, checkpoint_paths[1], None)
    manifests = {
        "models/current/manifest.json": make_manifest(
            fold_2,
            fold_1,
            fold_2,
            make_fold_entry(None, checkpoint_paths[2]),
            max_len=None,
        ),
        "models/previous/manifest.json": make_manifest(
            fold_1, max_len=8, submission_name="old.csv"
        ),
        "top.json": make_manifest(fold_1),
        "a/unnamed.json": make_manifest(make_fold_entry(1, ""), model_name=None),
        "a/none.json": make_manifest(),
        "a/null.json": make_manifest(folds=None),
        "a/lost.json": make_manifest(
            fold_1,
            make_fold_entry(2, checkpoint_paths[0] + " "),
            make_fold_entry(3, ""),
        ),
        "a/blank.json": make_manifest(
            make_fold_entry(2, None), make_fold_entry(1, "x"), None
        ),
        "b/empty.json": "",
        "b/bare.json": "{}",
        "b/null.json": "null",
        "b/number.json": "7",
        "b/list.json": f"[{make_manifest(fold_1)}]",
        "b/cut.json": make_manifest(fold_1)[:-2],
        "b/trailing.json": make_manifest(fold_1) + " x",
        "b/twice.json": f"{make_manifest(fold_1)},{make_manifest(fold_1)}",
        "b/quotes.json": make_manifest(fold_1).replace('"', "'"),
    }
    return list(manifests.items())
