"""Test helpers for reading tables without Spark and comparing results."""

from __future__ import annotations

import csv
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from assayfold.sources.tables import SCHEMAS

Record = Mapping[str, Any]


def records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_table_records(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_records(directory: str | Path) -> list[dict[str, str]]:
    """Read the CSV part files in an output directory in filename order."""
    rows = []
    for part in sorted(Path(directory).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def run_reference_sql(data_dir: str, sql: str) -> list[dict[str, Any]]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(sql)).to_pylist()


def assert_rows_equal(
    actual: DataFrame | Iterable[Record], expected: Iterable[Record]
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    rows = records(actual) if isinstance(actual, DataFrame) else actual
    rows = sorted(rows, key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(rows, expected_rows):
        assert list(left) == list(right)
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"
    assert len(rows) == len(expected_rows)


def assert_folds_balanced(assignments: Sequence[tuple[Any, int, int]]) -> None:
    """Assert that (group, bin, fold) rows form five balanced folds with no group leakage."""
    group_folds = {(group, fold) for group, _, fold in assignments}
    group_sizes = sorted(
        Counter(group for group, _, _ in assignments).values(), reverse=True
    )
    assert len(group_folds) == len(group_sizes)
    groups_per_fold = Counter(fold for _, fold in group_folds)
    assert set(groups_per_fold) == {1, 2, 3, 4, 5}
    if len(assignments) < 1000:
        return
    for fold, size in Counter(fold for _, _, fold in assignments).items():
        assert (
            groups_per_fold[fold] == 1
            or size <= 0.22 * len(assignments) + group_sizes[5]
        )
    for label_bin in {label_bin for _, label_bin, _ in assignments}:
        bin_rows = [row for row in assignments if row[1] == label_bin]
        tolerance = 0.03 * len(bin_rows) + max(
            Counter(group for group, _, _ in bin_rows).values()
        )
        counts = Counter(fold for _, _, fold in bin_rows)
        assert all(
            abs(counts[fold] - len(bin_rows) / 5) <= tolerance
            for fold in groups_per_fold
        )


def rmse(
    rows: Iterable[Record], prediction_col: str, label_col: str = "pic50_true"
) -> float:
    squared_errors = [(row[prediction_col] - row[label_col]) ** 2 for row in rows]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


def _row_sort_key(row: Record) -> tuple[list[str], list[str]]:
    exact_values = [
        repr(str(value))
        for value in row.values()
        if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else ""
        for value in row.values()
    ]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right
