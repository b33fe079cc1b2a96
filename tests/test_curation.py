"""Test exact and approximate aggregation of assay measurements."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest

from assayfold.operators.assay_reports import approximate_deciles
from assayfold.operators.curation import (
    compound_medians,
    medians_by_key,
    make_python_key_function,
    with_label,
)
from assayfold.plans import curation, curation_sql, uploads, uploads_sql
from assayfold.plans.terms_sql import number, to_pic50
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    records,
    run_reference_sql,
    read_table_records,
)


def expected_compounds(rows: list[dict]) -> list[dict]:
    valid_rows = [
        row | {"structure": structure}
        for row in rows
        if row["pic50"] is not None and 6 <= row["pic50"] <= 10
        if (structure := brute_force.valid_structure(row["smiles"]))
    ]
    canonical = brute_force.canonicalize_by_isomorphism(
        row["structure"] for row in valid_rows
    )
    groups = defaultdict(list)
    for row in valid_rows:
        groups[canonical[row["structure"]]].append(row)
    return [
        {
            "smiles": smiles,
            "pic50": median(row["pic50"] for row in group),
            "n_rows": len(group),
        }
        | (
            {"n_files": len({row["file_id"] for row in group})}
            if "file_id" in group[0]
            else {}
        )
        for smiles, group in sorted(groups.items())
    ]


def assert_written_in_order(output_dir: Path, expected: list[dict]) -> None:
    parts = sorted(output_dir.glob("part-*.parquet"))
    written = [
        smiles for part in parts for smiles in pq.read_table(part)["smiles"].to_pylist()
    ]
    assert written == [row["smiles"] for row in expected]


def test_curate_pic50(spark, data_dir, tmp_path):
    rows = run_reference_sql(
        data_dir, f"SELECT smiles, {number('pic50')} AS pic50 FROM assays"
    )
    expected = [
        row | {"row_index": index} for index, row in enumerate(expected_compounds(rows))
    ]
    assert_rows_equal(
        curation.curate_pic50(spark, data_dir, str(tmp_path / "out")), expected
    )
    assert_written_in_order(tmp_path / "out", expected)


def test_curate_ic50(spark, data_dir, tmp_path):
    sql = (
        f"SELECT smiles, {number('ic50_nm')} AS x, {to_pic50('x')} AS pic50 FROM assays"
    )
    expected = expected_compounds(run_reference_sql(data_dir, sql))
    assert_rows_equal(
        curation.curate_ic50(spark, data_dir, str(tmp_path / "out")), expected
    )
    assert_written_in_order(tmp_path / "out", expected)


def test_curate_csv_files(spark, data_dir, tmp_path):
    expected = expected_compounds(
        run_reference_sql(data_dir, uploads_sql.CSV_READ_TRAINING)
    )
    assert_rows_equal(
        uploads.curate_csv_files(spark, data_dir, str(tmp_path)), expected
    )
    assert_written_in_order(tmp_path / "curated", expected)


def test_range_filter_precedes_median_and_pic50_is_not_imputed(spark):
    rows = [
        ("OCC", "7", "1"),
        ("C(C)O", "8", "1"),
        ("CCO", "12", "1"),
        ("CCN", None, "1"),
    ]
    df = spark.createDataFrame(rows, "smiles string, pic50 string, ic50_nm string")
    assert_rows_equal(
        compound_medians(with_label(df)),
        [{"smiles": "C(C)O", "pic50": 7.5, "n_rows": 2}],
    )


def test_accepts_numeric_label_column(spark):
    df = spark.createDataFrame(
        [("C", 7.0), ("C", 8.0), ("C", np.nan)], ["smiles", "pic50"]
    )
    assert_rows_equal(
        compound_medians(with_label(df)), [{"smiles": "C", "pic50": 7.5, "n_rows": 2}]
    )


def test_concentrations_are_converted_before_median(spark):
    df = spark.createDataFrame(
        [("C", "1"), ("C", "100"), ("C", "0")], ["smiles", "ic50_nm"]
    )
    assert_rows_equal(
        compound_medians(with_label(df)), [{"smiles": "C", "pic50": 8.0, "n_rows": 2}]
    )


@pytest.mark.parametrize(
    ("schema", "message"),
    [("pic50 string", "missing column smiles"), ("smiles string", "no activity")],
)
def test_required_columns(spark, schema, message):
    with pytest.raises(ValueError, match=message):
        with_label(spark.createDataFrame([], schema))


def test_existing_output_is_not_overwritten(spark, small_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        curation.curate_ic50(spark, small_dir, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_every_row_is_accepted_or_quarantined(spark, data_dir, tmp_path):
    report = records(curation.assay_quarantine(spark, data_dir, str(tmp_path / "out")))
    accepted, rejected = (
        pq.read_table(tmp_path / f"out/outcome={name}")
        for name in ("accepted", "quarantine")
    )
    assays = read_table_records(data_dir, "assays")
    assert set(assays[0]) <= set(rejected.column_names)
    assert (
        len(rejected)
        == sum(row["n_copies"] for row in report)
        == len(assays) - len(accepted)
    )
    assert not set(accepted["assay_id"].to_pylist()) & set(
        rejected["assay_id"].to_pylist()
    )


def test_drops_rows_when_python_key_function_fails(spark):
    def get_second_word(value: str) -> str | None:
        return value.split(" ")[1] or None

    rows = [
        ("C x", "7"),
        ("CC x", "9"),
        ("CC", "8"),
        ("C ", "8"),
        (None, "8"),
        ("?? y", "6"),
    ]
    labelled_df = with_label(spark.createDataFrame(rows, "smiles string, pic50 string"))
    medians_df = medians_by_key(labelled_df, make_python_key_function(get_second_word))
    assert sorted(map(tuple, medians_df.collect())) == [
        ("x", 8.0, 2, 2),
        ("y", 6.0, 1, 1),
    ]


def test_approximate_deciles_are_within_rank_error_bound(spark, data_dir):
    sql = f"SELECT label FROM {curation_sql.PARSED_ASSAYS} WHERE label BETWEEN 6 AND 10"
    labels = np.array([row["label"] for row in run_reference_sql(data_dir, sql)])
    deciles, counts, edges = zip(
        *sorted(curation.approx_quantile_edges(spark, data_dir).collect())
    )
    assert deciles == tuple(range(11)) and set(counts) == {len(labels)}
    assert list(edges) == sorted(edges) and (edges[0], edges[-1]) == (
        labels.min(),
        labels.max(),
    )
    for decile, edge in zip(deciles, edges):
        assert (labels < edge).sum() <= (decile / 10 + 0.001) * len(labels) + 1
        assert (labels <= edge).sum() >= (decile / 10 - 0.001) * len(labels) - 1


@pytest.mark.parametrize("empty_tasks", [False, True])
def test_approximate_deciles_when_input_exceeds_sketch_capacity(
    spark, configure, empty_tasks
):
    configure(
        {
            "spark.sql.adaptive.enabled": not empty_tasks,
            "spark.sql.shuffle.partitions": 64,
        }
    )
    n_labels = 600_000
    df = spark.range(0, n_labels, 1, 6)
    assays_df = df.selectExpr(
        "'C' AS smiles", f"string(6 + 4 * id / {n_labels}) AS pic50"
    )
    edges = [row.edge for row in sorted(approximate_deciles(assays_df).collect())]
    assert edges == pytest.approx(np.linspace(6, 10, 11), abs=4 * 0.001)


def test_approximate_medians_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
        SELECT structure, list(label) AS labels
        FROM {curation_sql.PARSED_ASSAYS} WHERE kept GROUP BY ALL"""
    groups = {
        row["structure"]: np.array(row["labels"])
        for row in run_reference_sql(data_dir, sql)
    }
    for structure, n_rows, estimate in curation.approx_replicate_medians(
        spark, data_dir
    ).collect():
        labels = groups.pop(structure)
        assert n_rows == len(labels)
        assert max((labels < estimate).mean(), (labels > estimate).mean()) <= 0.505
    assert not groups


def test_monthly_distinct_counts_are_within_five_percent_outside_utc(
    spark, data_dir, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Seoul"})
    sql = f"""
        SELECT date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS month,
            list(structure) AS structures
        FROM {curation_sql.PARSED_ASSAYS} WHERE kept GROUP BY ALL ORDER BY 1"""
    actual = sorted(curation.approx_distinct_structures(spark, data_dir).collect())
    seen = set()
    for row, month in zip(actual, run_reference_sql(data_dir, sql), strict=True):
        seen |= set(month["structures"])
        assert (row.load_month, row.n_rows) == (
            month["month"],
            len(month["structures"]),
        )
        assert row.n_structures == pytest.approx(
            len(set(month["structures"])), rel=0.05, abs=2
        )
        assert row.n_structures_to_date == pytest.approx(len(seen), rel=0.05, abs=2)
