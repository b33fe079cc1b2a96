"""Tests for the physical plans and empty-input handling of all built-in queries."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from assayfold.plans import heads, sequence_models
from assayfold.plans.catalog import discover_queries
from assayfold.sources.tables import SCHEMAS
from tests.support import get_executed_plan

QUERIES = discover_queries()
TRAINING_QUERIES = [
    name for name in QUERIES if hasattr(heads, name) or hasattr(sequence_models, name)
]
TRAINING_QUERIES += ["split_comparison", "time_split_backtest"]
NON_TRAINING_QUERIES = [name for name in QUERIES if name not in TRAINING_QUERIES]

# A single partition is safe here: it holds a fixed number of sketches, or one row per month
# or score bucket.
SINGLE_PARTITION_QUERIES = {
    "approx_quantile_edges",
    "approx_distinct_structures",
    "run_leaderboard",
}
PYTHON_UDF_QUERIES = {
    "fold_leak_audit",
    "fold_model_scores",
    "release_comparison",
    "top_candidates",
    "valence_audit",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_dir) -> str:
    target_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        source = f"{small_dir}/{name}.parquet"
        target = target_dir / f"{name}.parquet"
        if name in ("vocab", "checkpoints", "manifests"):
            shutil.copyfile(source, target)
        else:
            pq.write_table(pq.read_schema(source).empty_table(), target)
    return str(target_dir)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write in a test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("name", NON_TRAINING_QUERIES)
def test_query_has_distributed_plan_and_handles_empty_input(
    spark, empty_dir, stored_plans, name
):
    result = QUERIES[name](spark, empty_dir)
    plan = "".join([*stored_plans, get_executed_plan(result)])
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
    assert "SinglePartition" not in plan or name in SINGLE_PARTITION_QUERIES
    assert get_executed_plan(result).count("ArrowEvalPython") <= (
        name in PYTHON_UDF_QUERIES
    )
    expected = [("ALL", True, 0, 0, 0, 0, 0)] if name == "curation_funnel" else []
    if name == "manifest_validate":
        assert (
            result.count()
            == pq.read_metadata(f"{empty_dir}/manifests.parquet").num_rows
        )
    else:
        assert list(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("name", TRAINING_QUERIES)
def test_training_on_empty_input_raises_descriptive_error(spark, empty_dir, name):
    with pytest.raises(ValueError, match="at least two folds"):
        QUERIES[name](spark, empty_dir)


def test_unused_columns_are_pruned(spark, small_dir, stored_plans):
    for name in ("replicate_summary", "curation_funnel", "submission_evaluate"):
        assert "note" not in get_executed_plan(
            QUERIES[name](spark, small_dir)
        ) + "".join(stored_plans)


def test_filters_are_pushed_down(spark, small_dir):
    assert "EqualTo(job,train)" in get_executed_plan(
        QUERIES["train_config_resolve"](spark, small_dir)
    )
    assert "EqualTo(kind,test)" in get_executed_plan(
        QUERIES["csv_read_test"](spark, small_dir)
    )


def test_top_candidates_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "20, Partial" in get_executed_plan(
        QUERIES["top_candidates"](spark, small_dir)
    )
