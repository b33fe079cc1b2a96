"""Tests that code paths for splitting skewed groups match the results of the default paths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayfold import runtime
from assayfold.functions.cells import is_finite
from assayfold.operators import train_logs
from assayfold.operators.custom_metrics import evaluate_arrays
from assayfold.operators.evaluation import EPOCH_KEYS, get_valid_pairs
from assayfold.operators.joins import skew_safe_join
from assayfold.operators.ordering import with_row_number, value_ranks
from assayfold.operators.quantiles import count_by, with_quantiles
from assayfold.plans import evaluation, evaluation_sql, runs_sql
from assayfold.runtime import (
    MAX_GROUP_ROWS,
    BoundedBroadcast,
    collect_bounded,
    create_small_dataframe,
)
from assayfold.sources.configs import get_runnable_train_configs
from assayfold.sources.tables import read_table
from assayfold.training.reduce import MAX_FAN_IN, compute_fan_in, reduce_partitions
from tests.support import assert_rows_equal, get_executed_plan, run_reference_sql

QUANTILE_LEVELS = {"least": 0.0, "q1": 0.25, "median": 0.5, "d9": 0.9, "greatest": 1.0}


@pytest.fixture(scope="module")
def groups() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "spread": rng.uniform(6, 10, 3000),
        "clustered": np.append(7 + rng.uniform(0, 1e-9, 2000), [-50.0, 1e6]),
        "tied": np.append(np.full(1000, 6.0), rng.uniform(6, 7, 1000)),
        None: rng.normal(0, 1, 500),
        "single": np.array([8.0]),
    }


def create_value_counts_df(spark, groups):
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    return count_by(
        create_small_dataframe(spark, rows, "key string, value double"), "key", "value"
    )


@pytest.mark.parametrize("limit", [100, 10**6])
def test_quantiles_are_exact(spark, configure, groups, limit):
    configure({MAX_GROUP_ROWS: limit})
    weighted_sum = F.sum(F.col("value") * F.col("n_rows"))
    actual = with_quantiles(
        create_value_counts_df(spark, groups),
        ["key"],
        "value",
        QUANTILE_LEVELS,
        weighted_sum,
    ).collect()
    assert len(actual) == len(groups)
    for key, *quantiles, total in actual:
        expected = np.quantile(groups[key], list(QUANTILE_LEVELS.values()))
        assert quantiles == pytest.approx(expected, abs=1e-14, rel=0)
        assert total == pytest.approx(groups[key].sum())


def test_weighted_quantiles_without_grouping_keys(spark, configure, groups):
    configure({MAX_GROUP_ROWS: 100})
    weighted_count = F.col("n_rows") * F.when(F.col("key") == "spread", 3).otherwise(1)
    value_counts = create_value_counts_df(spark, groups).withColumn(
        "n_rows", weighted_count
    )
    actual = with_quantiles(value_counts, [], "value", QUANTILE_LEVELS)
    values = np.concatenate([*groups.values(), groups["spread"], groups["spread"]])
    expected = np.quantile(values, list(QUANTILE_LEVELS.values()))
    assert list(actual.first()) == pytest.approx(expected, abs=1e-14, rel=0)


@pytest.mark.parametrize("width", [4, 1e-9])
def test_value_ranks_balances_range_partitions_regardless_of_value_spread(spark, width):
    df = spark.range(100_000).select((6 + width * F.rand(1)).alias("value"))
    materialized = spark.read.parquet(*value_ranks(df, [], "value").inputFiles())
    assert (
        max(size for _, size in materialized.groupBy("_range").count().collect())
        <= 20_000
    )


def test_distributed_ranking_matches_reference_sql(spark, configure, data_dir):
    configure({MAX_GROUP_ROWS: 3})
    expected = run_reference_sql(data_dir, evaluation_sql.CUSTOM_METRIC_CALLBACK)
    assert_rows_equal(evaluation.custom_metric_callback(spark, data_dir), expected)


def test_array_metrics_reject_groups_over_row_limit(spark, configure, small_dir):
    pairs = get_valid_pairs(read_table(spark, small_dir, "val_predictions"))

    def compute_max_label(predictions, labels):
        return {"top": labels.max()}

    finite_pairs = pairs.filter(is_finite("prediction"))
    expected = finite_pairs.groupBy(*EPOCH_KEYS).agg(F.count("*"), F.max("label"))
    actual = evaluation.custom_metric_callback(spark, small_dir, compute_max_label)
    assert sorted(actual.collect()) == sorted(expected.collect())
    configure({MAX_GROUP_ROWS: 3})
    with pytest.raises(ValueError, match="too large"):
        evaluate_arrays(pairs, EPOCH_KEYS, compute_max_label, ["top"])


@pytest.mark.parametrize("block_size", [1, 3])
def test_blockwise_train_log_queries_match_reference_sql(spark, data_dir, block_size):
    log = read_table(spark, data_dir, "train_log")
    configs = get_runnable_train_configs(read_table(spark, data_dir, "run_configs"))
    assert_rows_equal(
        train_logs.build_learning_curves(log, block_size),
        run_reference_sql(data_dir, runs_sql.LEARNING_CURVES),
    )
    expected = run_reference_sql(data_dir, runs_sql.CHECKPOINT_RETENTION)
    assert_rows_equal(
        train_logs.mark_retained_checkpoints(log, configs, block_size), expected
    )


def test_skew_safe_join_lets_aqe_split_skewed_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 999)
    )
    joined = skew_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 30_000 for row in joined.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_row_numbers_are_consecutive_in_key_order(spark, size):
    df = spark.range(size).select(F.hex(F.xxhash64("id")).alias("key")).repartition(5)
    numbered = sorted(with_row_number(df, "key", "number").collect())
    assert [row.number for row in numbered] == list(range(size))


@pytest.mark.parametrize("fan_in", [2, 64])
def test_reduce_partitions_preserves_partition_order(spark, fan_in):
    def extract_ids(batches):
        return [value for batch in batches for value in batch["id"].to_pylist()]

    merged = reduce_partitions(
        spark.range(0, 30, 1, 7), extract_ids, lambda a, b: a + b, fan_in
    )
    assert merged == list(range(30))


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_bounded_broadcast_enforces_size_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    assert BoundedBroadcast([1, 2], "numbers").value == [1, 2]
    with pytest.raises(ValueError, match="weights take"):
        BoundedBroadcast(np.zeros(200), "weights")


def test_fan_in_decreases_with_partial_aggregate_size():
    assert [compute_fan_in(size) for size in (100, 2**22, 2**40)] == [MAX_FAN_IN, 8, 2]


def test_blockwise_resume_points_match_reference_sql(spark, awkward_dir):
    configs = get_runnable_train_configs(read_table(spark, awkward_dir, "run_configs"))
    actual = train_logs.find_resume_points(
        read_table(spark, awkward_dir, "train_log"), configs, 2
    )
    assert_rows_equal(
        actual, run_reference_sql(awkward_dir, runs_sql.RUN_RESUME_POINTS)
    )
