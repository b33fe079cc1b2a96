"""Queries over the configs, logs and manifests of training and scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.operators import releases, train_logs
from assayfold.operators.evaluation import FOLD_KEYS
from assayfold.runtime import new_shared_path, get_parallelism
from assayfold.sources.configs import resolve_train_configs, get_runnable_train_configs
from assayfold.sources.tables import read_table


def _read_log_and_configs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    configs = get_runnable_train_configs(read_table(spark, data_dir, "run_configs"))
    return read_table(spark, data_dir, "train_log"), configs


def _validate_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.check_manifests(
        read_table(spark, data_dir, "manifests"),
        read_table(spark, data_dir, "checkpoints"),
    )


def _validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.check_submissions(
        read_table(spark, data_dir, "run_configs"), _validate_manifests(spark, data_dir)
    )


def train_config_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse training configs into typed settings, apply defaults and flag invalid configs."""
    return resolve_train_configs(read_table(spark, data_dir, "run_configs"))


def manifest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manifests, apply defaults and validate that each can be used for scoring."""
    return _validate_manifests(spark, data_dir).drop("submission_name", "folds")


def submit_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queued scoring runs against the manifests and resolve their output paths."""
    return _validate_submissions(spark, data_dir).drop("max_len", "folds")


def scoring_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fold checkpoints to load for each valid scoring run."""
    return releases.plan_checkpoint_loads(_validate_submissions(spark, data_dir))


def manifest_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest for each finished run, then read back and return the entries.

    Scoring runs can use ``<out_dir>/run_id=<id>`` as their manifest path.
    """
    out_dir = out_dir or new_shared_path(spark, "manifests")
    manifests = releases.build_manifests(*_read_log_and_configs(spark, data_dir))
    manifests.repartition(get_parallelism(spark), "run_id").write.partitionBy(
        "run_id"
    ).text(out_dir)
    schema = f"run_id bigint, {releases.MANIFEST_SCHEMA}"
    parsed_manifests = spark.read.json(out_dir, schema, mode="FAILFAST")
    return parsed_manifests.select("*", F.inline("folds")).select(
        *FOLD_KEYS,
        "model_name",
        "max_len",
        "n_folds",
        "best_epoch",
        "best_score",
        F.col("checkpoint").alias("ckpt_path"),
        "created_at",
    )


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each fold's best epoch and checkpoint from the training log."""
    return train_logs.summarize_folds(read_table(spark, data_dir, "train_log")).select(
        *FOLD_KEYS, "n_evals", "best_epoch", "whole_epoch", "best_score", "ckpt_path"
    )


def checkpoint_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the checkpoints to retain under each run's limit, always keeping each fold's best."""
    return train_logs.mark_retained_checkpoints(*_read_log_and_configs(spark, data_dir))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss, score and running best score at each evaluation."""
    return train_logs.build_learning_curves(read_table(spark, data_dir, "train_log"))


def run_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unfinished folds of started runs and the checkpoint each can resume from."""
    return train_logs.find_resume_points(*_read_log_and_configs(spark, data_dir))


def hyperparameter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run scores by learning rate and training batch size."""
    train_log, configs = _read_log_and_configs(spark, data_dir)
    return train_logs.compare_settings(
        train_log, configs, ["learning_rate", "train_batch_size"]
    )
