"""Build and validate release manifests in bulk, and plan their checkpoint loads."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import finite_or_null
from assayfold.operators.joins import skew_safe_join
from assayfold.operators.train_logs import summarize_planned_folds
from assayfold.runtime import filter_without_pushdown
from assayfold.sources.configs import DEFAULT_MAX_LEN, extract_config_values
from assayfold.sources.manifests import DEFAULT_SUBMISSION_NAME

MANIFEST_SCHEMA = (
    "created_at bigint, model_name string, max_len int, n_folds int, submission_name string, "
    "folds array<struct<fold int, best_epoch double, best_score double, checkpoint string>>"
)


def check_manifests(manifests: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Validate each manifest and return its fields, with defaults, and ``status`` ('ok' if valid)."""
    parsed = manifests.select(
        "manifest_path", _parse_json_object(F.col("json_text")).alias("document")
    )
    entries = parsed.select(
        "manifest_path",
        F.posexplode("document.folds.checkpoint").alias("index", "ckpt_path"),
    )
    existing_checkpoints = checkpoints.select("ckpt_path", F.lit(True).alias("stored"))
    is_path_missing = F.coalesce("ckpt_path", F.lit("")) == ""
    error_code = F.when(is_path_missing, "no_checkpoint").when(
        F.isnull("stored"), "checkpoint_not_found"
    )
    errors = (
        entries.join(existing_checkpoints, "ckpt_path", "left")
        .filter(error_code.isNotNull())
        .groupBy("manifest_path")
        .agg(
            F.min_by(error_code, "index").alias("fault"), F.count("*").alias("n_faulty")
        )
    )
    is_parsed = F.isnotnull("document")
    n_entries = F.coalesce(F.array_size("document.folds"), F.lit(0))
    status = (
        F.when(~is_parsed, "bad_json")
        .when(F.isnull("document.model_name"), "no_model_name")
        .when(n_entries == 0, "no_folds")
        .otherwise(F.coalesce("fault", F.lit("ok")))
    )
    return parsed.join(errors, "manifest_path", "left").select(
        "manifest_path",
        status.alias("status"),
        "document.model_name",
        F.when(is_parsed, F.coalesce("document.max_len", F.lit(DEFAULT_MAX_LEN))).alias(
            "max_len"
        ),
        F.when(is_parsed, n_entries).alias("n_entries"),
        F.when(is_parsed, F.coalesce("n_faulty", F.lit(0)))
        .cast("int")
        .alias("n_faulty"),
        "document.submission_name",
        "document.folds",
    )


def check_submissions(
    run_configs: DataFrame, checked_manifests: DataFrame
) -> DataFrame:
    """Validate scoring configs against :func:`check_manifests` results and resolve output paths."""
    configs = extract_config_values(
        run_configs, "submit", ["manifest_path", "test_csv_path", "submission_name"]
    )
    releases = checked_manifests.withColumnsRenamed(
        {"status": "verdict", "submission_name": "released_name"}
    )
    status = (
        F.when(F.isnull("manifest_path"), "no_manifest_path")
        .when(F.isnull("verdict"), "manifest_not_found")
        .when(F.col("verdict") != "ok", "bad_manifest")
        .when(F.isnull("test_csv_path"), "no_test_path")
        .otherwise("ok")
    )
    manifest_dir = F.regexp_extract("manifest_path", r"(?s)\A.*/", 0)
    filename = F.coalesce(
        "submission_name", "released_name", F.lit(DEFAULT_SUBMISSION_NAME)
    )
    name_source = (
        F.when(F.isnotnull("submission_name"), "config")
        .when(F.isnotnull("released_name"), "manifest")
        .otherwise("default")
    )
    return skew_safe_join(configs, releases, ["manifest_path"]).select(
        "run_id",
        "manifest_path",
        status.alias("status"),
        F.when(status == "ok", F.concat(manifest_dir, filename)).alias(
            "submission_path"
        ),
        F.when(status == "ok", name_source).alias("name_from"),
        "max_len",
        "folds",
    )


def plan_checkpoint_loads(submissions: DataFrame) -> DataFrame:
    """List each checkpoint and its weight for the valid rows of :func:`check_submissions`."""
    entries = filter_without_pushdown(submissions, F.col("status") == "ok").select(
        "run_id",
        "max_len",
        F.try_divide(F.lit(1.0), F.size("folds")).alias("weight"),
        F.posexplode("folds").alias("index", "entry"),
    )
    score = F.col("entry.best_score")
    return entries.select(
        "run_id",
        (F.col("index") + 1).alias("entry_no"),
        "entry.fold",
        "entry.best_epoch",
        F.when(score != -math.inf, score).alias("best_score"),
        F.col("entry.checkpoint").alias("ckpt_path"),
        "max_len",
        "weight",
    )


def build_manifests(train_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the ``run_id`` and a JSON ``document`` for each run whose folds have all finished."""
    summary = F.struct("fold", "best_epoch", "whole_epoch", "best_score", "ckpt_path")
    runs = (
        summarize_planned_folds(train_log, configs)
        .filter("finished")
        .groupBy("run_id", "model_name", "max_len", "n_folds")
        .agg(F.sort_array(F.collect_list(summary)).alias("folds"))
        .filter(F.size("folds") == F.col("n_folds"))
    )
    document = F.struct(
        F.unix_timestamp().alias("created_at"),
        "model_name",
        "max_len",
        "n_folds",
        F.transform("folds", _build_manifest_entry).alias("folds"),
    )
    json_text = F.to_json(document, {"ignoreNullFields": "false"})
    return runs.select("run_id", json_text.alias("document"))


def _build_manifest_entry(fold: Column) -> Column:
    """Convert a fold summary to a manifest entry.

    The epoch is cast to a variant so that integer epochs serialize without a decimal part.
    """
    epoch = finite_or_null(fold["best_epoch"])
    integer_epoch = F.when(
        fold["whole_epoch"], epoch.try_cast("bigint").cast("variant")
    )
    return F.struct(
        fold["fold"].alias("fold"),
        F.coalesce(integer_epoch, epoch.cast("variant")).alias("best_epoch"),
        finite_or_null(fold["best_score"]).alias("best_score"),
        fold["ckpt_path"].alias("checkpoint"),
    )


def _parse_json_object(json_text: Column) -> Column:
    """Parse a string containing exactly one JSON object; return null for anything else.

    ``from_json`` ignores trailing content after the first value, so the string is wrapped in an
    envelope with a final sentinel field that the parser must reach.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"values": ['), json_text, F.lit('], "closed": true}')),
        f"values array<struct<{MANIFEST_SCHEMA}>>, closed boolean",
        {"allowSingleQuotes": "false"},
    )
    values = envelope["values"]
    return F.when(envelope["closed"] & (F.array_size(values) == 1), F.get(values, 0))
