"""Derive each fold's best checkpoint, learning curve and progress from the training log."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayfold.functions.cells import comparable, finite_or_null, is_finite
from assayfold.operators.evaluation import FOLD_KEYS
from assayfold.operators.joins import skew_safe_join
from assayfold.runtime import materialize, get_parallelism
from assayfold.sources.configs import TrainSettings

# An epoch whose fractional part is below this tolerance is treated as an integer.
EPOCH_TOLERANCE = 1e-9

# Each fold's log is partitioned into blocks of this many sequence numbers, processed in parallel.
BLOCK_SIZE = 65_536


def can_win() -> Column:
    """Check whether an entry's score is eligible to be the best: not NaN or negative infinity."""
    return ~F.isnan("eval_score") & (F.col("eval_score") > -math.inf)


def best_evaluation() -> Column:
    """Aggregate to the evaluation with the highest score, breaking ties by lowest ``seq``."""
    return F.max(_evaluation_sort_key("seq", "epoch", "ckpt_path"))


def _evaluation_sort_key(*extra_cols: str) -> Column:
    """Return a sort key that is greatest for the best entry and null for ineligible entries."""
    return F.when(
        can_win(),
        F.struct("eval_score", F.bitwise_not("seq").alias("age"), *extra_cols),
    )


def summarize_folds(log: DataFrame) -> DataFrame:
    """Return each fold's best evaluation and training progress; duplicate entries have no effect.

    ``best_epoch`` falls back to the last evaluation's epoch if no evaluation is eligible or the
    best one has a null epoch.
    """
    evaluation_seq = F.when(F.isnotnull("eval_score"), F.col("seq"))
    checkpoint = F.when(
        F.isnotnull("ckpt_path"), F.struct("seq", "global_step", "ckpt_path")
    )
    folds = log.groupBy(*FOLD_KEYS).agg(
        F.count_distinct(evaluation_seq).alias("n_evals"),
        F.coalesce(best_evaluation()["epoch"], F.max_by("epoch", evaluation_seq)).alias(
            "best_epoch"
        ),
        best_evaluation()["eval_score"].alias("best_score"),
        best_evaluation()["ckpt_path"].alias("ckpt_path"),
        F.bool_or(F.isnotnull("train_runtime")).alias("finished"),
        F.max("global_step").alias("last_step"),
        F.max(checkpoint).alias("last_saved"),
    )
    epoch = F.col("best_epoch")
    is_integer = epoch.isNotNull() & (F.abs(epoch % 1) < EPOCH_TOLERANCE)
    return folds.withColumns(
        {
            "whole_epoch": is_integer,
            "best_epoch": F.when(is_integer, epoch - epoch % 1).otherwise(epoch),
        }
    )


def summarize_planned_folds(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the summaries of folds 1 to ``n_folds`` of each run, joined with the run's config."""
    folds = skew_safe_join(summarize_folds(log), configs, ["run_id"], "inner")
    return folds.filter(F.col("fold").between(1, F.col("n_folds")))


def mark_retained_checkpoints(
    log: DataFrame, configs: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Flag the checkpoints to retain: each fold's best, then the latest up to the run's limit.

    Checkpoints are ranked by recency within each log block, then offset by the number of
    checkpoints in the fold's later blocks.
    """
    block_keys = [*FOLD_KEYS, "block"]
    has_checkpoint = F.isnotnull("ckpt_path")
    checkpoint_stats = materialize(
        log.filter(has_checkpoint | F.isnotnull("eval_score"))
        .groupBy(*FOLD_KEYS, "ckpt_path")
        .agg(
            F.max("seq").alias("last_seq"), F.max(_evaluation_sort_key()).alias("merit")
        )
        .withColumn("block", F.floor(F.col("last_seq") / block_size)),
        "saved-checkpoints",
    )
    blocks = checkpoint_stats.groupBy(*block_keys).agg(
        F.count_if(has_checkpoint).alias("n_saved"),
        F.max("merit").alias("merit"),
        F.max_by(F.when(has_checkpoint, F.col("last_seq")), "merit").alias("best_seq"),
    )
    fold_window = Window.partitionBy(*FOLD_KEYS)
    block_offsets = blocks.select(
        *block_keys,
        (
            F.sum("n_saved").over(fold_window.orderBy(F.desc("block")))
            - F.col("n_saved")
        ).alias("n_later"),
        F.max_by("best_seq", "merit").over(fold_window).alias("best_seq"),
    )
    limits = skew_safe_join(
        block_offsets, configs.select("run_id", "save_total_limit"), ["run_id"]
    )
    rank_in_block = (
        F.row_number().over(Window.partitionBy(*block_keys).orderBy(F.desc("last_seq")))
        - 1
    )
    checkpoints = checkpoint_stats.filter(has_checkpoint).join(limits, block_keys)
    ranked = checkpoints.withColumn("n_newer", F.col("n_later") + rank_in_block)

    last_seq = F.col("last_seq")
    best_seq = F.col("best_seq")
    is_best = last_seq.eqNullSafe(best_seq)
    limit = F.coalesce("save_total_limit", F.lit(TrainSettings.save_total_limit))
    retention_rank = F.col("n_newer") + F.when(best_seq < last_seq, 1).otherwise(0)
    return ranked.select(
        *FOLD_KEYS,
        "ckpt_path",
        (F.col("n_newer") + 1).cast("int").alias("age_rank"),
        is_best.alias("is_best"),
        limit.alias("keep_limit"),
        (is_best | (retention_rank < limit)).alias("keep"),
    )


def build_learning_curves(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each evaluation with the mean loss since the previous one and the running best score.

    Each block of a fold's log is scanned independently. Its best score and the losses after its
    last evaluation carry over to later blocks. Most logs fit in one block, so the carryover is
    small; materializing it lets Spark see its size and join it without a shuffle.
    """
    intervals = materialize(_aggregate_eval_intervals(log, block_size), "stretches")
    carryover = materialize(_compute_block_carryover(intervals), "carried")

    def add_carryover(name: str) -> Column:
        carried_value = F.when(F.col("stretch") == 0, F.col(f"carried_{name}"))
        return F.col(name) + F.coalesce(carried_value, F.lit(0))

    previous_best = F.greatest("best_before", "carried_best")
    improved = can_win() & (
        previous_best.isNull() | (F.col("eval_score") > previous_best)
    )
    return skew_safe_join(
        intervals.filter(F.isnotnull("eval_score")), carryover, [*FOLD_KEYS, "block"]
    ).select(
        *FOLD_KEYS,
        "seq",
        "epoch",
        "eval_score",
        F.try_divide(add_carryover("loss_sum"), add_carryover("n_losses")).alias(
            "train_loss"
        ),
        improved.alias("improved"),
        F.when(improved, F.col("eval_score"))
        .otherwise(previous_best)
        .alias("best_so_far"),
    )


def _aggregate_eval_intervals(log: DataFrame, block_size: int) -> DataFrame:
    """Aggregate log entries into intervals that end at an evaluation or a block boundary."""
    block_keys = [*FOLD_KEYS, "block"]
    entries = (
        log.filter(F.isnotnull("eval_score") | is_finite("loss"))
        .groupBy(*FOLD_KEYS, "seq")
        .agg(
            F.max("epoch").alias("epoch"),
            F.max("eval_score").alias("eval_score"),
            F.max(finite_or_null(F.col("loss"))).alias("loss"),
        )
        .withColumn("block", F.floor(F.col("seq") / block_size))
    )
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = entries.withColumns(
        {
            "stretch": F.count("eval_score").over(preceding_window),
            "best_before": F.max(F.when(can_win(), F.col("eval_score"))).over(
                preceding_window
            ),
        }
    )
    return numbered.groupBy(*block_keys, "stretch").agg(
        F.max("seq").alias("seq"),
        F.max_by("epoch", "seq").alias("epoch"),
        F.max("eval_score").alias("eval_score"),
        F.max("best_before").alias("best_before"),
        F.coalesce(F.sum("loss"), F.lit(0.0)).alias("loss_sum"),
        F.count("loss").alias("n_losses"),
    )


def _compute_block_carryover(intervals: DataFrame) -> DataFrame:
    """Return each block's carryover: the previous best score and losses since the last evaluation."""
    is_open_interval = F.isnull("eval_score")
    blocks = intervals.groupBy(*FOLD_KEYS, "block").agg(
        F.count("eval_score").alias("n_evals"),
        F.max(F.when(can_win(), F.col("eval_score"))).alias("best"),
        F.sum(F.when(is_open_interval, F.col("loss_sum"))).alias("loss_sum"),
        F.sum(F.when(is_open_interval, F.col("n_losses"))).alias("n_losses"),
    )
    preceding_window = (
        Window.partitionBy(*FOLD_KEYS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = blocks.withColumn(
        "n_evals",
        F.col("n_evals")
        + F.coalesce(F.sum("n_evals").over(preceding_window), F.lit(0)),
    )
    interval_window = Window.partitionBy(*FOLD_KEYS, "n_evals").orderBy("block")
    pending_losses = numbered.withColumns(
        {name: F.sum(name).over(interval_window) for name in ("loss_sum", "n_losses")}
    )
    carryover_cols = {
        "carried_best": F.max("best").over(preceding_window),
        "carried_loss_sum": F.last("loss_sum").over(preceding_window),
        "carried_n_losses": F.last("n_losses").over(preceding_window),
    }
    carryover = pending_losses.withColumns(carryover_cols).dropna(
        "all", subset=list(carryover_cols)
    )
    return carryover.select(*FOLD_KEYS, "block", *carryover_cols)


def find_resume_points(
    log: DataFrame, configs: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """List the unfinished folds of started runs, each with the checkpoint to resume from."""
    started_runs = configs.join(log.select("run_id").distinct(), "run_id", "left_semi")
    # A config may specify a billion folds, so generate them in blocks distributed across tasks.
    first_fold = F.col("first")
    n_folds = F.col("n_folds")
    block_starts = F.explode(F.sequence(F.lit(1), n_folds, F.lit(block_size))).alias(
        "first"
    )
    blocks = started_runs.filter(n_folds >= 1).select("run_id", "n_folds", block_starts)
    fold_ids = F.explode(
        F.sequence(first_fold, F.least(first_fold + block_size - 1, n_folds))
    ).alias("fold")
    planned_folds = blocks.repartition(get_parallelism(log.sparkSession)).select(
        "run_id", fold_ids
    )
    folds = planned_folds.join(summarize_folds(log), FOLD_KEYS, "left")
    resume_step = F.coalesce("last_saved.global_step", F.lit(0))
    return folds.filter(~F.col("finished").eqNullSafe(True)).select(
        *FOLD_KEYS,
        F.when(F.isnull("finished"), "not_started").otherwise("stopped").alias("state"),
        F.col("last_saved.ckpt_path").alias("resume_ckpt"),
        resume_step.alias("resume_step"),
        (F.coalesce("last_step", F.lit(0)) - resume_step).alias("steps_lost"),
    )


def compare_settings(
    log: DataFrame, configs: DataFrame, settings: list[str]
) -> DataFrame:
    """Summarize runs with a finite best score in every fold, grouped by the ``settings`` columns."""
    runs = (
        summarize_planned_folds(log, configs)
        .filter(is_finite("best_score"))
        .groupBy("run_id", *settings)
        .agg(
            F.avg("best_score").alias("score"),
            (F.count("*") == F.max("n_folds")).alias("whole"),
        )
        .filter("whole")
    )
    return runs.groupBy(*settings).agg(
        F.count("*").alias("n_runs"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.min(F.struct(-comparable("score"), "run_id"))["run_id"].alias("best_run_id"),
    )
