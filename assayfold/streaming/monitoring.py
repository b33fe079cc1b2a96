"""Streaming jobs that monitor the logs and validation outputs of active training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import is_finite
from assayfold.operators.evaluation import EPOCH_KEYS, FOLD_KEYS, outputs
from assayfold.operators.metrics import evaluate
from assayfold.operators.train_logs import best_evaluation
from assayfold.streaming.base import AggregateStream, deduplicate_stream


class FoldProgressStream(AggregateStream):
    """Tracks each fold's best checkpoint and training progress."""

    table = "train_log"
    keys = FOLD_KEYS
    schema = (
        "run_id bigint, fold int, n_evals bigint, best_seq bigint, best_score double, "
        "ckpt_path string, last_step bigint, finished boolean"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Only evaluation rows are counted, so only they need deduplication state.
        evals_df = deduplicate_stream(
            stream_df.filter(F.isnotnull("eval_score")), [*FOLD_KEYS, "seq"]
        )
        log_df = evals_df.union(stream_df.filter(F.isnull("eval_score")))
        best_eval = best_evaluation()
        return log_df.groupBy(*FOLD_KEYS).agg(
            F.count("eval_score").alias("n_evals"),
            best_eval["seq"].alias("best_seq"),
            best_eval["eval_score"].alias("best_score"),
            best_eval["ckpt_path"].alias("ckpt_path"),
            F.max("global_step").alias("last_step"),
            F.bool_or(F.isnotnull("train_runtime")).alias("finished"),
        )


class EpochMetricsStream(AggregateStream):
    """Updates each epoch's validation metrics from statistical moments held in streaming state."""

    table = "val_predictions"
    keys = EPOCH_KEYS
    schema = (
        "run_id bigint, fold int, epoch int, n_rows bigint, n_skipped bigint, score double, "
        "rmse double, mae double"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_valid = F.isnotnull("label") & is_finite("prediction")
        predictions_df = deduplicate_stream(
            outputs(stream_df), [*EPOCH_KEYS, "mol_id"]
        ).withColumns(
            {name: F.when(is_valid, F.col(name)) for name in ("prediction", "label")}
        )
        return evaluate(
            predictions_df, EPOCH_KEYS, F.count_if(F.isnull("label")).alias("n_skipped")
        )
