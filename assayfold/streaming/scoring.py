"""Streaming jobs that score candidates and combine fold predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.functions.units import to_ic50_nm
from assayfold.operators.ensembles import CANDIDATE_KEYS, latest_prediction
from assayfold.operators.scoring import Ensemble, with_scores
from assayfold.runtime import get_parallelism
from assayfold.sources.store import AppendOnlyTable
from assayfold.streaming.base import AggregateStream, StreamJob


class CandidateScorer(StreamJob):
    """Appends the ensemble's predicted IC50 for each incoming candidate to ``scores``."""

    table = "candidates"

    def __init__(self, spark: SparkSession, out_dir: str, ensemble: Ensemble) -> None:
        super().__init__(spark, out_dir)
        self.ensemble = ensemble
        self.scores = AppendOnlyTable(
            spark,
            f"{out_dir}/scores",
            "cand_id bigint, ext_id string, received_at timestamp, status string, ic50_nm double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Repartition because a batch may be a single file, and inference costs far more than a shuffle.
        repartitioned_df = stream_df.repartition(get_parallelism(self.spark), "cand_id")
        status = F.when(F.isnull("pic50"), "invalid").otherwise("scored")
        scored_df = with_scores(repartitioned_df, self.ensemble).withColumn(
            "status", status
        )
        return scored_df.select(self.scores.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.scores.read()


class FoldCombiner(AggregateStream):
    """Emits a candidate's IC50 once predictions from folds 1 to ``n_folds`` have all arrived.

    The state holds the latest prediction for each fold, so a retry updates the emitted row.
    """

    table = "fold_predictions"
    keys = CANDIDATE_KEYS
    schema = "run_id bigint, cand_id bigint, pic50 double, ic50_nm double, scored_at timestamp"

    def __init__(self, spark: SparkSession, out_dir: str, n_folds: int = 5) -> None:
        super().__init__(spark, out_dir)
        self.n_folds = n_folds

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fold_preds = [
            latest_prediction(F.col("fold") == fold)
            for fold in range(1, self.n_folds + 1)
        ]
        candidates_df = stream_df.groupBy(*CANDIDATE_KEYS).agg(
            (sum(pred["pred"] for pred in fold_preds) / self.n_folds).alias("pic50"),
            F.array_max(F.array(*(pred["scored_at"] for pred in fold_preds))).alias(
                "scored_at"
            ),
        )
        return candidates_df.filter(F.isnotnull("pic50")).withColumn(
            "ic50_nm", to_ic50_nm(F.col("pic50"))
        )
