"""Queries that assess the reliability of cross-validation scores."""

from __future__ import annotations

import functools
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.jobs.score import run_scoring
from assayfold.jobs.train import split_compounds, train_on_structures
from assayfold.operators import releases
from assayfold.operators.curation import compound_medians, with_label
from assayfold.operators.folds import build_alternative_splits
from assayfold.operators.metrics import METRICS, evaluate
from assayfold.operators.ordering import with_row_number
from assayfold.operators.release_ranking import rank_releases
from assayfold.operators.scoring import Ensemble
from assayfold.operators.structure_reports import filter_unseen_compounds
from assayfold.plans.scoring import BULK_BATCH_SIZE, build_table_registry
from assayfold.runtime import new_shared_path, create_small_dataframe, spread
from assayfold.sources.configs import ScoreConfig, TrainConfig
from assayfold.sources.csv_files import write_csv
from assayfold.sources.manifests import FileRegistry
from assayfold.sources.tables import read_table
from assayfold.training.examples import TrainingSet

DEFAULT_CUT_OFF = datetime(2025, 4, 1, tzinfo=UTC)

_METRIC_COLUMNS = ", ".join(f"{name} double" for name in METRICS)


def _build_train_config(
    data_dir: str, table_name: str, output_root: str
) -> TrainConfig:
    path = f"{data_dir}/{table_name}.parquet"
    return TrainConfig(
        dataset_path=path, output_root=output_root, eval_batch_size=BULK_BATCH_SIZE
    )


def _with_prediction_and_label(rows: DataFrame, prediction: str) -> DataFrame:
    return rows.withColumns(
        {"prediction": F.col(prediction), "label": F.col("pic50_true")}
    )


def release_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every valid ensemble in the registry by its performance on the curated assays."""
    registry = build_table_registry(spark, data_dir)
    checked_manifests = releases.check_manifests(
        registry.manifest_table, registry.checkpoint_table
    )
    compounds = compound_medians(with_label(read_table(spark, data_dir, "assays")))
    return rank_releases(compounds, checked_manifests, registry, BULK_BATCH_SIZE)


def split_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate one model on random, series and scaffold folds to measure data leakage.

    ``score_gap`` is a split's score minus that of the scaffold split, which has the least leakage.
    """
    out_dir = out_dir or new_shared_path(spark, "splits")
    vocab = read_table(spark, data_dir, "vocab")
    molecules = spread(read_table(spark, data_dir, "molecules"))
    oof_dfs = []
    for split_name, split_df in build_alternative_splits(
        molecules, TrainConfig.n_folds, TrainConfig.seed
    ).items():
        training_set = TrainingSet.of(
            split_df.withColumnsRenamed({"structure": "input", "pic50": "label"})
        )
        run = train_on_structures(
            training_set,
            _build_train_config(data_dir, "molecules", f"{out_dir}/{split_name}"),
            vocab,
        )
        oof_dfs.append(run.out_of_fold.withColumn("split", F.lit(split_name)))
    predictions = functools.reduce(DataFrame.unionByName, oof_dfs)

    split_metrics = evaluate(
        _with_prediction_and_label(predictions, "pic50_oof"), ["split"]
    ).collect()
    scaffold_score = next(
        row.score for row in split_metrics if row["split"] == "scaffold"
    )
    comparison = create_small_dataframe(
        spark,
        [
            row.asDict() | {"score_gap": row.score - scaffold_score}
            for row in split_metrics
        ],
        f"split string, {_METRIC_COLUMNS}, score_gap double",
    )
    write_csv(comparison.coalesce(1), f"{out_dir}/comparison.csv")
    scores = comparison.select(
        "split", F.col("score").alias("split_score"), "score_gap"
    )
    columns = ["split", "mol_id", "group_id", "fold", "pic50_true", "pic50_oof"]
    return predictions.select(columns).join(F.broadcast(scores), "split")


def time_split_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Train on the assays loaded before ``cut_off`` and predict the compounds first seen later."""
    out_dir = out_dir or new_shared_path(spark, "backtest")
    assays = read_table(spark, data_dir, "assays")
    config = _build_train_config(data_dir, "assays", out_dir)
    is_before_cut_off = F.col("loaded_at") < cut_off
    training_set = split_compounds(assays.filter(is_before_cut_off), config)
    run = train_on_structures(
        training_set, config, read_table(spark, data_dir, "vocab")
    )

    later_compounds = compound_medians(with_label(assays.filter(~is_before_cut_off)))
    unseen_compounds = with_row_number(
        filter_unseen_compounds(later_compounds, training_set.rows), "smiles", "row_no"
    )
    test_path = f"{out_dir}/new_compounds.parquet"
    unseen_compounds.orderBy("row_no").select("smiles").write.parquet(test_path)
    score_config = ScoreConfig(
        manifest_path=run.manifest_path,
        test_csv_path=test_path,
        eval_batch_size=BULK_BATCH_SIZE,
    )
    predictions = run_scoring(spark, score_config).rows.select(
        F.col("ext_id").cast("bigint").alias("row_no"),
        F.col("pic50").alias("pic50_pred"),
        "ic50_nm",
    )
    test_results = unseen_compounds.withColumnRenamed("pic50", "pic50_true").join(
        predictions, "row_no"
    )

    combined_results = (
        _with_prediction_and_label(test_results, "pic50_pred")
        .withColumn("rows", F.lit("new_compounds"))
        .unionByName(
            _with_prediction_and_label(run.out_of_fold, "pic50_oof").withColumn(
                "rows", F.lit("out_of_fold")
            ),
            allowMissingColumns=True,
        )
    )
    metrics = evaluate(combined_results, ["rows"]).select("rows", "n_rows", *METRICS)
    write_csv(metrics.coalesce(1), f"{out_dir}/backtest_metrics.csv")

    ensemble = Ensemble.load(
        FileRegistry(spark), run.manifest_path, batch_size=BULK_BATCH_SIZE
    )
    return test_results.withColumn(
        "fold_preds", ensemble.fold_predictions("smiles")
    ).select(
        "smiles",
        "row_no",
        "new_scaffold",
        "pic50_true",
        "fold_preds",
        "pic50_pred",
        "ic50_nm",
    )
