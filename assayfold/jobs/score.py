"""Batch scoring job that builds a submission from a manifest and a candidate CSV."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.models.loading import load_model
from assayfold.operators.curation import KeyFunction, load_canonicalizer
from assayfold.operators.ordering import with_row_number
from assayfold.operators.scoring import Ensemble, ModelLoader, with_compound_scores
from assayfold.runtime import materialize, spread
from assayfold.sources.configs import ScoreConfig
from assayfold.sources.csv_files import (
    ID_HEADER,
    SMILES_HEADER,
    read_csv,
    submission_columns,
    write_csv,
)
from assayfold.sources.files import SharedPath
from assayfold.sources.manifests import (
    DEFAULT_SUBMISSION_NAME,
    FileRegistry,
    ModelRegistry,
)
from assayfold.sources.tables import is_table, require_columns

_FILE_ORDER_COL = "_file_order"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Submission:
    """A submission's output path, its rows with all columns, and the number of unscored rows."""

    path: str
    rows: DataFrame
    n_unscored: int


def run_scoring(
    spark: SparkSession,
    config: ScoreConfig,
    registry: ModelRegistry | None = None,
    loader: ModelLoader = load_model,
) -> Submission:
    """Score the configured input and write the submission to the manifest's directory.

    The manifest and its checkpoints are validated before any data is read. All rows are preserved;
    those without a valid structure get a null score.
    """
    registry = registry or FileRegistry(spark)
    ensemble = Ensemble.load(
        registry, config.manifest_path, loader, config.eval_batch_size
    )
    train_canonicalizer = ensemble.manifest.canonicalizer
    if train_canonicalizer not in (None, config.canonicalizer):
        raise ValueError(
            f"the config must set the canonicalizer of the training, {train_canonicalizer}"
        )
    name = (
        config.submission_name
        or ensemble.manifest.submission_name
        or DEFAULT_SUBMISSION_NAME
    )
    path = registry.beside(config.manifest_path, name)
    canonicalizer = (
        load_canonicalizer(config.canonicalizer) if config.canonicalizer else None
    )
    return score_candidates(
        _read_candidates(spark, config), "position", ensemble, path, canonicalizer
    )


def score_candidates(
    candidates_df: DataFrame,
    order_col: str,
    ensemble: Ensemble,
    path: str,
    canonicalizer: KeyFunction | None = None,
) -> Submission:
    """Score each candidate's canonical SMILES and write a submission keyed by ``ext_id``.

    The canonical SMILES is the minimum ``smiles`` per compound, after applying any ``canonicalizer``.
    """
    if SharedPath(candidates_df.sparkSession, path).exists():
        raise FileExistsError(f"{path} exists; choose another name for the submission")
    df = spread(candidates_df)
    if canonicalizer is not None:
        df = df.withColumn("smiles", canonicalizer(F.col("smiles")))
    return write_submission(with_compound_scores(df, ensemble), order_col, path)


def write_submission(scored_df: DataFrame, order_col: str, path: str) -> Submission:
    """Write ``ext_id`` and ``ic50_nm`` to CSV sorted by ``order_col``, computing scores once."""
    df = materialize(scored_df, "scores")
    write_csv(df.orderBy(order_col).select(submission_columns()), path)
    n_unscored = df.filter(F.isnull("ic50_nm")).count()
    log.info("wrote %s; %d rows have no valid structure and no score", path, n_unscored)
    return Submission(path, df, n_unscored)


def _read_candidates(spark: SparkSession, config: ScoreConfig) -> DataFrame:
    """Read the candidates as ``position``, ``smiles`` and ``ext_id`` columns.

    If the input has no ID column, zero-based IDs are generated in input order.
    """
    path = config.test_csv_path
    order_col = config.order_column
    if is_table(path):
        file_order = F.struct("_metadata.file_path", "_metadata.row_index")
        df = spark.read.parquet(path).withColumn(_FILE_ORDER_COL, file_order)
        smiles_col, id_col = "smiles", "ext_id"
        order_col = order_col or ("cand_id" if "cand_id" in df.columns else None)
    else:
        df = read_csv(spark, path, _FILE_ORDER_COL)
        smiles_col = SMILES_HEADER
        id_col = ID_HEADER
    require_columns(df, smiles_col, order_col or _FILE_ORDER_COL)
    position = df[order_col].cast("bigint") if order_col else df[_FILE_ORDER_COL]
    columns = [position.alias("position"), df[smiles_col].alias("smiles")]
    if id_col in df.columns:
        return df.select(*columns, df[id_col].alias("ext_id"))
    numbered_df = with_row_number(df.select(columns), "position", "row_no")
    row_no = F.col("row_no")
    return numbered_df.select(
        row_no.alias("position"), "smiles", row_no.cast("string").alias("ext_id")
    )
