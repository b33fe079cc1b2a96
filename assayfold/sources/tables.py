"""The standard Parquet tables and their declared schemas."""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayfold.sources.files import SharedPath

SCHEMAS = {
    "assays": (
        "assay_id bigint, smiles string, pic50 string, ic50_nm string, lab string, "
        "measured_at timestamp, loaded_at timestamp, note string"
    ),
    "csv_files": (
        "file_id bigint, kind string, file_name string, csv_text string, uploaded_at timestamp"
    ),
    "molecules": (
        "mol_id bigint, smiles string, pic50 double, series string, fold int, "
        "embedding array<float>"
    ),
    "candidates": (
        "cand_id bigint, ext_id string, smiles string, deck string, received_at timestamp"
    ),
    "run_configs": "run_id bigint, job string, yaml_text string, submitted_at timestamp",
    "train_log": (
        "run_id bigint, fold int, seq bigint, global_step bigint, epoch double, loss double, "
        "learning_rate double, eval_score double, ckpt_path string, train_runtime double, "
        "logged_at timestamp"
    ),
    "val_predictions": (
        "run_id bigint, fold int, epoch int, mol_id bigint, pic50_true double, "
        "logits array<float>, written_at timestamp"
    ),
    "fold_predictions": "run_id bigint, cand_id bigint, fold int, pred float, scored_at timestamp",
    "vocab": "token string, token_id bigint",
    "checkpoints": (
        "ckpt_path string, bias double, head array<double>, "
        "token_vectors array<struct<token: string, vec: array<double>>>"
    ),
    "manifests": "manifest_path string, json_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_table(path: str) -> bool:
    """Return whether an input path is Parquet rather than CSV, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_records(path: SharedPath, records: list[dict], table_name: str) -> None:
    """Write a few records of a standard table to a new Parquet file without running a Spark job."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(records, schema), buffer)
    path.publish(lambda staging_path: staging_path.write_bytes(buffer.getvalue()))


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` if any required column is missing. Matching is case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"missing column {', '.join(missing)}; found {', '.join(df.columns)}"
        )
