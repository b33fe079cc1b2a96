"""Parsing and validation of uploaded CSV files, each stored as one string with its own header.

A malformed file gets a status instead of raising an error, so it never blocks other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import null_if_missing, parse_number
from assayfold.functions.units import to_pic50
from assayfold.runtime import filter_without_pushdown, get_parallelism
from assayfold.sources.csv_files import (
    IC50_HEADER,
    ID_HEADER,
    PIC50_HEADER,
    SMILES_HEADER,
)
from assayfold.sources.csv_records import CELL_PATTERN, split_cells, unquote

# A record is a non-empty list of cells.
_RECORD_PATTERN = (
    rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({CELL_PATTERN}(?:,{CELL_PATTERN})*+)"
)

_RECORDS_PER_CHUNK = 1024


def with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's parsed ``header``, detected ``activity_column`` and validation ``status``."""
    raw_header = F.col("header")
    column_names = F.when(raw_header == "", F.array()).otherwise(
        F.transform(split_cells(raw_header), unquote)
    )
    raw_header_df = files_df.withColumn(
        "header", F.regexp_extract("csv_text", _RECORD_PATTERN, 1)
    )
    parsed_df = raw_header_df.withColumn("header", column_names)
    activity_col = F.when(_header_contains(PIC50_HEADER), PIC50_HEADER).when(
        _header_contains(IC50_HEADER), IC50_HEADER
    )
    status = (
        F.when(F.size("header") == 0, "empty")
        .when(~_header_contains(SMILES_HEADER), "no_smiles")
        .when((F.col("kind") == "train") & activity_col.isNull(), "no_activity")
        .otherwise("ok")
    )
    return parsed_df.withColumns({"status": status, "activity_column": activity_col})


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each file's status, header metadata, column count and record count."""
    return with_header(files_df).select(
        "file_id",
        "status",
        "activity_column",
        _header_contains(ID_HEADER).alias("has_id"),
        F.size("header").alias("n_columns"),
        F.greatest(F.size(_extract_records()) - 1, F.lit(0))
        .cast("bigint")
        .alias("n_records"),
    )


def get_rejected_files(files_df: DataFrame, kind: str) -> DataFrame:
    """Return the files of ``kind`` that lack a required column, adding only a ``reason``."""
    validated_df = with_header(files_df.filter(F.col("kind") == kind))
    rejected_df = filter_without_pushdown(validated_df, F.col("status") != "ok")
    return rejected_df.select(*files_df.columns, F.col("status").alias("reason"))


def get_accepted_files(files_df: DataFrame, kind: str) -> DataFrame:
    """Return the files of ``kind`` that have the required columns, with their ``header``."""
    return filter_without_pushdown(
        with_header(files_df.filter(F.col("kind") == kind)), F.col("status") == "ok"
    )


def parse_labelled_records(files_df: DataFrame) -> DataFrame:
    """Parse valid training files into records with pIC50 as ``label``.

    All records in a file use the same activity column; missing values never fall back to the other.
    """
    activity_col = F.col("activity_column")
    activity_value = F.col("label")
    records_df = _parse_data_records(
        files_df, "train", smiles=F.lit(SMILES_HEADER), label=activity_col
    )
    label = F.when(activity_col == PIC50_HEADER, activity_value).otherwise(
        to_pic50(activity_value)
    )
    return records_df.withColumn("label", parse_number(F.col("label"))).select(
        "file_id",
        "row_no",
        null_if_missing(F.col("smiles")).alias("smiles"),
        "activity_column",
        label.alias("label"),
    )


def parse_unlabelled_records(files_df: DataFrame) -> DataFrame:
    """Parse valid test files into records, using row numbers as ids if there is no ID column."""
    records_df = _parse_data_records(
        files_df, "test", smiles=F.lit(SMILES_HEADER), ext_id=F.lit(ID_HEADER)
    )
    id_generated = F.col("ext_id_at") < 0
    source_id = null_if_missing(F.col("ext_id"))
    ext_id = F.when(id_generated, F.col("row_no").cast("string")).otherwise(source_id)
    return records_df.select(
        "file_id",
        "row_no",
        ext_id.alias("ext_id"),
        id_generated.alias("id_generated"),
        null_if_missing(F.col("smiles")).alias("smiles"),
    )


def repartition_records(records_df: DataFrame) -> DataFrame:
    """Repartition by chunks of consecutive records to avoid skew from large files."""
    chunk_id = F.floor(F.col("row_no") / _RECORDS_PER_CHUNK)
    return records_df.repartition(
        get_parallelism(records_df.sparkSession), "file_id", chunk_id
    )


def _parse_data_records(files_df: DataFrame, kind: str, **headers: Column) -> DataFrame:
    """Return one row per data record with each requested column's value and index (-1 if absent)."""
    accepted_df = get_accepted_files(files_df, kind)
    column_indices = {
        f"{name}_at": (F.array_position("header", header) - 1).cast("int")
        for name, header in headers.items()
    }
    records_df = accepted_df.withColumns(column_indices).select(
        "file_id",
        "activity_column",
        *column_indices,
        F.posexplode(_extract_records()).alias("index", "record"),
    )
    return (
        records_df.filter(F.col("index") > 0)
        .withColumn("row_no", F.col("index").cast("bigint") - 1)
        .withColumn("cells", split_cells(F.col("record")))
        .withColumns({name: unquote(F.get("cells", f"{name}_at")) for name in headers})
    )


def _header_contains(name: str) -> Column:
    return F.array_position("header", name) > 0


def _extract_records() -> Column:
    return F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 1)
