"""CSV readers for training and test sets, and CSV writers for job reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.sources.csv_records import read_records, split_cells, unquote
from assayfold.sources.files import SharedPath
from assayfold.sources.tables import require_columns

# Header names of input and output files. They must match exactly, including case and whitespace.
SMILES_HEADER = "Smiles"
PIC50_HEADER = "pIC50"
IC50_HEADER = "ic50_nM"
ID_HEADER = "ID"
SUBMISSION_HEADER = "ASK1_IC50_nM"
TRUE_HEADER = "pIC50_true"
OOF_HEADER = "pIC50_oof"

# Escape quotes by doubling them and preserve whitespace, as in RFC 4180.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, position_column: str | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into string columns.

    Empty or missing cells are null, but a quoted empty cell is an empty string. Duplicate column
    names resolve to the first occurrence. If set, ``position_column`` names an added column that
    orders the rows by file path and line.
    """
    header, records = read_records(spark, path)
    parsed_records = records.select(
        "position", split_cells(F.col("record")).alias("cells")
    )
    raw_cells = (F.get("cells", index) for index in range(len(header)))
    columns = [F.when(cell != "", unquote(cell)) for cell in raw_cells]
    if position_column:
        header, columns = [position_column, *header], [F.col("position"), *columns]
    return parsed_records.select(columns).toDF(*_deduplicate_column_names(header))


def read_assay_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw measurements into the columns ``smiles`` and either ``pic50`` or ``ic50_nm``."""
    raw_df = read_csv(spark, path)
    require_columns(raw_df, SMILES_HEADER)
    for header, column in ((PIC50_HEADER, "pic50"), (IC50_HEADER, "ic50_nm")):
        if header in raw_df.columns:
            return raw_df.select(
                F.col(SMILES_HEADER).alias("smiles"), F.col(header).alias(column)
            )
    raise ValueError(
        f"{path} has no activity column, neither {PIC50_HEADER} nor {IC50_HEADER}"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV part files, each with a header.

    Sorted input stays sorted when the part files are read in name order.
    """
    writer = df.write.options(header=True, **_CSV_OPTIONS)
    SharedPath(df.sparkSession, path).publish(
        lambda staging_path: writer.csv(str(staging_path))
    )


def write_csv_per_key(df: DataFrame, keys_df: DataFrame, path: str) -> None:
    """Write CSV like :func:`write_csv`, partitioned by the single column of ``keys_df``.

    Keys without matching rows get a header-only partition.
    """
    (partition_key,) = keys_df.columns
    header_literals = [
        F.lit(name).alias(name) for name in df.drop(partition_key).columns
    ]
    header_only_df = keys_df.join(
        df.select(partition_key).distinct(), partition_key, "left_anti"
    ).select(partition_key, *header_literals)

    def write_partitions(staging_path: SharedPath) -> None:
        for output_df, include_header in ((df, True), (header_only_df, False)):
            output_df.write.partitionBy(partition_key).options(
                header=include_header, **_CSV_OPTIONS
            ).csv(str(staging_path), "append")

    SharedPath(df.sparkSession, path).publish(write_partitions)


def submission_columns() -> list[Column]:
    """Return ``ext_id`` and ``ic50_nm`` aliased to their submission headers."""
    return [F.col("ext_id").alias(ID_HEADER), F.col("ic50_nm").alias(SUBMISSION_HEADER)]


def out_of_fold_columns() -> list[Column]:
    """Return ``smiles``, ``pic50_true`` and ``pic50_oof`` aliased to their report headers."""
    return [
        F.col("smiles").alias(SMILES_HEADER),
        F.col("pic50_true").alias(TRUE_HEADER),
        F.col("pic50_oof").alias(OOF_HEADER),
    ]


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Replace empty and duplicate column names with ``_c<index>``, ignoring case as Spark does."""
    preferred_names = {SMILES_HEADER, PIC50_HEADER, IC50_HEADER, ID_HEADER}
    index_by_name: dict[str, int] = {}
    for index in sorted(
        range(len(header)), key=lambda index: header[index] not in preferred_names
    ):
        index_by_name.setdefault(header[index].lower(), index)
    return [
        name if name and index_by_name[name.lower()] == index else f"_c{index}"
        for index, name in enumerate(header)
    ]
