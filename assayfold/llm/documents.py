"""Helpers for joining operator results back to their source documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Mark narrow per-document results as the build side of a shuffle hash join.

    This avoids broadcasting results, which grow with the corpus, and sorting the document texts.
    """
    return results.hint("shuffle_hash")


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``derive_columns``.

    The callback receives the matching row as a struct, or null if unmatched. The join is null-safe.
    """
    result_col = unique_column_name(docs, "finding")
    result_structs = hint_shuffle_hash(results.select(F.struct("*").alias(result_col)))
    join_conditions = [F.col(key).eqNullSafe(F.col(result_col)[key]) for key in keys]
    return (
        docs.join(result_structs, join_conditions, "left")
        .withColumns(derive_columns(F.col(result_col)))
        .drop(result_col)
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``. Rows with a null id are always kept."""
    id_col = unique_column_name(docs, "unwanted")
    excluded_ids = hint_shuffle_hash(excluded.select(F.col("doc_id").alias(id_col)))
    return docs.join(excluded_ids, F.col("doc_id") == F.col(id_col), "left_anti")


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return df.select(column).schema[0].dataType.simpleString()
