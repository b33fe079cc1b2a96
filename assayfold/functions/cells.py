"""Column expressions for cleaning raw strings: missing values, numeric parsing and finiteness."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in spreadsheet and DataFrame exports.
MISSING_VALUE_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A decimal number or infinity, optionally surrounded by spaces or tabs.
_DECIMAL_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"[ \t]*[+-]?(?:{_DECIMAL_PATTERN}|(?i:inf(?:inity)?))[ \t]*"

# Grouping key for rows with no lab, series, deck or scaffold.
NULL_GROUP = "NONE"

# Round labels and scores before comparing them, so floating-point summation order can't break ties.
COMPARISON_DECIMALS = 9


def is_missing(cell: Column) -> Column:
    """Return whether a cell is null or a missing-value marker; whitespace alone is not missing."""
    return cell.isNull() | cell.isin(*MISSING_VALUE_MARKERS)


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~is_missing(cell), cell)


def parse_number(cell: Column) -> Column:
    """Parse a cell as a double, returning null (never NaN) for invalid input.

    The regex check is needed because a cast alone also accepts ``8d``, ``0x1p3`` and ``NaN``.
    """
    return F.when(cell.rlike(rf"\A{NUMBER_PATTERN}\z"), cell.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return whether a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, else null."""
    return F.when(is_finite(value), value)


def comparable(value: Column | str) -> Column:
    """Round a label or score to the precision used for comparisons."""
    return F.round(value, COMPARISON_DECIMALS)


def fill_null_group(column: str) -> Column:
    """Replace nulls in a grouping column with ``NONE``, preserving the column name."""
    return F.coalesce(column, F.lit(NULL_GROUP)).alias(column)
