"""Test numeric parsing, missing-value markers and unit conversions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from assayfold.functions.cells import is_finite, is_missing, parse_number
from assayfold.functions.units import to_ic50_nm, to_pic50


def apply_to_values(spark, function, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_accepts_only_decimals_and_infinities(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {"7": 7, "7.": 7, ".5": 0.5, "1E+1": 10, " 7.5\t": 7.5, "1e999": math.inf}
    valid |= {"inf": math.inf, " -INFINITY ": -math.inf, "\t+Inf": math.inf}
    invalid = [
        "NaN",
        "8d",
        "1f",
        "1_0",
        "7,5",
        ">10",
        "0x1p3",
        "",
        " ",
        ".",
        "7\n",
        "−7",
        "٧",
        None,
    ]
    assert apply_to_values(spark, parse_number, valid, "string") == list(valid.values())
    assert set(apply_to_values(spark, parse_number, invalid, "string")) == {None}


def test_missing_markers_match_exactly(spark):
    assert all(
        apply_to_values(
            spark, is_missing, [None, "", "NA", "#N/A N/A", "-1.#QNAN"], "string"
        )
    )
    assert not any(
        apply_to_values(spark, is_missing, [" ", "na", " NA", "NONE", "0"], "string")
    )


def test_is_finite_never_returns_null(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert apply_to_values(spark, is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_unit_conversions_handle_extreme_values(spark):
    concentrations = [1.0, 1000.0, 0.1, 0.0, -5.0, math.inf, None]
    assert apply_to_values(spark, to_pic50, concentrations, "double") == [
        9,
        6,
        10,
        19,
        19,
        -math.inf,
        None,
    ]
    potencies = [7.0, -400.0, math.inf, None]
    assert apply_to_values(spark, to_ic50_nm, potencies, "double") == [
        100,
        math.inf,
        0,
        None,
    ]


def test_unit_conversions_round_trip(spark):
    values = [1.7**power for power in range(-40, 40)]
    actual = apply_to_values(
        spark, lambda value: to_ic50_nm(to_pic50(value)), values, "double"
    )
    assert actual == pytest.approx(values, rel=1e-12)
