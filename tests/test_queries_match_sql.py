"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.support import assert_rows_equal, run_reference_sql

MODULES = (
    "curation",
    "uploads",
    "splits",
    "evaluation",
    "runs",
    "scoring",
    "ensembles",
    "heads",
)


def iter_queries_with_sql():
    for module_name in MODULES:
        query_module = importlib.import_module(f"assayfold.plans.{module_name}")
        sql_statements = vars(
            importlib.import_module(f"assayfold.plans.{module_name}_sql")
        )
        for name, query in vars(query_module).items():
            if (
                callable(query)
                and not name.startswith("_")
                and name.upper() in sql_statements
            ):
                yield pytest.param(query, sql_statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_sql(spark, data_dir, query, sql):
    expected = run_reference_sql(data_dir, sql)
    assert expected
    assert_rows_equal(query(spark, data_dir), expected)
