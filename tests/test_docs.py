"""Test that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from dataclasses import fields
from pathlib import Path

from assayfold.cli import STREAMS
from assayfold.plans.catalog import discover_queries
from assayfold.sources.configs import ScoreConfig, TrainConfig
from assayfold.sources.tables import SCHEMAS

ROOT = Path(__file__).parents[1]


def read_first_column(doc_path: str) -> set[str]:
    """Return the backticked names in the first column of a Markdown file's tables."""
    cells = re.findall(
        r"^\| ([^|]*)\|", (ROOT / doc_path).read_text("utf-8"), re.MULTILINE
    )
    return set(re.findall(r"`(\w+)`", "".join(cells)))


def test_every_query_and_stream_is_documented():
    assert read_first_column("docs/queries.md") == {*discover_queries(), *STREAMS}


def test_every_table_is_documented():
    assert read_first_column("docs/tables.md") == set(SCHEMAS)


def test_every_config_key_is_documented():
    config_keys = {
        field.name for cls in (TrainConfig, ScoreConfig) for field in fields(cls)
    }
    assert config_keys <= read_first_column("README.md")
