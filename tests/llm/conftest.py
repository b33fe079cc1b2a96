"""Use fewer shuffle partitions, since these jobs consist of many small stages."""

from __future__ import annotations

from collections.abc import Callable

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure: Callable[[dict[str, object]], None]) -> None:
    configure({"spark.sql.shuffle.partitions": 3})
