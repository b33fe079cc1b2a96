"""Tree aggregation of a DataFrame into a fixed-size summary, such as moments or averaged weights."""

from __future__ import annotations

import functools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Summary = TypeVar("Summary")

# Limits on the number and total size of the summaries that one process merges at a time.
MAX_FAN_IN = 64
MAX_MERGED_BYTES = 256 * 2**20

_PARTIAL_SUMMARY_SCHEMA = "part int, summary binary"


def compute_fan_in(n_doubles: int) -> int:
    """Return how many summaries one process may merge, given the number of doubles in each."""
    return max(2, min(MAX_FAN_IN, MAX_MERGED_BYTES // (8 * n_doubles)))


def reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Summary],
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int,
) -> Summary:
    """Summarise each partition in its task, then tree-reduce the results in a deterministic order.

    Summaries consist of built-in containers and NumPy arrays. The driver collects at most ``fan_in``.
    """

    def merge_in_order(partials: Iterable[tuple[int, bytes]]) -> Summary:
        return functools.reduce(
            merge, (pickle.loads(summary) for _, summary in sorted(partials))
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _part(TaskContext.get().partitionId(), summarize(batches))

    def merge_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        merged = merge_in_order(
            zip(group["part"].to_pylist(), group["summary"].to_pylist())
        )
        return pa.Table.from_batches([_part(key[0].as_py(), merged)])

    partials_df = df.mapInArrow(summarize_partition, _PARTIAL_SUMMARY_SCHEMA)
    n_partials = df.rdd.getNumPartitions()
    while n_partials > fan_in:
        partials_df = partials_df.groupBy(F.floor(F.col("part") / fan_in)).applyInArrow(
            merge_group, _PARTIAL_SUMMARY_SCHEMA
        )
        n_partials = math.ceil(n_partials / fan_in)
    return merge_in_order(partials_df.collect())


def _part(index: int, summary: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": pa.array([index], pa.int32()), "summary": [pickle.dumps(summary)]}
    )
