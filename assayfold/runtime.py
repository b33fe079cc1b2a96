"""Spark runtime utilities: shared storage, parallelism and size limit checks."""

from __future__ import annotations

import json
import pickle
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayfold.sources.files import SharedPath

MAX_GROUP_ROWS = "spark.assayfold.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Upper bound on any per-fold collection held in a single row or process.
MAX_FOLDS = 1000

# Limit on the combined size of a job's models, since every Python worker holds them in memory.
MAX_BROADCAST_BYTES = 256 * 2**20

Value = TypeVar("Value")

_temp_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "short_lived", default=None
)


def check_broadcast_size(n_bytes: int, description: str) -> None:
    """Raise ``ValueError`` if ``n_bytes`` exceeds the broadcast size limit."""
    if n_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{description} take {n_bytes} bytes, over {MAX_BROADCAST_BYTES}"
        )


class BoundedBroadcast(Generic[Value]):
    """A size-checked broadcast variable, sent once per executor."""

    def __init__(self, value: Value, description: str) -> None:
        payload = cloudpickle.dumps(value)
        check_broadcast_size(len(payload), description)
        self._payload = SparkSession.active().sparkContext.broadcast(payload)

    @cached_property
    def value(self) -> Value:
        """The broadcast value, deserialised once per task."""
        return pickle.loads(self._payload.value)

    def __enter__(self) -> BoundedBroadcast[Value]:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._payload.destroy()


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assayfold-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once into a shared Parquet table that is deleted on application exit.

    Unlike a cache, the table survives executor loss and supports column pruning on read.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, name)
    rows.write.parquet(path)
    if (table_paths := _temp_paths.get()) is None:
        SharedPath(spark, path).delete_on_exit()
    else:
        table_paths.append(SharedPath(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables created by :func:`materialize` inside the block when the block exits.

    Use this for steps that repeat indefinitely, such as streaming micro-batches.
    """
    table_paths: list[SharedPath] = []
    token = _temp_paths.set(table_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in table_paths:
            path.delete()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work: one per core, or more if configured.

    On a cluster, executors may not have started yet, so Spark's default shuffle partition count
    also acts as a lower bound.
    """
    key = "spark.sql.shuffle.partitions"
    min_partitions = (
        spark.conf.get(key, "1") if _is_local(spark) else spark.conf.get(key)
    )
    return max(spark.sparkContext.defaultParallelism, int(min_partitions))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows or distinct values per group that one task processes."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores.

    Larger scans are returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while preventing predicate pushdown.

    Spark pushes an ordinary filter towards the scan and inlines the columns it uses. That hurts
    an expensive predicate that should run once per group after an aggregation, or on all cores
    after :func:`spread`. Exploding a one-element or null array drops the same rows and is not
    pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(0))))
    ).drop("_kept")


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def constant(value: Any, data_type: str) -> Column:
    """Return a list or dict as one literal, rather than as one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
