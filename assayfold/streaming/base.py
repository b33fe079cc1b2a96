"""Base classes for streaming jobs: explicit source schemas, checkpoints and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayfold.runtime import get_parallelism
from assayfold.sources.store import AppendOnlyTable, KeyedTable
from assayfold.sources.tables import SCHEMAS

# Late rows must never be dropped, so there is no watermark and state may outgrow memory.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that reads a directory of Parquet files with the schema of ``table``.

    Outputs and checkpoints are stored under ``out_dir``. Spark may replay the last batch after a
    restart. Outputs are keyed by batch id, so replays are idempotent.
    """

    table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self.out_dir = out_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's outputs, skipping any that are already committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results so far."""

    def start(
        self, input_dir: str, files_per_batch: int = 1000, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            input_dir
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.out_dir}/progress")
            .foreachBatch(self.store)
        )
        defaults = {
            **_STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
        }
        with _with_default_conf(self.spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str, files_per_batch: int = 1000) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch, availableNow=True).awaitTermination()


class AggregateStream(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a stored table."""

    keys: list[str]
    schema: str
    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.current = KeyedTable(spark, f"{out_dir}/current", self.schema, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.current.last_batch():
            rebuild_state(batch_df)
        else:
            self.current.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.current.read()


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate identical rows by ``keys``, regardless of how far apart they arrive.

    Spark's stateful deduplication doesn't pre-aggregate, so all duplicates of a hot key would go
    to one task. To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(key: pa.Array) -> pa.Array:
        return pa.array(~pa.RecordBatch.from_struct_array(key).to_pandas().duplicated())

    return stream_df.where(
        is_first_occurrence.asNondeterministic()(F.struct(*keys))
    ).dropDuplicates(keys)


def rebuild_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose outputs already exist so that Spark commits its state."""
    batch_df.write.format("noop").mode("append").save()


def append_all(
    batch_df: DataFrame, batch_id: int, outputs: Mapping[AppendOnlyTable, DataFrame]
) -> None:
    """Append a micro-batch's outputs to their tables, caching the batch to compute it only once."""
    batch_df.persist()
    try:
        if all(batch_id in table for table in outputs):
            rebuild_state(batch_df)
        for table, output_df in outputs.items():
            table.append(batch_id, output_df)
    finally:
        batch_df.unpersist()


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
