"""Fault-tolerant Parquet tables that are written incrementally in batches.

Each batch is written to a staging directory and committed by renaming it to a path containing its
id. The rename both makes the batch visible and marks it complete, so writes are idempotent. As with
streaming checkpoints, this requires atomic directory renames and a single writer at a time.
"""

from __future__ import annotations

import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayfold.operators.joins import skew_safe_join
from assayfold.runtime import materialize, short_lived_tables, create_small_dataframe
from assayfold.sources.files import SharedPath

_BATCH_PREFIX = "batch="
_BUCKET_PREFIX = "bucket="
_SNAPSHOT_PREFIX = "snapshot-"


class _EmptyBatchError(Exception):
    """Raised to abort the commit when a staged batch has no rows."""


class AppendOnlyTable:
    """An append-only table, partitioned by ``batch`` id and readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def batches(self) -> list[str]:
        """Return the ids of the committed batches."""
        names = self.root.names()
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    def buckets(self, batch_id: int | str) -> list[int]:
        """List the non-empty buckets of a batch without scanning its data."""
        names = SharedPath(self.spark, self._folder(batch_id)).names()
        return [
            int(name.removeprefix(_BUCKET_PREFIX))
            for name in names
            if name.startswith(_BUCKET_PREFIX)
        ]

    def __contains__(self, batch_id: object) -> bool:
        return SharedPath(self.spark, self._folder(batch_id)).exists()

    def append(
        self, batch_id: int | str, df: DataFrame, bucket: Column | None = None
    ) -> None:
        """Append the table's columns from ``df`` as a batch, unless it is already committed.

        If ``bucket`` is given, the batch is partitioned by that expression.
        """
        if batch_id not in self:
            writer = df.select(self.columns).write
            if bucket is not None:
                bucketed_df = df.select(*self.columns, bucket.alias("bucket"))
                writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy(
                    "bucket"
                )
            batch_path = SharedPath(self.spark, self._folder(batch_id))
            batch_path.publish(lambda staging_path: writer.parquet(str(staging_path)))

    def extend(self, df: DataFrame) -> None:
        """Append ``df`` as the next batch unless it is empty, evaluating it only once."""
        observation = Observation()
        observed_df = df.select(self.columns).observe(
            observation, F.count("*").alias("n_rows")
        )

        def write_batch(staging_path: SharedPath) -> None:
            observed_df.write.parquet(str(staging_path))
            if observation.get["n_rows"] == 0:
                raise _EmptyBatchError

        with suppress(_EmptyBatchError):
            SharedPath(self.spark, self._folder(len(self.batches()))).publish(
                write_batch
            )

    def read(
        self, *batch_ids: int | str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all committed so far, optionally pruned to ``buckets``."""
        paths = [self._folder(batch_id) for batch_id in batch_ids or self.batches()]
        if buckets is not None:
            bucket_dirs = {f"{_BUCKET_PREFIX}{bucket}" for bucket in buckets}
            paths = [
                posixpath.join(batch_path, name)
                for batch_path in paths
                for name in bucket_dirs.intersection(
                    SharedPath(self.spark, batch_path).names()
                )
            ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folder(self, batch_id: object) -> str:
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"a batch id has only letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        return posixpath.join(str(self.root), f"{_BATCH_PREFIX}{batch_id}")


class KeyedTable:
    """A merge-on-read table with one current row per key and batch ids that increase from 0.

    An upsert writes only the changed rows. A full snapshot is written every ``snapshot_every``
    batches, and reads skip anything older. Cleanup of older batches is left to the storage
    retention policy. An optional ``bucket`` expression derived from the key enables bucket pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        snapshot_every: int = 32,
        bucket: Column | None = None,
    ) -> None:
        self.keys = keys
        self.bucket = bucket
        self.snapshot_every = snapshot_every
        self.changes = AppendOnlyTable(spark, path, f"{schema}, version bigint")

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        return max(map(_parse_version, self.changes.batches()), default=-1)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, unless the batch is already committed."""
        if batch_id > self.last_batch():
            self._write(str(batch_id), df)
            if len(self._live_batches()) > self.snapshot_every:
                self._write(f"{_SNAPSHOT_PREFIX}{batch_id}", self.read())

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the latest row for each key. Each live batch has at most one row per key."""
        live_batches = self._live_batches()
        df = self.changes.read(*live_batches, buckets=buckets)
        if len(live_batches) > 1:
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            )
            df = df.withColumn("_age", row_num).filter(F.col("_age") == 1)
        return df.drop("version", "_age")

    def _write(self, batch_name: str, df: DataFrame) -> None:
        version = F.lit(_parse_version(batch_name)).cast("bigint")
        self.changes.append(batch_name, df.withColumn("version", version), self.bucket)

    def _live_batches(self) -> list[str]:
        """Return the latest snapshot, if any, and the batches after it."""
        names = self.changes.batches()
        snapshots = [name for name in names if name.startswith(_SNAPSHOT_PREFIX)]
        if not snapshots:
            return names
        latest = max(snapshots, key=_parse_version)
        return [
            latest,
            *(name for name in names if _parse_version(name) > _parse_version(latest)),
        ]


class IncrementalAggregateTable(KeyedTable):
    """A table of incrementally maintained aggregates per key, such as sum, min and max.

    Each batch stores only its partial aggregates, without reading or rewriting earlier batches.
    Snapshots compact the partial aggregates, which bounds the number of rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        agg_exprs: list[Column],
        bucket: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, keys, bucket=bucket)
        self.totals = agg_exprs

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Aggregate ``df`` by key and append the result, unless the batch is already committed."""
        last_batch_id = self.last_batch()
        if batch_id > last_batch_id:
            # Write the snapshot first so that reads can always exclude the latest batch.
            if len(self._live_batches()) >= self.snapshot_every:
                self._write(f"{_SNAPSHOT_PREFIX}{last_batch_id}", self.read())
            self._write(str(batch_id), df)

    def read(
        self, buckets: Collection[int] | None = None, skip_last: bool = False
    ) -> DataFrame:
        """Return partial aggregates for the caller to merge, at most one per key and live batch."""
        live_batches = sorted(self._live_batches(), key=_parse_version)
        batch_names = live_batches[:-1] if skip_last else live_batches
        return self.changes.read(
            *batch_names, buckets=buckets if batch_names else []
        ).drop("version")

    def _write(self, batch_name: str, df: DataFrame) -> None:
        super()._write(batch_name, df.groupBy(*self.keys).agg(*self.totals))


class SummaryTable(ABC):
    """A table of summaries per ``key``, such as medians, updated by incremental loads of facts.

    A ledger records each load for deduplication and for recovery of interrupted merges. Summaries
    are hash-partitioned into ``n_buckets`` buckets, a count fixed at table creation. A load reads
    only the buckets containing its keys and writes only those keys.
    """

    key: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fact_schema: str,
        summary_schema: str,
        n_buckets: int,
    ) -> None:
        metadata_path = SharedPath(spark, f"{path}/_buckets")
        if not metadata_path.exists():
            metadata_path.publish(
                lambda staging_path: staging_path.write_text(str(n_buckets))
            )
        self.bucket = F.pmod(F.xxhash64(self.key), int(metadata_path.read_text()))
        self.ledger = AppendOnlyTable(spark, f"{path}/ledger", fact_schema)
        self.summaries = KeyedTable(
            spark, f"{path}/current", summary_schema, [self.key], bucket=self.bucket
        )

    @abstractmethod
    def updated(self, batch_id: int, facts_df: DataFrame) -> DataFrame:
        """Return the updated summaries for the keys affected by a ledger batch."""

    def read(self) -> DataFrame:
        """Return the summaries as of the last completed load."""
        return self.summaries.read()

    def unmerged(self, df: DataFrame, id_col: str) -> DataFrame:
        """Drop rows whose ``id_col`` value is already in the ledger."""
        if not self.ledger.batches():
            return df
        # Ids mostly increase over time, so a range filter lets Parquet skip most or all ledger data.
        # Observe the range during materialization so that the source is scanned only once.
        id_range = Observation()
        observed_df = df.observe(
            id_range, F.min(id_col).alias("min"), F.max(id_col).alias("max")
        )
        load_df = materialize(observed_df, "load")
        in_range = F.col(id_col).between(id_range.get["min"], id_range.get["max"])
        existing_df = self.ledger.read().select(id_col).filter(in_range)
        return (
            load_df
            if existing_df.isEmpty()
            else skew_safe_join(load_df, existing_df.distinct(), [id_col], "left_anti")
        )

    def read_buckets_of(self, facts_df: DataFrame) -> DataFrame:
        """Read the summaries from the buckets that the keys in ``facts_df`` hash to."""
        if self.summaries.last_batch() < 0:
            return self.summaries.read()
        buckets = [
            bucket for (bucket,) in facts_df.select(self.bucket).distinct().collect()
        ]
        return self.summaries.read(buckets)

    def touched(self, stored_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        """Return the rows of ``stored_df`` whose key occurs in ``facts_df``."""
        return skew_safe_join(
            stored_df, facts_df.select(self.key).distinct(), [self.key], "left_semi"
        )

    @short_lived_tables()
    def add(self, facts_df: DataFrame, id_col: str) -> None:
        """Append facts with a new ``id_col`` value to the ledger and upsert their summaries.

        Also completes any previously interrupted load.
        """
        self.ledger.extend(self.unmerged(facts_df.select(self.ledger.columns), id_col))
        for batch_id in range(
            self.summaries.last_batch() + 1, len(self.ledger.batches())
        ):
            self.summaries.upsert(
                batch_id, self.updated(batch_id, self.ledger.read(batch_id))
            )


def _parse_version(batch_name: str) -> int:
    return int(batch_name.removeprefix(_SNAPSHOT_PREFIX))
