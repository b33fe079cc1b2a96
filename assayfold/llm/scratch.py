"""Temporary storage for the intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayfold.runtime import new_shared_path
from assayfold.sources.files import SharedPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """Context manager for a temporary directory on shared storage, deleted on exit.

    Its tables survive executor loss, so a table's shuffle files are cleaned up as soon as it is
    written. Results must be persisted elsewhere before the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, new_shared_path(spark, name))
        self._n_tables = 0

    def __enter__(self) -> ScratchDirectory:
        self._setting_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._setting_before)
        self._folder.delete()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back to truncate its lineage."""
        self._n_tables += 1
        path = str(self._folder / f"step-{self._n_tables}")
        # The columns are mostly hashes and ids, which don't benefit from dictionary encoding.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
