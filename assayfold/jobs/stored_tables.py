"""Persisted result tables that are updated incrementally as new data is merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.operators.curation import filter_plausible_labels, with_label
from assayfold.operators.ensembles import average_folds
from assayfold.operators.folds import assign_incremental_folds
from assayfold.operators.quantiles import with_quantiles
from assayfold.operators.structures import filter_valid
from assayfold.runtime import materialize, get_parallelism, short_lived_tables
from assayfold.sources.store import (
    AppendOnlyTable,
    SummaryTable,
    IncrementalAggregateTable,
)


class MedianTable(SummaryTable):
    """The exact median label per structure, across all merged assay batches.

    Row counts per structure and label are stored alongside the medians and updated incrementally.
    """

    key = "structure"

    LEDGER = (
        "assay_id bigint, structure string, label double, measured_at timestamp, "
        "loaded_at timestamp"
    )
    _TIMES = "first_loaded_at timestamp, last_loaded_at timestamp, last_measured_at timestamp"
    TALLIES = f"structure string, label double, n_rows bigint, {_TIMES}"
    SCHEMA = f"structure string, pic50 double, n_assays bigint, {_TIMES}"

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        super().__init__(
            spark, path, self.LEDGER, self.SCHEMA, n_buckets or get_parallelism(spark)
        )
        self.times = [
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.max("last_measured_at").alias("last_measured_at"),
        ]
        agg_exprs = [F.sum("n_rows").alias("n_rows"), *self.times]
        self.tallies = IncrementalAggregateTable(
            spark,
            f"{path}/load_tallies",
            self.TALLIES,
            ["structure", "label"],
            agg_exprs,
            self.bucket,
        )

    def merge(self, assays: DataFrame) -> None:
        """Merge a batch of raw assays. Each ``assay_id`` is counted once, even if redelivered."""
        valid_assays = filter_plausible_labels(with_label(assays))
        self.add(valid_assays.select(self.ledger.columns).distinct(), "assay_id")

    def updated(self, batch_id: int, facts: DataFrame) -> DataFrame:
        # Backfill tables that predate per-batch counts: their older batches are only in the ledger.
        if missing_batch_ids := range(self.tallies.last_batch() + 1, batch_id):
            facts = facts.union(self.ledger.read(*missing_batch_ids))
        new_rows = facts.withColumns(
            {
                "n_rows": F.lit(1),
                "first_loaded_at": F.col("loaded_at"),
                "last_loaded_at": F.col("loaded_at"),
                "last_measured_at": F.col("measured_at"),
            }
        )
        self.tallies.upsert(batch_id, new_rows)

        new_counts = self.tallies.changes.read(batch_id).drop("version")
        previous_counts = self.tallies.read(
            self.tallies.changes.buckets(batch_id), skip_last=True
        )
        medians = with_quantiles(
            self.touched(previous_counts, new_counts).union(new_counts),
            ["structure"],
            "label",
            {"pic50": 0.5},
            F.sum("n_rows").alias("n_assays"),
            *self.times,
            superset=previous_counts.union(new_counts),
        )
        return filter_valid(medians)


class ScoreTable(SummaryTable):
    """The latest ensemble score per candidate, across all merged scoring runs."""

    key = "cand_id"

    LEDGER = (
        "cand_id bigint, run_id bigint, n_folds int, pic50 double, ic50_nm double, "
        "scored_at timestamp"
    )
    SCHEMA = f"{LEDGER}, n_runs bigint"

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        super().__init__(
            spark, path, self.LEDGER, self.SCHEMA, n_buckets or get_parallelism(spark)
        )

    def merge(self, fold_predictions: DataFrame) -> None:
        """Merge complete runs, keeping the latest result. Idempotent and order-independent."""
        results = average_folds(fold_predictions)
        self.add(results.filter(F.col("n_folds") > 0), "run_id")

    def updated(self, batch_id: int, facts: DataFrame) -> DataFrame:
        existing = self.touched(self.read_buckets_of(facts), facts)
        combined = existing.unionByName(facts.withColumn("n_runs", F.lit(1)))
        score_struct = F.struct("scored_at", "run_id", "n_folds", "pic50", "ic50_nm")
        candidates = combined.groupBy("cand_id").agg(
            F.max(score_struct).alias("latest"), F.sum("n_runs").alias("n_runs")
        )
        return candidates.select("cand_id", "latest.*", "n_runs")


class FoldTable:
    """Append-only fold assignments: a molecule's fold never changes once assigned."""

    SCHEMA = "mol_id bigint, series string, origin string, fold int"

    def __init__(
        self, spark: SparkSession, path: str, n_folds: int = 5, seed: int = 42
    ) -> None:
        self.folder = AppendOnlyTable(spark, path, self.SCHEMA)
        self.n_folds, self.seed = n_folds, seed

    @short_lived_tables()
    def merge(self, molecules: DataFrame) -> None:
        """Insert the molecules that are not yet in the table.

        ``origin`` is 'kept' if the molecule has a preassigned fold, 'inherited' if it takes the
        existing fold of its series, and 'new' if the series is also new.
        """
        existing = self.read()
        new_molecules = molecules.select(
            "mol_id", fill_null_group("series"), "fold"
        ).join(existing, "mol_id", "left_anti")
        new_molecules = materialize(new_molecules, "additions")
        if new_molecules.isEmpty():
            return
        preassigned = new_molecules.filter(F.isnotnull("fold")).withColumn(
            "origin", F.lit("kept")
        )
        unassigned = new_molecules.filter(F.isnull("fold")).drop("fold")
        assigned = assign_incremental_folds(
            existing.unionByName(preassigned), unassigned, self.n_folds, self.seed
        )
        self.folder.append(
            len(self.folder.batches()), preassigned.unionByName(assigned)
        )

    def read(self) -> DataFrame:
        """Return all merged molecules with their fold assignments."""
        return self.folder.read()
