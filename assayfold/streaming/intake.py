"""Streaming ingestion jobs that clean and aggregate measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.jobs.stored_tables import MedianTable
from assayfold.operators.assay_reports import utc_date
from assayfold.operators.curation import accepted, with_reject_reason
from assayfold.runtime import spread
from assayfold.sources import uploads
from assayfold.sources.store import AppendOnlyTable
from assayfold.sources.tables import SCHEMAS
from assayfold.streaming.base import StreamJob, append_all, deduplicate_stream

# A row is late if it is loaded more than this long after it was measured.
LATE_AFTER_HOURS = 72


class MedianStream(StreamJob):
    """Maintains each structure's median label. The table's ledger filters out redelivered rows."""

    table = "assays"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.medians = MedianTable(spark, out_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "assay_id", "smiles", "pic50", "measured_at", "loaded_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.medians.merge(batch_df)

    def read(self) -> DataFrame:
        return self.medians.read().select(
            "structure", "pic50", "n_assays", "last_measured_at"
        )


class AssayIntake(StreamJob):
    """Routes deduplicated assays to ``accepted`` or ``quarantine``, with daily counts per lab."""

    table = "assays"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        raw_schema = SCHEMAS[self.table]
        self.accepted = AppendOnlyTable(
            spark,
            f"{out_dir}/accepted",
            f"{raw_schema}, structure string, label double",
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{out_dir}/quarantine", f"{raw_schema}, reason string"
        )
        self.tallies = AppendOnlyTable(
            spark,
            f"{out_dir}/tallies",
            "assay_day date, lab string, n_accepted bigint, n_rejected bigint, n_late bigint, "
            "label_sum double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_reject_reason(deduplicate_stream(stream_df, ["assay_id"]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.isnull("reason")
        delay_micros = F.unix_micros("loaded_at") - F.unix_micros("measured_at")
        assay_day = utc_date(F.coalesce("measured_at", "loaded_at")).alias("assay_day")
        daily_stats_df = batch_df.groupBy(assay_day, fill_null_group("lab")).agg(
            F.count_if(is_valid).alias("n_accepted"),
            F.count_if(~is_valid).alias("n_rejected"),
            F.count_if(delay_micros > LATE_AFTER_HOURS * 3600 * 10**6).alias("n_late"),
            F.sum(F.when(is_valid, F.col("label"))).alias("label_sum"),
        )
        outputs = {
            self.accepted: batch_df.filter(is_valid),
            self.quarantine: batch_df.filter(~is_valid),
            self.tallies: daily_stats_df,
        }
        append_all(batch_df, batch_id, outputs)

    def read(self) -> DataFrame:
        by_day_and_lab = self.tallies.read().groupBy("assay_day", "lab")
        return by_day_and_lab.agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_accepted", "n_rejected", "n_late")
            ),
            F.try_divide(F.sum("label_sum"), F.sum("n_accepted")).alias("mean_pic50"),
        )


class UploadInbox(StreamJob):
    """Validates uploaded training files, appends valid records and quarantines invalid files."""

    table = "csv_files"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.records = AppendOnlyTable(
            spark,
            f"{out_dir}/records",
            "file_id bigint, row_no bigint, structure string, label double",
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{out_dir}/quarantine", f"{SCHEMAS[self.table]}, reason string"
        )
        self.receipts = AppendOnlyTable(
            spark,
            f"{out_dir}/receipts",
            "file_id bigint, status string, n_records bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("kind") == "train")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = spread(batch_df)
        outputs = {
            self.records: accepted(
                uploads.repartition_records(uploads.parse_labelled_records(files_df))
            ),
            self.quarantine: uploads.get_rejected_files(files_df, "train"),
            self.receipts: uploads.describe_files(files_df),
        }
        append_all(files_df, batch_id, outputs)

    def read(self) -> DataFrame:
        file_status_df = self.receipts.read()
        by_file = self.records.read().groupBy("file_id")
        record_stats_df = by_file.agg(
            F.count("*").alias("n_kept"), F.avg("label").alias("mean_pic50")
        )
        return file_status_df.join(record_stats_df, "file_id", "left").select(
            "file_id",
            (F.col("status") == "ok").alias("accepted"),
            "n_records",
            F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
            "mean_pic50",
        )
