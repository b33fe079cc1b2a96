"""Queries that apply the released ensembles to the libraries in ``candidates``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.jobs.screening import ScreeningJob
from assayfold.models.loading import load_model
from assayfold.operators import encoding, scoring, structure_reports
from assayfold.operators.curation import filter_plausible_labels, with_label
from assayfold.operators.ordering import with_row_number
from assayfold.operators.scoring import DEFAULT_BATCH_SIZE, Ensemble, ModelLoader
from assayfold.runtime import new_shared_path, spread
from assayfold.sources.manifests import TableRegistry
from assayfold.sources.tables import read_table

CURRENT_MANIFEST = "models/current/manifest.json"
PREVIOUS_MANIFEST = "models/previous/manifest.json"

# The built-in models are small and run fastest on batches that just fit in the CPU cache.
BULK_BATCH_SIZE = 1024


def build_table_registry(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> TableRegistry:
    """Build a registry backed by the ``manifests`` and ``checkpoints`` tables."""
    return TableRegistry(
        read_table(spark, data_dir, "manifests"),
        read_table(spark, data_dir, "checkpoints"),
        out_dir,
    )


def load_released_ensemble(
    spark: SparkSession,
    data_dir: str,
    manifest_path: str = CURRENT_MANIFEST,
    loader: ModelLoader = load_model,
    batch_size: int = BULK_BATCH_SIZE,
) -> Ensemble:
    """Load an ensemble from the tables, raising if its manifest or checkpoints are invalid."""
    return Ensemble.load(
        build_table_registry(spark, data_dir), manifest_path, loader, batch_size
    )


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def candidate_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign default IDs 0 to n - 1 to the candidates, in input order."""
    candidates = _read_candidates(spark, data_dir).select("cand_id", "smiles")
    return with_row_number(candidates, "cand_id", "row_no").select(
        "cand_id", "row_no", "smiles"
    )


def fold_model_scores(
    spark: SparkSession,
    data_dir: str,
    loader: ModelLoader = load_model,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Score every candidate with each fold model in the current ensemble."""
    ensemble = load_released_ensemble(
        spark, data_dir, loader=loader, batch_size=batch_size
    )
    scores = scoring.scores_per_entry(
        spread(_read_candidates(spark, data_dir)), ensemble
    )
    return scores.select("cand_id", "entry_no", "fold", "pred")


def top_candidates(spark: SparkSession, data_dir: str, per_deck: int = 20) -> DataFrame:
    """Return each library's top structures, ranked by the current ensemble's predicted potency."""
    ensemble = load_released_ensemble(spark, data_dir)
    return scoring.select_top_candidates(
        _read_candidates(spark, data_dir), ensemble, per_deck
    )


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction differences between the previous and current ensembles per library."""
    previous = load_released_ensemble(spark, data_dir, PREVIOUS_MANIFEST)
    current = load_released_ensemble(spark, data_dir, CURRENT_MANIFEST)
    return scoring.compare_releases(
        spread(_read_candidates(spark, data_dir)), previous, current
    )


def score_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Score all candidates across a job restart and summarize the output per library.

    The first run stops after one batch; the second resumes from the output directory alone.
    """
    ensemble = load_released_ensemble(spark, data_dir)
    candidates = _read_candidates(spark, data_dir)
    out_dir = out_dir or new_shared_path(spark, "screen")
    ScreeningJob(candidates, ensemble, out_dir, n_batches).run(max_batches=1)
    restarted_job = ScreeningJob(candidates, ensemble, out_dir, n_batches)
    restarted_job.run()
    scores_by_deck = restarted_job.scores.read().groupBy(fill_null_group("deck"))
    return scores_by_deck.agg(
        F.count("*").alias("n_rows"),
        F.count("pic50").alias("n_scored"),
        F.avg("pic50").alias("mean_pic50"),
        F.min("ic50_nm").alias("min_ic50_nm"),
    )


def candidate_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates per library that share a compound or scaffold with the training data."""
    training_df = filter_plausible_labels(
        with_label(read_table(spark, data_dir, "assays"))
    )
    return structure_reports.summarize_novelty(
        _read_candidates(spark, data_dir), training_df
    )


def truncation_report(
    spark: SparkSession, data_dir: str, max_lens: Sequence[int] = (64, 128, 256, 512)
) -> DataFrame:
    """Summarize token truncation and padding per library for each ``max_len``."""
    return encoding.summarize_truncation(
        spread(_read_candidates(spark, data_dir)), max_lens
    )


def unknown_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the out-of-vocabulary tokens in the candidates, with their counts."""
    vocabulary = encoding.read_vocabulary(read_table(spark, data_dir, "vocab"))
    return encoding.count_unknown_tokens(_read_candidates(spark, data_dir), vocabulary)
