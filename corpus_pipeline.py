"""Training corpus pipeline: language identification, deduplication, decontamination and mixing.

Each stage takes a SparkSession, the previous stage's output and the table directory. Stages
preserve extra columns and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.llm.decontamination import drop_contaminated
from assayfold.llm.language_id import fit_language_model, filter_by_language
from assayfold.llm.lines import drop_repeated_lines
from assayfold.llm.mixing import mix_documents
from assayfold.llm.near_duplicates import drop_near_duplicates
from assayfold.llm.queries import TIERED_MIXTURE, read_corpus_table
from assayfold.runtime import filter_without_pushdown, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least 50% in one language, and fill in null ``lang`` values.

    Drops texts that are null or contain no letters. If no document has a language label, drops all.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars`` and drop documents left null or blank."""
    deduped_df = drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return filter_without_pushdown(deduped_df, F.col("text").rlike(r"\S"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster; texts without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or have no id; null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document ``copy`` in the mixture, treating null as a separate source."""
    return mix_documents(docs, TIERED_MIXTURE)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
