"""Queries that run each operator on a full table in a directory of Parquet tables.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``benchmark(item_id, text)``,
``labels(doc_id, quality, toxic)`` and ``embeddings(vec_id, embedding)``. The classifiers exclude a
holdout set from training, selected by a checksum of the id, so that their accuracy can be measured.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.llm.decontamination import find_benchmark_matches, contamination_report
from assayfold.llm.embeddings import duplicate_vectors
from assayfold.llm.language_id import fit_language_model, with_language
from assayfold.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from assayfold.llm.licenses import scan_licenses
from assayfold.llm.lines import drop_repeated_lines
from assayfold.llm.mixing import Mixture, draw_copies
from assayfold.llm.near_duplicates import near_duplicate_groups
from assayfold.llm.passages import remove_spans, repeated_spans
from assayfold.llm.quality import fit_quality_rules, with_quality
from assayfold.llm.toxicity import fit_toxicity_model, with_toxicity
from assayfold.sources.files import SharedPath

# Source weights cycle through 5, 2 and 1. The mixture is the same size as the corpus.
TIERED_MIXTURE = Mixture(lambda sources: dict(zip(sources, itertools.cycle((5, 2, 1)))))

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3

_REPARTITION_BYTES_RANGE = range(2**22, 2**27)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a small single file to use all cores."""
    path = SharedPath(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(str(path))
    if path.is_file() and path.size() in _REPARTITION_BYTES_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 10% of the item."""
    docs = read_corpus_table(spark, data_dir)
    items = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(docs, find_benchmark_matches(docs, items))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the tiered mixture samples from each document."""
    sampled = draw_copies(read_corpus_table(spark, data_dir), TIERED_MIXTURE)
    return sampled.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = fit_language_model(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = fit_quality_rules(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(with_quality(docs, model, "score"), held_out)


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        with_toxicity(docs.select("doc_id", "text"), model, "score"), held_out
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of 0.9 or more and keep the first of each group."""
    return duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing repeated passages of at least 400 bytes."""
    docs = read_corpus_table(spark, data_dir)
    return remove_spans(docs, repeated_spans(docs)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    docs = read_corpus_table(spark, data_dir)
    deduplicated = drop_repeated_lines(docs, counts=True)
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the positions of licence names and all matched labels for each document."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir), NAME_TEMPLATES + NOTICE_TEMPLATES
    )
    matches = F.col("matches")
    name_matches = F.filter(
        matches, lambda match: match["template"] < len(NAME_TEMPLATES)
    )

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).cast("long").alias("first_word"),
        F.array_max(name_matches["start"]).cast("long").alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.zeroifnull(F.array_max(matches["score"])).alias("score"),
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
