"""Test held-out classifier accuracy on the standard tables and the pipeline on synthetic cases."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assayfold.llm import queries
from tests.llm.corpora import documents, preserves_extra_columns, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "table", "truth", "held_out", "least_accuracy"),
    [
        (queries.language_predictions, "documents", "lang = lang_pred", (4, 2), 0.98),
        (queries.quality_predictions, "labels", "quality = predicted", (5, 0), 0.98),
        (queries.toxicity_predictions, "labels", "toxic = predicted", (4, 2), 0.9),
    ],
)
def test_held_out_accuracy(
    spark, medium_dir, query, table, truth, held_out, least_accuracy
):
    labels_df = queries.read_corpus_table(spark, medium_dir, table)
    predictions_df = query(spark, medium_dir).join(labels_df, "doc_id")
    rows = predictions_df.withColumn("right", F.expr(truth)).collect()
    n_folds, held_out_fold = held_out
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % n_folds == held_out_fold
        )
        assert 0 <= row.score <= 1
    is_correct = [row.right for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= least_accuracy


def test_each_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(18)
    footer = generate_text(rng, 12)
    item = generate_text(rng, 25)
    texts = {
        n: f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}\n{footer}"
        for n in range(40)
    }
    words = texts[5].split()[:120]
    texts |= {
        40: generate_text(rng, 30_000),
        50: None,
        51: "12345",
        60: texts[1],
        70: "\n".join(" ".join(words[i : i + 20]) for i in range(0, 120, 20)),
        80: f"{generate_text(rng, 50)} {item.upper()} {generate_text(rng, 50)}",
    }
    rows = [
        (n, text, "xx" if n else None, [None, "a"][n % 2], None)
        for n, text in texts.items()
    ]
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = documents(spark, [(1, item)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    outputs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda *args: outputs.append(materialize(*args)) or outputs[-1],
    )
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    remaining_ids = set(texts)
    for stage_df, removed_ids in zip(outputs, [{50, 51}, {60}, {70}, {80}]):
        remaining_ids -= removed_ids
        assert stage_df.columns == docs.columns
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)
    assert all(
        row.n_chars == len(row.text) and row.lang == "xx" for row in mixed
    ) and preserves_extra_columns(mixed)
    assert all((footer in row.text) == (row.doc_id == 0) for row in mixed)
    assert sum(row.source == "a" for row in mixed) == 3 * 20


def test_stages_handle_empty_input(spark, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), small_dir).collect()
            == []
        )
