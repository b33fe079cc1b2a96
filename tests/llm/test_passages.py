"""Test suffix sorting against ``sorted`` and passage removal against a brute-force reference."""

from __future__ import annotations

import hashlib
import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from assayfold.llm import suffix_sort
from assayfold.llm.passages import remove_spans, repeated_spans
from assayfold.llm.queries import repeated_passages
from assayfold.llm.words import CHUNK_BYTES
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    generate_text,
    apply_word_edits,
)
from tests.support import read_table_records


def reference_passage_removals(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + width] for i in range(len(data) - width + 1)] for data in encoded
    ]
    counts = Counter(itertools.chain(*windows))
    expected = []
    for data, doc_windows in zip(encoded, windows):
        covered = np.zeros(len(data), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                covered[i : i + width] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        expected.append(
            (spans.tolist(), np.frombuffer(data, np.uint8)[~covered].tobytes())
        )
    return expected


@pytest.fixture
def scanned(spark, monkeypatch, tmp_path):
    """Return a function that loads the row count, byte size and peak memory per Arrow batch."""
    df_class = type(spark.range(0))
    log_path = tmp_path / "batches.txt"
    map_in_arrow = df_class.mapInArrow

    def profiled_map_in_arrow(df, scan, schema):
        def profiled_scan(batches):
            for batch in batches:
                tracemalloc.start()
                yield from scan(iter([batch]))
                peak = tracemalloc.get_traced_memory()[1]
                tracemalloc.stop()
                with log_path.open("a") as log_file:
                    log_file.write(f"{len(batch)} {batch.nbytes} {peak}\n")

        return map_in_arrow(df, profiled_scan, schema)

    monkeypatch.setattr(df_class, "mapInArrow", profiled_map_in_arrow)
    return lambda: np.loadtxt(log_path, int, ndmin=2).T


# With base 1, a hash is a sum of bytes, and any two anagrams collide.
@pytest.mark.parametrize(("base", "n_sorts"), [(0x9E3779B97F4A7C15, 1), (1, 2)])
def test_buckets_are_sorted_even_if_hashes_collide(monkeypatch, base, n_sorts):
    calls, merge_sort = [], suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort, "_merge_sort", lambda *a: calls.append(1) or merge_sort(*a)
    )
    rng = np.random.default_rng(16)
    sizes = np.array([1, 2, 300, 3, 64, 65, 1])
    depth = 9
    data = rng.integers(254, 256, 500).astype(np.uint8)
    starts = rng.permutation(500 - depth + 1)[: sizes.sum()]
    order, lcp = suffix_sort.sort_suffixes(data, starts, sizes, depth, base)

    buckets = (np.split(array, sizes.cumsum()[:-1]) for array in (starts, order, lcp))
    for input_starts, sorted_starts, bucket_lcp in zip(*buckets):
        suffixes = [data[start : start + depth].tobytes() for start in sorted_starts]
        expected_lcp = [
            max(n for n in range(depth + 1) if a[:n] == b[:n])
            for a, b in itertools.pairwise(suffixes)
        ]
        assert sorted(input_starts) == sorted(sorted_starts) and suffixes == sorted(
            suffixes
        )
        assert bucket_lcp.tolist() == [*expected_lcp, 0]
    assert len(calls) == n_sorts


@pytest.mark.parametrize(("width", "max_segments"), [(400, 4096), (400, 3), (7, 10)])
def test_removal_matches_brute_force(spark, width, max_segments):
    rng = random.Random(width)
    exact, short = (generate_text(rng, 200, "abc")[:n] for n in (width, width - 1))
    original = generate_text(rng, 400)
    passage = generate_text(rng, 90)
    long = generate_text(rng, 120 * width)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
    ]
    texts += ["x" * width, "y" * (width + 1), "qé " * 500, "\0" * 900]
    texts += [f"é{passage}è", f"©{passage}é"]
    texts += [
        f"{exact}{exact}",
        long + long[1000:1500],
        "{0}|{0}".format(generate_text(rng, 80)),
    ]
    texts += [original] * 3 + [apply_word_edits(rng, original, 5) for _ in range(8)]
    for _ in range(30):
        texts.append(
            f"{generate_text(rng, 70)} {passage[: rng.randint(250, 600)]} {generate_text(rng, 70)}"
        )

    docs = documents(spark, enumerate(texts))
    actual = sorted(
        remove_spans(docs, repeated_spans(docs, width, max_segments)).collect()
    )
    for row, (spans, retained) in zip(
        actual, reference_passage_removals(texts, width), strict=True
    ):
        assert ([list(span) for span in row.spans], row.kept) == (
            spans,
            retained,
        ), row.doc_id
        assert row.n_removed == len((row.text or "").encode()) - len(retained)
    assert preserves_extra_columns(actual)


def test_detects_passages_across_chunk_boundaries(spark):
    rng, width, texts = random.Random(20), 20, [None]
    for shift in (-width, 1 - width, -1, 0, 1):
        passage = rng.randbytes(width // 2).hex()
        texts += [
            rng.randbytes(CHUNK_BYTES).hex()[: CHUNK_BYTES + shift] + passage,
            passage,
        ]
    texts.append(
        rng.randbytes(CHUNK_BYTES).hex()[:-1] + "z" * (width + 1) + " and so on"
    )
    texts += ["x" + "é" * CHUNK_BYTES, None]

    docs = documents(spark, enumerate(texts))
    actual = sorted(remove_spans(docs, repeated_spans(docs, width)).collect())
    for row, (spans, retained) in zip(
        actual, reference_passage_removals(texts, width), strict=True
    ):
        assert ([list(span) for span in row.spans], row.kept) == (
            spans,
            retained,
        ), row.doc_id


def test_scan_memory_is_bounded_by_chunk_size(spark, scanned):
    text = random.Random(21).randbytes(8 * CHUNK_BYTES).hex()
    [row] = repeated_spans(documents(spark, [(1, f"{text}|{text[:400]}")])).collect()
    assert row.spans == [(0, 400), (len(text) + 1, len(text) + 401)]
    _, _, peak_bytes = scanned()
    assert peak_bytes.max() < 128 * CHUNK_BYTES


def test_limits_arrow_batch_size_and_restores_config(spark, configure, scanned):
    rng = random.Random(22)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: "64m"})
    docs = documents(spark, [(n, rng.randbytes(5000).hex()) for n in range(1500)])
    assert repeated_spans(docs.coalesce(1)).collect() == []
    n_rows, n_bytes, _ = scanned()
    assert n_rows.sum() == 1500 and n_bytes.max() < 9 * 2**20
    assert spark.conf.get(config_key) == "64m"


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    docs = read_table_records(small_dir, "documents")
    expected = []
    for row, (spans, retained) in zip(
        docs, reference_passage_removals([row["text"] for row in docs], 400)
    ):
        size = len((row["text"] or "").encode())
        digest = hashlib.sha256(retained).hexdigest()
        expected.append((row["doc_id"], size, size - len(retained), len(spans), digest))
    assert sorted(repeated_passages(spark, small_dir).collect()) == sorted(expected)


def test_duplicate_rows_count_as_repeats_and_null_ids_are_ignored(spark):
    docs = documents(
        spark, [(1, "abcdef"), (1, "abcdef"), (2, "uvwxyz"), (None, "uvwxyz")]
    )
    actual = (
        remove_spans(docs, repeated_spans(docs, 4)).select("doc_id", "kept").collect()
    )
    assert Counter(actual) == {(1, b""): 2, (2, b"uvwxyz"): 1, (None, b"uvwxyz"): 1}


def test_empty_input(spark):
    docs = documents(spark, [])
    assert remove_spans(docs, repeated_spans(docs)).collect() == []
