"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import pytest

from assayfold.llm.arrow_lines import ArrowLineMatching
from assayfold.llm.lines import LineMatching, drop_repeated_lines
from assayfold.llm.queries import deduplicated_lines
from assayfold.llm.scratch import ScratchDirectory
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    generate_text,
    apply_word_edits,
    find_similar_pairs,
    find_connected_components,
)

PARAMETRIZE_IMPLEMENTATIONS = pytest.mark.parametrize(
    "matching", [LineMatching(), ArrowLineMatching()], ids=["built-in", "arrow"]
)

# With a small block size, some candidate groups span multiple blocks and others use the prefix join.
PARAMETRIZE_PLANS = pytest.mark.parametrize(
    "matching",
    [LineMatching(), LineMatching(block_lines=8), ArrowLineMatching()],
    ids=["default", "small-blocks", "arrow"],
)


def reference_line_dedup(texts: dict[int, str]) -> dict[int, list[str]]:
    lines = {
        (doc_id, line_no): line.strip(" \t\v\f\r").lower()
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        line_key: {line[i : i + 9] for i in range(max(len(line) - 8, 1))} - {""}
        for line_key, line in lines.items()
    }
    roots = set(
        find_connected_components(
            shingle_sets, find_similar_pairs(shingle_sets)
        ).values()
    )
    return {
        doc_id: [
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) in roots
        ]
        for doc_id, text in texts.items()
    }


@PARAMETRIZE_PLANS
def test_deduplicated_lines_match_brute_force(spark, monkeypatch, matching):
    rng = random.Random(4)
    lines = [
        "",
        "",
        " \t",
        "Menu",
        "menu\r",
        " MENU ",
        "Menus",
        "😀" * 30,
        "😀" * 31,
        "😀" * 8,
    ]
    for n_words in (6, 20, 40, 80):
        original = generate_text(rng, n_words)
        lines += [original] * 4 + [
            apply_word_edits(rng, original, rng.randint(1, 5)) for _ in range(30)
        ]
    for _ in range(10):
        lines.append(apply_word_edits(rng, lines[-1], 3))
    long_line = generate_text(rng, 20_000)
    lines += [
        long_line,
        apply_word_edits(rng, long_line, 50),
        *(generate_text(rng, 30) for _ in range(40)),
    ]
    rng.shuffle(lines)
    texts = {doc_id - 5: "\n".join(lines[doc_id::40]) for doc_id in range(40)}
    texts |= {90: "", 91: "menu"}
    rows = [*texts.items(), (3, texts[3]), (92, None), (None, "menu\nmenu")]

    written_dfs, write = [], ScratchDirectory.table
    monkeypatch.setattr(
        ScratchDirectory,
        "table",
        lambda self, df: written_dfs.append(df) or write(self, df),
    )
    result = drop_repeated_lines(documents(spark, rows), matching, counts=True)
    actual = result.collect()

    expected = {(92, None, 0, 0), (None, "menu\nmenu", 2, 0)}
    for doc_id, retained_lines in reference_line_dedup(texts).items():
        n_lines = texts[doc_id].count("\n") + 1
        expected.add(
            (doc_id, "\n".join(retained_lines), n_lines, n_lines - len(retained_lines))
        )
    assert {
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in actual
    } == expected
    assert (
        (91, "", 1, 1) in expected
        and len(actual) == len(rows)
        and preserves_extra_columns(actual)
    )
    plan_text = "".join(
        df._jdf.queryExecution().analyzed().toString() for df in [*written_dfs, result]
    )
    uses_python_udf = any(node in plan_text for node in ("Python", "Pandas", "InArrow"))
    assert uses_python_udf == isinstance(matching, ArrowLineMatching)


@pytest.mark.parametrize(("similarity", "most_missed"), [(0.8, 0.0011), (0.9, 0.00001)])
def test_lsh_false_negative_rate_is_within_documented_bound(similarity, most_missed):
    matching, miss_prob = LineMatching(), 0
    for match_mask in itertools.product([0, 1], repeat=len(matching.factors())):
        if sum(match_mask) < matching.agreement or not any(
            map(all, matching.bands(match_mask))
        ):
            miss_prob += similarity ** sum(match_mask) * (
                1 - similarity
            ) ** match_mask.count(0)
    assert miss_prob < most_missed


@PARAMETRIZE_IMPLEMENTATIONS
def test_recall_of_pairs_just_above_threshold(spark, configure, matching):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1000})
    rng, rows = random.Random(5), []
    for doc_id in range(2000):
        # The 88-character prefix retains 80 of the line's 99 shingles.
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäß", k=107))
        rows.append((doc_id, f"{line}\n{line[:88]}\n{line[40:]}"))
    actual = drop_repeated_lines(
        documents(spark, rows), matching, counts=True
    ).collect()
    assert {row.n_removed for row in actual} <= {0, 1}
    assert sum(row.n_removed for row in actual) >= 0.995 * len(rows)


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    line = generate_text(random.Random(8), 40)
    docs = documents(
        spark, [(1, f"{line}\nmenu"), (2, f"Menu\n{line}!\nthe end"), (3, None)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    written_dfs, write = [], ScratchDirectory.table
    monkeypatch.setattr(
        ScratchDirectory,
        "table",
        lambda self, df: written_dfs.append(df) or write(self, df),
    )
    result = deduplicated_lines(spark, str(tmp_path))

    expected = [(1, 2, 0, f"{line}\nmenu"), (2, 3, 2, "the end"), (3, 0, 0, None)]
    assert sorted(result.collect()) == expected
    plan_text = "".join(
        df._jdf.queryExecution().analyzed().toString() for df in [*written_dfs, result]
    )
    assert not any(node in plan_text for node in ("Python", "Pandas", "InArrow"))


def test_skips_exact_comparison_for_lines_dissimilar_to_bucket_leader(
    spark, monkeypatch
):
    rng, rows = random.Random(6), []
    for doc_id in range(100):
        # The two lines share 60% of their shingles, so they usually collide in an LSH band.
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=208))
        rows.append((doc_id, f"{line}\n{line[:128]}"))
    rows.append((100, f"{line}!"))

    pair_counts, similar = [], LineMatching.similar
    monkeypatch.setattr(
        LineMatching,
        "similar",
        lambda self, df: pair_counts.append(df.count()) or similar(self, df),
    )
    actual = drop_repeated_lines(documents(spark, rows), counts=True).collect()
    assert [row.doc_id for row in actual if row.n_removed] == [100]
    assert sum(pair_counts) == 1


def test_signatures_ignore_and_preserve_ansi_mode(spark, configure):
    line = generate_text(random.Random(7), 40)
    rows = [(1, 4, line), (1, 2, line), (1, 3, "menu")]
    lines = spark.createDataFrame(rows, "doc_id long, number int, line string")
    results = []
    for mode in ("false", "true"):
        configure({"spark.sql.ansi.enabled": mode})
        signatures = LineMatching().signatures(lines)
        assert spark.conf.get("spark.sql.ansi.enabled") == mode
        results.append(signatures.orderBy("number").collect())
    assert results[0] == results[1] and [row.number for row in results[0]] == [2, 3]


@PARAMETRIZE_IMPLEMENTATIONS
def test_leader_is_min_key_in_skewed_and_small_buckets(spark, matching):
    # One skewed bucket of 3,000 lines, 500 pairs and 1,000 singletons.
    bucket_expr = (
        "case when id < 3000 then 0 when id < 4000 then id - id % 2 else id end"
    )
    minhash_exprs = (
        f"hash({bucket_expr}, '{name}') {name}" for name in matching.minima()
    )
    with ScratchDirectory(spark, "postings") as scratch:
        signatures = scratch.table(
            spark.range(5000).selectExpr("id key", *minhash_exprs)
        )
        actual = matching.shared_postings(signatures, scratch).collect()
    assert sorted(actual) == [
        (key, 0 if key < 3000 else key - key % 2) for key in range(4000)
    ]


@PARAMETRIZE_IMPLEMENTATIONS
def test_empty_input(spark, matching):
    docs = documents(spark, [])
    result = drop_repeated_lines(docs, matching)
    assert result.columns == docs.columns and result.collect() == []
