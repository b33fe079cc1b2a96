"""Test license scanning on handwritten notices and against a brute-force phrase search."""

from __future__ import annotations

import random
import re

import pytest

from assayfold.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from assayfold.llm.licenses import scan_licenses
from assayfold.llm.queries import license_findings
from tests.llm.corpora import documents, generate_text

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def reference_license_mentions(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    mentions = [
        (i, label)
        for i in range(len(words))
        for label, phrase in PHRASES.items()
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    bounds = (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
    return (
        len(words),
        len(mentions),
        *bounds,
        ",".join(sorted({label for _, label in mentions})),
    )


def test_finds_all_license_mentions(spark, tmp_path):
    rng = random.Random(17)
    words = [
        "MIT",
        "mit",
        "Apache",
        "License",
        "license",
        "general public",
        "licenses",
        "MİT",
        "2",
    ]
    separators = [" ", " ", "\n", "_", ", ", "\0", " ", ""]
    texts = [
        None,
        "",
        "...",
        "mit",
        "license mit",
        f"{generate_text(rng, 100_000)} MIT-License",
    ]
    texts += [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n))
        for n in range(80)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = license_findings(spark, str(tmp_path))
    actual = sorted(result.collect())
    assert [row[:6] for row in actual] == [
        (n, *reference_license_mentions(text)) for n, text in enumerate(texts)
    ]
    assert all(
        row.labels == row.base_labels and row.score == (row.n_base > 0)
        for row in actual
    )
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().analyzed().toString()
    )


def test_fuzzy_notice_matching_requires_key_phrases(spark):
    notice = next(
        template.wording for template in NOTICE_TEMPLATES if template.label == "bsd"
    )
    texts = {
        1: f"/* Header\n * {notice.upper()} */",
        2: notice.replace("source and binary", "source, object and binary").replace(
            "met", "kept"
        ),
        3: notice.replace("are permitted", "are not permitted"),
        4: " ".join(sorted(notice.split())),
        5: "Redistribution and use in schools are permitted",
        None: "Shared under CC BY-NC 4.0.",
    }
    actual = scan_licenses(documents(spark, [*texts.items(), (1, texts[1])])).collect()
    matches = {
        row.doc_id: [(m.label, m.start, m.score) for m in row.matches] for row in actual
    }
    assert len(actual) == 6 and matches[1] == [("bsd", 1, 1.0)]
    assert matches[2] and all(
        label == "bsd" and 0.8 < score < 1 for label, _, score in matches[2]
    )
    assert matches[3] == matches[4] == matches[5] == []
    assert matches[None] == [("cc-by-nc-4.0", 2, 1.0)]


def test_each_template_matches_only_its_own_license_and_version(spark):
    docs = documents(
        spark, [(n, f"Note: {t.wording}.") for n, t in enumerate(NOTICE_TEMPLATES)]
    )
    for row in scan_licenses(docs, NOTICE_TEMPLATES).collect():
        assert {(m.label, m.score) for m in row.matches} == {
            (NOTICE_TEMPLATES[row.doc_id].label, 1.0)
        }


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="phrases"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("x", "some words", ("other words",))]
        )
