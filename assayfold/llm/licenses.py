"""Licence detection with a positional index of rare words, using built-in DataFrame operations.

Each template is indexed by its words that are rarest in the corpus, along with their offsets. Each
index hit in a document implies a candidate start position for the template. When two hits imply the
same start, the surrounding words are checked for the template's required phrases and scored against
its wording. Only these short context windows are shuffled.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from assayfold.runtime import create_small_dataframe

# Limit the total size, because the templates and their index are broadcast to every task.
MAX_TEMPLATE_WORDS = 100_000

# Words consist of digits, a-z and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum shift, in words, that insertions or deletions may cause within a notice.
_MAX_DRIFT_WORDS = 8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``matches(start, template, label, score)``.

    Matching ignores ASCII case. ``template`` is an index into ``templates`` and ``start`` is the
    zero-based word position where it aligns, so a notice with inserted words can match at two
    positions. ``score`` is the fraction of the template's word bigrams found: 1 for a template
    without phrases, otherwise at least ``min_score``.

    A null text has zero words. The result has one row per id, including null, so duplicate rows
    count once. The corpus is scanned twice: to compute document frequencies and to probe the index.
    """
    spark = docs.sparkSession
    patterns = [
        _compile_template(template_id, template)
        for template_id, template in enumerate(templates)
    ]
    if sum(pattern["length"] for pattern in patterns) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates may have at most {MAX_TEMPLATE_WORDS} words")
    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    tokenized_docs = docs.select(
        "doc_id",
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    postings = create_small_dataframe(
        spark,
        _postings(patterns, _document_frequencies(tokenized_docs, patterns)),
        "word string, template int, offset int, length int, drift int",
    )
    match_rules = create_small_dataframe(
        spark,
        patterns,
        "template int, label string, length int, phrases array<string>, pairs array<string>",
    )

    start = F.col("position") - F.col("offset")
    context_start = F.greatest(start - F.col("drift"), F.lit(0))
    context_words = F.slice(
        "words",
        context_start + 1,
        start + F.col("length") + F.col("drift") - context_start,
    )
    # Always keep each document's first row (null if it has no words) to preserve its word count.
    alignments = (
        tokenized_docs.select(
            "*", F.posexplode_outer("words").alias("position", "word")
        )
        .join(F.broadcast(postings), "word", "left")
        .filter(F.col("template").isNotNull() | (F.zeroifnull("position") == 0))
        .groupBy(
            "doc_id",
            F.size("words").alias("n_words"),
            "template",
            start.alias("start"),
            F.concat(F.lit(" "), F.array_join(context_words, " "), F.lit(" ")).alias(
                "nearby"
            ),
        )
        .agg(F.size(F.collect_set("offset")).alias("votes"))
    )

    def is_in_context(phrase: Column) -> Column:
        return F.col("nearby").contains(phrase)

    score = F.size(F.filter("pairs", is_in_context)) / F.size("pairs")
    has_enough_votes = F.col("votes") >= F.least("length", F.lit(2))
    match_start = F.greatest("start", F.lit(0)).alias("start")
    match = F.when(
        has_enough_votes & F.forall("phrases", is_in_context) & (score >= min_score),
        F.struct(match_start, "template", "label", score.alias("score")),
    )
    return (
        alignments.join(F.broadcast(match_rules), "template", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_set(match)).alias("matches"),
        )
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _compile_template(template_id: int, template: LicenseTemplate) -> dict:
    words = _words(template.wording)
    phrases = [
        _join_and_pad(_words(phrase))
        for phrase in template.phrases or [template.wording]
    ]
    if not words or not all(phrase in _join_and_pad(words) for phrase in phrases):
        raise ValueError(
            f"template {template_id} needs words, and its phrases must be among them"
        )
    return {
        "template": template_id,
        "label": template.label,
        "words": words,
        "length": len(words),
        "drift": _MAX_DRIFT_WORDS if template.phrases else 0,
        "phrases": phrases,
        "pairs": [_join_and_pad(bigram) for bigram in itertools.pairwise(words)]
        or phrases,
    }


def _document_frequencies(
    tokenized_docs: DataFrame, patterns: list[dict]
) -> dict[str, int]:
    """Count the documents that contain each template word."""
    vocabulary = sorted({word for pattern in patterns for word in pattern["words"]})
    matched_words = F.array_intersect(
        "words", F.split(F.lit(" ".join(vocabulary)), " ")
    )
    return dict(
        tokenized_docs.select(F.explode(matched_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )


def _postings(patterns: list[dict], frequencies: dict[str, int]) -> list[dict]:
    """Index the half of each template's words with the highest inverse document frequency."""
    postings = []
    for pattern in patterns:
        ranked_words = sorted(
            enumerate(pattern["words"]), key=lambda item: frequencies.get(item[1], 0)
        )
        rarest_words = ranked_words[: max(2, math.ceil(pattern["length"] / 2))]
        postings += [
            pattern | {"word": word, "offset": offset} for offset, word in rarest_words
        ]
    return postings
