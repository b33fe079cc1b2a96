"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm.documents import hint_shuffle_hash, get_column_type, exclude_doc_ids
from assayfold.llm.prefix_join import find_similarity_edges
from assayfold.llm.scratch import ScratchDirectory
from assayfold.llm.union_find import find_component_roots, map_to_roots
from assayfold.llm.words import (
    iter_chunks,
    lengths_to_offsets,
    ranges,
    splitmix64,
    sorted_unique,
    split_words,
    encode_utf8,
)
from assayfold.runtime import materialize

_WHITESPACE = list(" \t\n\v\f\r")


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the group).

    Each document is represented by its distinct shingles of ``shingle_size`` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text is a single shingle. Shingles are compared by
    64-bit hash. Two documents share an edge if their Jaccard similarity is at least ``percent``,
    and each group is a connected component, with no size limit.

    Null or blank text has no shingles and forms a singleton group. There is one output row per
    input row, so duplicate rows give identical results. A null id has no edges and a null group.
    """
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        sampled_shingles = scratch.table(
            _shingle_documents(docs, shingle_size, _hash_sample_fraction(percent))
        )
        candidate_ids = hint_shuffle_hash(
            _prune_candidates(sampled_shingles, percent, scratch)
        )
        texts = docs.select("doc_id", "text").join(candidate_ids, "doc_id", "semi")
        digest = F.struct(
            F.xxhash64("tokens").alias("high"), F.hash("tokens").alias("low")
        )
        shingle_sets = scratch.table(
            _shingle_documents(texts, shingle_size).withColumn("digest", digest)
        )

        canonical_ids = scratch.table(
            shingle_sets.groupBy("digest").agg(F.min("doc_id").alias("id"))
        )
        duplicate_edges = (
            shingle_sets.join(canonical_ids, "digest")
            .select("doc_id", "id")
            .toDF("a", "b")
        )
        distinct_sets = shingle_sets.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")
        )
        edges = find_similarity_edges(
            scratch.table(distinct_sets), percent, scratch
        ).unionByName(duplicate_edges)

        singletons = sampled_shingles.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        groups = map_to_roots(
            singletons, "component_id", find_component_roots(edges, scratch)
        )
        return materialize(groups, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate by :func:`near_duplicate_groups`, keeping each group's smallest id and null ids."""
    groups = near_duplicate_groups(docs, shingle_size, percent)
    return exclude_doc_ids(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def _hash_sample_fraction(percent: int) -> float:
    """Return a hash range fraction well above the share of unique shingles a match can have."""
    return min(1.0, 1.1 - percent / 100)


def _prune_candidates(
    sampled_shingles: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Prune documents that provably have too many unique shingles to meet the threshold.

    Sampling part of the hash range is safe because every document lists all its shingles in that
    part. Documents that the sample cannot rule out remain candidates for the join.
    """
    unique_shingles = (
        sampled_shingles.select("doc_id", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("n") == 1)
        .select("doc_id", F.lit(100).alias("excess"))
    )
    size = F.col("n_shingles")
    allowances = sampled_shingles.filter(size > 0).select(
        "doc_id", (size * (percent - 100)).alias("excess")
    )
    totals = (
        unique_shingles.unionByName(allowances)
        .groupBy("doc_id")
        .agg(F.sum("excess").alias("excess"))
    )
    return scratch.table(totals.filter(F.col("excess") <= 0).select("doc_id"))


def _shingle_documents(
    docs: DataFrame, shingle_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each document's shingle count and its sorted hashes in the sampled hash range."""
    max_hash = np.uint64(int(sample_fraction * 2**64) - 1)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = _shingle_sets(chunk["text"], shingle_size)
            sampled = [
                hashes[: hashes.searchsorted(max_hash, "right")]
                for hashes in shingle_sets
            ]
            tokens = pa.ListArray.from_arrays(
                lengths_to_offsets([len(hashes) for hashes in sampled]).astype(
                    np.int32
                ),
                np.concatenate(sampled).view(np.int64),
            )
            sizes = [len(hashes) for hashes in shingle_sets]
            columns = {"doc_id": chunk["doc_id"], "n_shingles": sizes, "tokens": tokens}
            yield pa.record_batch(columns)

    schema = (
        f"doc_id {get_column_type(docs, 'doc_id')}, n_shingles long, tokens array<long>"
    )
    return docs.select("doc_id", "text").mapInArrow(shingle_batches, schema)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    # Latin-1 maps each byte to one character; multi-byte UTF-8 never contains ASCII whitespace.
    lowered = [text.lower().decode("latin-1") for text in encode_utf8(texts)]
    words, bounds = split_words(lowered, lambda chars: ~np.isin(chars, _WHITESPACE))
    hashes = words.hashes()
    word_counts = np.diff(bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    starts = ranges(bounds[:-1], shingle_counts)
    lengths = np.repeat(word_counts, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = splitmix64(
            shingles + hashes.take(starts + offset, mode="clip") * (offset < lengths)
        )
    return [
        sorted_unique(part)
        for part in np.split(shingles, np.cumsum(shingle_counts)[:-1])
    ]
