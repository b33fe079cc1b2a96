"""Exact substring deduplication: remove long repeated passages using a bucketed suffix array.

A passage of ``min_bytes`` is repeated if and only if its suffix shares a prefix of that length with
a neighbour in the suffix array. To build the array in parallel, suffixes are partitioned by
*anchor* (minimizer): the shorter substring with the smallest hash in their first ``min_bytes``.
Matching suffixes have the same anchor, and so do long runs of consecutive suffixes, so each run is
shuffled as a single *segment* of text.

A suffix with a unique anchor needs no sorting, and identical segments are sorted once. Segments of
a skewed anchor that is too frequent for one task are repartitioned using longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.llm.documents import (
    hint_shuffle_hash,
    get_column_type,
    join_document_results,
)
from assayfold.llm.scratch import ScratchDirectory
from assayfold.llm.suffix_sort import PrefixHashes, sort_suffixes
from assayfold.llm.words import (
    CHUNK_BYTES,
    iter_chunks,
    lengths_to_offsets,
    ranges,
    splitmix64,
    encode_utf8,
)
from assayfold.runtime import materialize

# Approximate number of segments per sort call; segments are batched by anchor.
_SEGMENT_BATCH_SIZE = 512

# Low bits of an anchor's hash that store its position, so one sliding minimum finds both.
_POSITION_BITS = 20

# Arrow batch size for texts sent to Python; much smaller batches save little and cost system time.
_BATCH_BYTES = 2**23
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def repeated_spans(
    docs: DataFrame, min_bytes: int = 400, max_segments: int = 4096
) -> DataFrame:
    """Return ``doc_id`` and the sorted, maximal ``spans(start, end)`` of its repeated bytes.

    A byte of the UTF-8 text is repeated if it lies in a ``min_bytes`` window that also occurs at
    another position in any document. Offsets are 0-based and ends are exclusive. ``max_segments``
    limits how many segments of one anchor a task sorts and does not affect the result.

    Documents with no repeated bytes, including null and short texts, are omitted. Duplicate rows
    count as repeats of each other, and rows with a null id are ignored.
    """
    if not 0 < min_bytes <= CHUNK_BYTES or max_segments < 1:
        raise ValueError(
            f"min_bytes must be 1 to {CHUNK_BYTES}, and max_segments positive"
        )
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("owner"), F.col("text").cast("binary")
    )
    config = _AnchorConfig(min_bytes, min_bytes // 2, max_segments)
    with ScratchDirectory(docs.sparkSession, "passages") as scratch:
        repeated = _find_repeated_suffixes(texts, config, scratch)
        intervals = repeated.groupBy(F.col("owner").alias("doc_id")).agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(
                F.collect_list(F.col("start") + F.col("n") + min_bytes - 1)
            ).alias("ends"),
        )
        return materialize(
            intervals.select("doc_id", _merge_intervals("starts", "ends")),
            "repeated-spans",
        )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans``, their byte count ``n_removed``, and the remaining bytes as ``kept``.

    ``kept`` is binary because a span may end inside a character. It is empty for null text.
    """
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")

    def build_columns(result: Column) -> dict[str, Column]:
        doc_spans = F.coalesce(
            result["spans"], F.array().cast(spans.schema["spans"].dataType)
        )

        def extract_gaps(data: Column) -> Column:
            return F.zip_with(
                F.array_prepend(doc_spans["end"], 0),
                F.array_append(doc_spans["start"], F.octet_length(data)),
                lambda start, end: F.substring(data, start + 1, end - start).cast(
                    "string"
                ),
            )

        # Pass the bytes as a lambda argument so they are copied once rather than once per gap.
        remaining = F.array_join(
            F.transform(F.array(text_bytes), extract_gaps)[0], ""
        ).cast("binary")
        n_removed = F.aggregate(
            doc_spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return {
            "spans": doc_spans,
            "n_removed": n_removed.cast("long"),
            "kept": remaining,
        }

    return join_document_results(docs, spans, build_columns)


@dataclass(frozen=True)
class _AnchorConfig:
    """Anchor settings: suffixes are compared on ``depth`` bytes; anchors have ``depth - slack``."""

    depth: int
    slack: int
    max_segments: int

    def anchors(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor hash and position for each suffix in ``starts`` (sorted ascending)."""
        hashes = np.empty(len(starts), np.int64)
        positions = np.empty(len(starts), np.int64)
        position_mask = np.uint64(2**_POSITION_BITS - 1)
        for chunk_start in range(0, len(data) - self.depth + 1, CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + CHUNK_BYTES + self.depth - 1]
            candidates = splitmix64(
                PrefixHashes(chunk).of_windows(self.depth - self.slack)
            )
            minima = candidates & ~position_mask | np.arange(
                len(candidates), dtype=np.uint64
            )
            lookahead = 0
            while step := min(lookahead + 1, self.slack - lookahead):
                minima = np.minimum(minima[:-step], minima[step:])
                lookahead = lookahead + step
            in_chunk = slice(
                *np.searchsorted(starts, [chunk_start, chunk_start + CHUNK_BYTES])
            )
            min_idx = (minima[starts[in_chunk] - chunk_start] & position_mask).view(
                np.int64
            )
            hashes[in_chunk], positions[in_chunk] = (
                candidates[min_idx].view(np.int64),
                chunk_start + min_idx,
            )
        return hashes, positions

    def suffixes(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, ...]:
        """Return the joined bytes, text offsets, and starts of suffixes at least ``depth`` long."""
        encoded_texts = encode_utf8(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in encoded_texts])
        starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - self.depth, 0))
        return np.frombuffer(b"\0".join(encoded_texts), np.uint8), offsets, starts


def _find_repeated_suffixes(
    texts: DataFrame, config: _AnchorConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return runs of ``n`` repeated suffixes beginning at ``start`` in ``texts(owner, text)``."""
    with _limit_arrow_batch_size(texts.sparkSession):
        runs = scratch.table(_find_anchor_runs(texts, config))
    shared_anchors = scratch.table(
        runs.groupBy("anchor").agg(F.sum("weight").alias("n")).filter("n > 1")
    )
    candidates = runs.join(hint_shuffle_hash(shared_anchors), "anchor", "semi").groupBy(
        "owner"
    )
    candidates = candidates.agg(
        F.sort_array(F.collect_set(F.struct("start", "n", "anchor"))).alias("runs")
    )
    segment = F.substring("text", F.col("start") + 1, F.col("n") + config.depth - 1)
    occurrences = scratch.table(
        texts.join(hint_shuffle_hash(candidates), "owner")
        .select("owner", "text", F.inline("runs"))
        .withColumn("text", segment)
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    by_digest = occurrences.groupBy(F.col("digest").alias("owner"), "anchor", "n")
    segments = scratch.table(
        by_digest.agg(F.first("text").alias("text"), F.count("*").alias("uses"))
    )
    duplicates = segments.filter(F.col("uses") > 1).select("owner", F.lit(0), "n")
    repeats = duplicates.union(_resolve_segment_repeats(segments, config, scratch))
    return (
        occurrences.select("owner", "start", "digest")
        .join(scratch.table(repeats.toDF("digest", "offset", "n")), "digest")
        .select("owner", (F.col("start") + F.col("offset")).alias("start"), "n")
    )


def _resolve_segment_repeats(
    segments: DataFrame, config: _AnchorConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Find repeated suffixes of distinct segments by sorting, using longer anchors on skew."""
    segments = segments.select("anchor", "owner", "text")
    skewed_anchors = (
        segments.groupBy("anchor").count().filter(F.col("count") > config.max_segments)
    )
    skewed_anchors = scratch.table(skewed_anchors)
    n_batches = math.ceil((segments.count() + 1) / _SEGMENT_BATCH_SIZE)
    # With zero slack a segment is its own anchor, so anchors are shared only on a hash collision.
    if not config.slack or skewed_anchors.isEmpty():
        return _sort_segment_suffixes(segments, config, n_batches)
    skewed_segments = segments.join(skewed_anchors, "anchor", "semi").drop("anchor")
    return _sort_segment_suffixes(
        segments.join(skewed_anchors, "anchor", "anti"), config, n_batches
    ).union(
        _find_repeated_suffixes(
            skewed_segments, replace(config, slack=config.slack // 16), scratch
        )
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, since each task holds off-heap copies of batches."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[pa.Array, pa.Array, int]]:
    """Yield owners, text slices totalling about one chunk, and the slices' starting byte offset.

    Longer texts are split into overlapping slices so each ``depth``-byte window is in exactly one.
    """
    for chunk in iter_chunks(batches):
        max_length = pc.max(pc.binary_length(chunk["text"])).as_py() or 0
        for start in range(0, max_length - depth + 1, CHUNK_BYTES):
            stop = start + CHUNK_BYTES + depth - 1
            yield chunk["owner"], pc.binary_slice(chunk["text"], start, stop), start


def _find_anchor_runs(texts: DataFrame, config: _AnchorConfig) -> DataFrame:
    """Return runs of suffixes sharing an anchor, with weight 2 if the anchor recurs in the run."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owners, text_slices, slice_start in _iter_text_chunks(
            batches, config.depth
        ):
            data, offsets, starts = config.suffixes(text_slices)
            anchors, positions = config.anchors(data, starts)
            first_idx, run_lengths = _find_consecutive_runs(starts, anchors)
            n_parts = -(-run_lengths // (config.slack + 1))
            first_idx = np.repeat(first_idx, n_parts) + ranges(0, n_parts) * (
                config.slack + 1
            )
            run_lengths = np.diff(first_idx, append=len(starts))
            weight = 1 + (
                positions[first_idx] != positions[first_idx + run_lengths - 1]
            ).astype(np.int32)
            columns = _locate_runs(owners, offsets, starts[first_idx], run_lengths)
            columns["start"] += slice_start
            yield pa.record_batch(
                columns | {"anchor": anchors[first_idx], "weight": weight}
            )

    schema = f"owner {get_column_type(texts, 'owner')}, start int, n int, anchor long, weight int"
    return texts.mapInArrow(scan_batches, schema)


def _sort_segment_suffixes(
    segments: DataFrame, config: _AnchorConfig, n_batches: int
) -> DataFrame:
    def find_repeats(group: pa.Table) -> pa.Table:
        data, offsets, starts = config.suffixes(group["text"])
        anchors, positions = config.anchors(data, starts)
        # Matching suffixes also have their anchor at the same relative offset.
        buckets = anchors + (positions - starts)
        by_bucket = np.argsort(buckets)
        bucket_sizes = _find_consecutive_runs(
            np.arange(len(starts)), buckets[by_bucket]
        )[1]
        suffix_array, lcp = sort_suffixes(
            data, starts[by_bucket], bucket_sizes, config.depth
        )
        is_match = lcp == config.depth
        repeated = np.sort(suffix_array[is_match | np.roll(is_match, 1)])
        first_idx, run_lengths = _find_consecutive_runs(
            repeated, np.zeros_like(repeated)
        )
        return pa.table(
            _locate_runs(group["owner"], offsets, repeated[first_idx], run_lengths)
        )

    batched = segments.select(
        "owner", "text", F.pmod(F.xxhash64("anchor"), n_batches).alias("call")
    )
    return batched.groupBy("call").applyInArrow(
        find_repeats, "owner binary, start int, n int"
    )


def _find_consecutive_runs(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and length of each run of consecutive positions with the same key."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(positions) != 1) | (keys[1:] != keys[:-1])
    first_idx = np.flatnonzero(is_run_start)
    return first_idx, np.diff(first_idx, append=len(positions))


def _locate_runs(
    owners: pa.Array | pa.ChunkedArray,
    offsets: np.ndarray,
    positions: np.ndarray,
    run_lengths: np.ndarray,
) -> dict:
    rows = np.searchsorted(offsets, positions, "right") - 1
    start = (positions - offsets[rows]).astype(np.int32)
    return {
        "owner": owners.take(rows),
        "start": start,
        "n": run_lengths.astype(np.int32),
    }


def _merge_intervals(starts: str, ends: str) -> Column:
    """Merge intervals from separately sorted bounds, splitting where an end precedes the next start."""
    span_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
    )
    span_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.arrays_zip(span_starts.alias("start"), span_ends.alias("end")).alias(
        "spans"
    )
