"""The steps of line deduplication that work per character or per band, on Arrow batches.

Built-in expressions pay for an allocation on every shingle, and for a shuffled row on every band.
Where executors may run Python, these steps do the same work for less.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm.lines import BITMAP_COLUMNS, LineMatching
from assayfold.llm.prefix_join import is_similar
from assayfold.llm.scratch import ScratchDirectory
from assayfold.llm.words import (
    lengths_to_offsets,
    splitmix64,
    iter_slices,
    sorted_unique,
    encode_utf8,
)
from assayfold.runtime import filter_without_pushdown, get_parallelism

# Bands are hashed into slots, as many as leave each the bands of about this many lines.
_LINES_PER_SLOT = 2**15


class ArrowLineMatching(LineMatching):
    """The same matching in NumPy, with other hash functions."""

    def signatures(self, lines: DataFrame) -> DataFrame:
        factors = np.array(self.factors(), np.uint32)

        @F.arrow_udf("array<int>")
        def minima(texts: pa.Array) -> pa.Array:
            found = np.empty((len(texts), len(factors)), np.uint32)
            for rows in iter_slices(texts):
                shingles, spans = self._hashes(texts[rows], np.uint32(0x9E3779B1))
                for at, factor in enumerate(factors):
                    found[rows, at] = np.minimum.reduceat(
                        shingles * factor, spans.ravel()
                    )[::2]
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(factors)
            return pa.ListArray.from_arrays(offsets, found.ravel().view(np.int32))

        columns = {
            "high": F.xxhash64("line"),
            "low": F.hash("line"),
            "minima": minima("line"),
        }
        each = (
            F.min(F.col("minima")[at]).alias(name)
            for at, name in enumerate(self.minima())
        )
        by_line = lines.withColumns(columns).groupBy("doc_id", "high", "low")
        return by_line.agg(F.min("number").alias("number"), *each)

    def shared_postings(
        self, signed: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Shuffle each batch's postings packed into a row per slot, and keep repeated bands.

        A bucket, however large, sends one posting per batch to its band's slot. Postings that a
        batch already shows to be shared also go to a slot that depends on the batch alone.
        """
        n_slots = max(
            get_parallelism(signed.sparkSession), signed.count() // _LINES_PER_SLOT
        )

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                bands, keys = self._postings(batch)
                one_each, shared = _find_distinct_and_shared_bands(bands)
                aside = -1 - bands[0] % n_slots
                slots = np.concatenate(
                    [bands[one_each] % n_slots, np.full(len(shared), aside)]
                )
                order = np.concatenate([one_each, shared])[np.argsort(slots)]
                names, sizes = np.unique(slots, return_counts=True)
                offsets = lengths_to_offsets(sizes).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(offsets, own[order])
                    for own in (bands, keys)
                ]
                yield pa.record_batch(
                    [pa.array(names), *lists], names=["slot", "band", "key"]
                )

        def repeated(slot: pa.Table) -> pa.Table:
            bands = _flatten_to_numpy(slot["band"])
            keys = _flatten_to_numpy(slot["key"])
            return pa.table({"band": bands, "key": keys}).take(
                _find_distinct_and_shared_bands(bands)[1]
            )

        schema = "slot long, band array<long>, key array<long>"
        slots = (
            signed.select("key", *self.minima())
            .mapInArrow(pack, schema)
            .groupBy("slot")
        )
        postings = scratch.table(slots.applyInArrow(repeated, "band long, key long"))
        leaders = scratch.table(
            postings.groupBy("band").agg(F.min("key").alias("leader"))
        )
        return postings.join(leaders, "band").select("key", "leader").distinct()

    def similar(self, pairs: DataFrame) -> DataFrame:
        @F.arrow_udf("array<int>")
        def sizes(left: pa.Array, right: pa.Array) -> pa.Array:
            sets = zip(self._sets(left), self._sets(right))
            found = [[len(np.intersect1d(a, b, True)), len(a), len(b)] for a, b in sets]
            return pa.array(found, pa.list_(pa.int32()))

        reached = is_similar(*(F.col("sizes")[at] for at in range(3)), self.percent)
        return filter_without_pushdown(
            pairs.withColumn("sizes", sizes("line_a", "line_b")), reached
        )

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        n_bits = 64 * len(BITMAP_COLUMNS)
        names = ["key", "size", *BITMAP_COLUMNS]

        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.empty((len(batch), 1 + len(BITMAP_COLUMNS)), np.int64)
                for row, shingles in zip(rows, self._sets(batch["line"])):
                    counts = np.bincount(
                        (shingles % n_bits).view(np.int64), minlength=n_bits
                    )
                    row[0], row[1:] = len(shingles), np.packbits(counts & 1 > 0).view(
                        np.int64
                    )
                yield pa.record_batch(
                    [batch["key"], *map(pa.array, rows.T)], names=names
                )

        return lines.mapInArrow(fold, ", ".join(f"{name} long" for name in names))

    def _hashes(
        self, texts: pa.Array, factor: np.unsignedinteger
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the shingle at each character, as wide as ``factor``; add the span of each line's.

        Short lines are filled up to one shingle, with a character that no line holds.
        """
        width = self.shingle_chars
        lines = [
            line.decode(errors="replace").ljust(width, "\n")
            for line in encode_utf8(texts)
        ]
        offsets = lengths_to_offsets([len(line) for line in lines])
        codes = np.frombuffer(
            "".join([*lines, "\n" * width]).encode("utf-32-le"), np.uint32
        )
        shingles = np.zeros(offsets[-1] + 1, factor.dtype)
        for at in range(width):
            shingles ^= codes[at : at + len(shingles)]
            shingles *= factor
            shingles ^= shingles >> (4 * factor.itemsize - 1)
        return shingles, np.column_stack([offsets[:-1], offsets[1:] - width + 1])

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for rows in iter_slices(texts):
            shingles, spans = self._hashes(texts[rows], np.uint64(0x9E3779B97F4A7C15))
            yield from (sorted_unique(shingles[start:end]) for start, end in spans)

    def _postings(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        minima = [batch[name].to_numpy().astype(np.uint64) for name in self.minima()]
        bands = [
            functools.reduce(lambda a, b: splitmix64(a) + b, own)
            for own in self.bands(minima)
        ]
        return np.concatenate(bands).view(np.int64), np.tile(
            batch["key"].to_numpy(), len(bands)
        )


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def _find_distinct_and_shared_bands(bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one place of each distinct band, and all places of those that occur more than once."""
    order = np.argsort(bands)
    first = np.concatenate([[True], np.diff(bands[order]) != 0])
    alone = first & np.append(first[1:], True)
    return order[first], order[~alone]
