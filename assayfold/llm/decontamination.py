"""Detect benchmark contamination in training documents by approximate string matching.

By the pigeonhole principle, if an item split into k + 1 pieces matches with at most k edits, at
least one piece matches exactly. An Aho-Corasick automaton finds all exact piece matches, and Myers'
bit-parallel edit distance verifies the surrounding text.

Short pieces also match by chance, so each hit is first verified against a segment of a few pieces.
This adds no false negatives: by the same argument, some segment of j pieces matches with fewer
than j edits.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm.documents import (
    get_column_type,
    join_document_results,
    exclude_doc_ids,
)
from assayfold.llm.words import (
    iter_chunks,
    split_lowercase_words,
    lengths_to_offsets,
    ranges,
)
from assayfold.runtime import BoundedBroadcast

Bits = TypeVar("Bits", int, np.ndarray)

_WORD_BITS = 64
_PIECES_PER_SEGMENT = 4
_HIT_BATCH_SIZE = 2**13

# Segments are verified on code points modulo this value; collisions can only lower the distance.
_CHAR_CLASSES = 64


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum edit ``distance`` for each benchmark match.

    ``items`` has columns ``item_id`` and ``text``. Both sides are normalized to lowercase
    alphanumeric words separated by single spaces. An item of m normalized characters matches if it
    is within ``floor(error_rate * m)`` insertions, deletions and substitutions of a substring.

    Null and empty texts never match. Items shorter than ``min_chars`` are skipped because they
    could match by chance. Duplicate rows on either side produce duplicate matches. The corpus is
    scanned once per ``block_bytes`` of items and is never shuffled.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError(
            f"the error rate must be at least 0 and under 0.5, not {error_rate}"
        )
    items = items.select("item_id", "text")
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_matches = [
        _search_item_block(
            docs, items.filter(block_id == i), error_rate, max(min_chars, 1)
        )
        for i in range(n_blocks)
    ]
    return functools.reduce(DataFrame.unionByName, block_matches)


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize ``matches`` for each row of ``docs``, using a null-safe join on ``doc_id``.

    Return ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and ``distance`` of the
    closest item (null for clean documents). Ties are broken by the smallest ``item_id``.
    """
    closest = F.min(F.struct("distance", "item_id")).alias("closest")
    n_items = F.count_distinct(F.struct("item_id")).alias("n_items")
    return join_document_results(
        docs.select("doc_id"),
        matches.groupBy("doc_id").agg(n_items, closest),
        lambda summary: {
            "contaminated": summary.isNotNull(),
            "n_items": F.zeroifnull(summary["n_items"]),
            "item_id": summary["closest"]["item_id"],
            "distance": summary["closest"]["distance"],
        },
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Drop documents whose ``doc_id`` is returned by :func:`find_benchmark_matches`.

    Rows with a null ``doc_id`` are also dropped because they cannot be verified as clean.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return exclude_doc_ids(
        docs_with_id, find_benchmark_matches(docs_with_id, items, error_rate)
    )


def myers_distances(
    match_masks: Iterable[Bits], pattern_length: Bits
) -> Iterator[Bits]:
    """Yield, for each text position, the minimum edit distance of a substring ending there.

    Each mask has bit i set if that text character equals the pattern's i-th character. Use Python
    integers for one pattern of any length, or ``uint64`` arrays for many of up to 64 characters.
    """
    high_bit = 1 << (pattern_length - 1)
    all_bits = high_bit | (high_bit - 1)
    v_pos = all_bits
    v_neg = all_bits ^ all_bits
    distance = pattern_length
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + ((h_pos & high_bit) != 0) - ((h_neg & high_bit) != 0)
        h_pos = (h_pos << 1) & all_bits
        v_pos = ((h_neg << 1) | ~(diag_zero | h_pos)) & all_bits
        v_neg = h_pos & diag_zero
        yield distance


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to a substring of ``text``."""
    char_masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        char_masks[char] |= 1 << i
    return min(
        myers_distances((char_masks[char] for char in text), len(pattern)),
        default=len(pattern),
    )


def _search_item_block(
    docs: DataFrame, items: DataFrame, error_rate: float, min_chars: int
) -> DataFrame:
    block = items.toArrow()
    broadcast_index = BoundedBroadcast(
        (
            block["item_id"].combine_chunks(),
            _PieceIndex(block["text"], error_rate, min_chars),
        ),
        "the pieces of a block of benchmark items",
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = broadcast_index.value
        for chunk in iter_chunks(batches, 2**20):
            if distances := index.distances(chunk["text"]):
                row_indices, item_indices = np.array(list(distances)).T
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(row_indices),
                        "item_id": item_ids.take(item_indices),
                        "distance": list(distances.values()),
                    }
                )

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, item_id {get_column_type(items, 'item_id')}, distance long"
    return docs.select("doc_id", "text").mapInArrow(search_batches, schema)


def _normalize_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, str, np.ndarray]:
    """Return the concatenated normalized texts as code points and a string, plus their offsets."""
    words, bounds = split_lowercase_words(texts, np.strings.isalnum)
    return words.codes, words.codes.tobytes().decode("utf-32-le"), words.offsets[bounds]


class _PieceIndex:
    """Search index that maps the pieces of a block of items to the segments containing them."""

    def __init__(
        self, texts: pa.ChunkedArray, error_rate: float, min_chars: int
    ) -> None:
        codes, joined_text, offsets = _normalize_texts(texts)
        self.items = [
            joined_text[start:end].rstrip()
            for start, end in itertools.pairwise(offsets)
        ]
        self.budgets = [
            math.floor(len(item) * error_rate + 1e-9) for item in self.items
        ]

        postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        segments = []
        for item_index, item in enumerate(self.items):
            if len(item) < min_chars:
                continue
            for bounds in _split_into_segments(len(item), self.budgets[item_index]):
                for start, end in itertools.pairwise(bounds):
                    postings[item[start:end]].append(
                        (len(segments), end - 1 - bounds[0])
                    )
                length = min(bounds[-1] - bounds[0], _WORD_BITS)
                segments.append((item_index, bounds[0], length, len(bounds) - 2))
        self.item, self.offset, self.length, self.errors = (
            np.array(segments, int).reshape(-1, 4).T
        )

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_index, piece in enumerate(postings):
            self.automaton.add_word(piece, piece_index)
        self.automaton.make_automaton()
        self.use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self.uses = np.array(
            list(itertools.chain.from_iterable(postings.values())), int
        )

        self.columns = np.zeros(len(segments) * _CHAR_CLASSES, np.uint64)
        char_classes = (
            codes[ranges(offsets[self.item] + self.offset, self.length)] % _CHAR_CLASSES
        )
        segment_ids = np.repeat(np.arange(len(segments)), self.length)
        bits = 1 << ranges(0, self.length).astype(np.uint64)
        np.bitwise_or.at(self.columns, segment_ids * _CHAR_CLASSES + char_classes, bits)

    def distances(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Map (text index, item index) to edit distance for pairs within the item's edit limit."""
        codes, joined_text, offsets = _normalize_texts(texts)
        regions: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for row_index, item_index, start in sorted(
            set(self._alignments(codes, joined_text, offsets))
        ):
            max_edits = self.budgets[item_index]
            low = max(start - max_edits, offsets[row_index])
            high = min(
                start + len(self.items[item_index]) + max_edits,
                offsets[row_index + 1] - 1,
            )
            merged_spans = regions[row_index, item_index]
            if merged_spans and low <= merged_spans[-1][1]:
                merged_spans[-1][1] = high
            else:
                merged_spans.append([low, high])
        min_distances = {
            pair: min(
                min_edit_distance(self.items[pair[1]], joined_text[low:high])
                for low, high in spans
            )
            for pair, spans in regions.items()
        }
        return {
            pair: edits
            for pair, edits in min_distances.items()
            if edits <= self.budgets[pair[1]]
        }

    def _alignments(
        self, codes: np.ndarray, joined_text: str, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, item start) for hits that pass segment verification."""
        if not len(self.automaton):
            return
        char_classes = (codes % _CHAR_CLASSES).astype(np.uint8)
        flat_hits = itertools.chain.from_iterable(self.automaton.iter(joined_text))
        while len(
            hits := np.fromiter(itertools.islice(flat_hits, 2 * _HIT_BATCH_SIZE), int)
        ):
            posting_starts = self.use_offsets[hits[1::2]]
            counts = self.use_offsets[hits[1::2] + 1] - posting_starts
            segment_ids, end_offsets = self.uses[ranges(posting_starts, counts)].T
            ends = np.repeat(hits[::2], counts)
            starts, max_edits, lengths = (
                ends - end_offsets,
                self.errors[segment_ids],
                self.length[segment_ids],
            )
            mask_offsets, window_starts = (
                segment_ids * _CHAR_CLASSES,
                starts - max_edits,
            )
            match_masks = (
                self.columns.take(
                    mask_offsets + char_classes.take(window_starts + step, mode="clip")
                )
                for step in range((lengths + 2 * max_edits).max())
            )
            min_distances = functools.reduce(
                np.minimum, myers_distances(match_masks, lengths.astype(np.uint64))
            )
            row_indices = np.searchsorted(offsets, ends, "right") - 1
            candidates = np.stack(
                [
                    row_indices,
                    self.item[segment_ids],
                    starts - self.offset[segment_ids],
                ],
                axis=1,
            )
            yield from map(tuple, candidates[min_distances <= max_edits].tolist())


def _split_into_segments(length: int, max_edits: int) -> Iterator[list[int]]:
    """Split an item evenly into ``max_edits + 1`` pieces and yield their boundaries per segment."""
    n_pieces = max_edits + 1
    bounds = [length * i // n_pieces for i in range(n_pieces + 1)]
    max_pieces = min(
        max(_WORD_BITS // math.ceil(length / n_pieces), 1), _PIECES_PER_SEGMENT
    )
    n_segments = math.ceil(n_pieces / max_pieces)
    for first, last in itertools.pairwise(
        n_pieces * i // n_segments for i in range(n_segments + 1)
    ):
        yield bounds[first : last + 1]
