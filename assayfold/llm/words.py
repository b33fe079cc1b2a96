"""Flat NumPy representations of text for vectorised word processing within tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of this size so that the arrays fit in the CPU cache.
CHUNK_BYTES = 2**18

SPACE = 32


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by applying :func:`iter_slices` to their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], max_bytes)
    )


def iter_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes; an oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate hashes, several times faster than ``numpy.unique``."""
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class Words:
    """A sequence of words stored as a flat array of code points, with one space after each word."""

    codes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> Words:
        """Return the words at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Words(self.codes[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def between(self, start: int, stop: int) -> Words:
        """Return the words in the index range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Words(self.codes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.sums(self._placed_hashes())

    def prefix_hashes(self) -> np.ndarray:
        """Hash every prefix of each word; the value at the trailing space is the word's hash."""
        char_hashes = self._placed_hashes()
        char_hashes[self.offsets[1:-1]] -= self.sums(char_hashes)[:-1]
        return np.cumsum(char_hashes, out=char_hashes)

    def ngrams(self, max_n: int) -> list[np.ndarray]:
        """For each n up to ``max_n``, hash the character n-gram ending at each code point.

        N-grams never extend past the space before their word. Use the high bits of each hash.
        """
        hashes = [self.codes * np.uint32(0x9E3779B1)]
        for n in range(2, max_n + 1):
            previous = np.roll(hashes[-1], 1)
            previous[self.offsets[:-1]] = n << 24
            hashes.append(
                (previous ^ (previous >> 15) ^ self.codes) * np.uint32(0x9E3779B1)
            )
        return hashes

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-code-point values by word along the last axis."""
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def _placed_hashes(self) -> np.ndarray:
        packed = ranges(1, np.diff(self.offsets)).view(np.uint64)
        packed <<= 32
        packed |= self.codes
        return splitmix64(packed)


def split_words(
    texts: Sequence[str], is_word_char: Callable[[np.ndarray], np.ndarray]
) -> tuple[Words, np.ndarray]:
    """Split texts into one flat word sequence and return it with each text's word offsets.

    ``is_word_char`` maps an array of single characters to a boolean mask of word characters.
    """
    codes = np.frombuffer(" ".join([*texts, " "]).encode("utf-32-le"), np.uint32)
    in_word = is_word_char(np.arange(codes.max() + 1, dtype=np.uint32).view("U1")).take(
        codes
    )
    prev_in_word = np.roll(in_word, 1)
    starts, ends = np.flatnonzero(in_word != prev_in_word).reshape(-1, 2).T
    words = Words(codes[in_word | prev_in_word], lengths_to_offsets(ends - starts + 1))
    words.codes[words.offsets[1:] - 1] = SPACE
    return words, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )


def split_lowercase_words(
    texts: pa.Array | pa.ChunkedArray, is_word_char: Callable[[np.ndarray], np.ndarray]
) -> tuple[Words, np.ndarray]:
    """Lowercase a column and apply :func:`split_words`, one slice at a time to save memory."""
    codes = [np.empty(0, np.uint32)]
    lengths = [np.empty(0, int)]
    counts = [np.empty(0, int)]
    for rows in iter_slices(texts):
        lowercased = [
            text.decode(errors="replace").lower() for text in encode_utf8(texts[rows])
        ]
        words, text_offsets = split_words(lowercased, is_word_char)
        codes.append(words.codes)
        lengths.append(np.diff(words.offsets))
        counts.append(np.diff(text_offsets))
    return Words(
        np.hstack(codes), lengths_to_offsets(np.hstack(lengths))
    ), lengths_to_offsets(np.hstack(counts))


@dataclass(frozen=True)
class Windows:
    """Sliding windows of at most ``width`` words, stored as text index, start word and length."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    width: int

    @classmethod
    def covering(cls, text_offsets: np.ndarray, width: int, stride: int) -> Windows:
        """Start a window every ``stride`` words of each text, until one reaches the text's end."""
        sizes = np.diff(text_offsets)
        counts = np.where(sizes > 0, -(-np.maximum(sizes - width, 0) // stride) + 1, 0)
        text_ids = np.repeat(np.arange(len(sizes)), counts)
        start = text_offsets[text_ids] + stride * ranges(0, counts)
        return cls(
            text_ids,
            start,
            np.minimum(width, text_offsets[text_ids + 1] - start),
            width,
        )

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, index: slice | np.ndarray) -> Windows:
        return Windows(
            self.text[index], self.start[index], self.length[index], self.width
        )

    def grid(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices of shape ``(step, window)`` and a mask of the non-padding entries."""
        steps = np.arange(self.width)[:, None]
        return self.start + np.minimum(steps, self.length - 1), steps < self.length

    def batches(self, words: Words, batch_size: int) -> Iterator[tuple[Words, Windows]]:
        """Yield batches of ``batch_size`` consecutive windows, with only the words they cover."""
        for i in range(0, len(self), batch_size):
            batch = self[i : i + batch_size]
            start = batch.start[0]
            stop = batch.start[-1] + batch.length[-1]
            shifted = Windows(batch.text, batch.start - start, batch.length, self.width)
            yield words.between(start, stop), shifted
