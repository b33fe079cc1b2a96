"""Vectorised tokenisation of Arrow batches of valid structures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def split_tokens(structures: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all tokens in order as zero-copy views, with each token's row index and first byte."""
    structures = structures.cast(pa.large_string())
    _, offset_buffer, data_buffer = structures.buffers()
    row_offsets = np.frombuffer(
        offset_buffer, np.int64, len(structures) + 1, 8 * structures.offset
    )
    chars = np.frombuffer(data_buffer, np.uint8)[row_offsets[0] : row_offsets[-1]]
    in_brackets = np.logical_xor.accumulate(is_any_of(chars, "[]"))
    is_label_prefix = chars == ord("%")
    is_continuation = is_any_of(chars, "lr")
    is_continuation[1:] |= in_brackets[:-1] | is_label_prefix[:-1]
    is_continuation[2:] |= is_label_prefix[:-2]
    starts = np.flatnonzero(~is_continuation)
    token_offsets = np.append(starts + row_offsets[0], row_offsets[-1])
    tokens = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(token_offsets), data_buffer
    )
    rows = np.repeat(
        np.arange(len(structures)), np.diff(np.searchsorted(token_offsets, row_offsets))
    )
    return tokens, rows, chars[starts]


def is_any_of(chars: np.ndarray, charset: str) -> np.ndarray:
    """Return a mask of the bytes that match any character in ``charset``."""
    return np.logical_or.reduce([chars == ord(char) for char in charset])
