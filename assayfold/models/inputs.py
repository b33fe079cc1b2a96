"""Model inputs: a batch of structures or embeddings, as arrays."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayfold.functions.token_arrays import split_tokens

# Special tokens required in every vocabulary.
PAD, UNK, CLS, SEP = SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")

Encoding = TypeVar("Encoding")


class SparseMatrix(NamedTuple):
    """A matrix in row-major coordinate (COO) format, so unused vocabulary tokens add no cost."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply by a vector. A row's summation order is independent of its position."""
        return np.bincount(self.rows, self.values * vector[self.columns])

    def compact(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-empty columns and a dense matrix of those columns."""
        columns, inverse = np.unique(self.columns, return_inverse=True)
        matrix = np.zeros((self.rows[-1] + 1, len(columns)))
        matrix[self.rows, inverse] = self.values
        return columns, matrix


@dataclass(frozen=True)
class Tokenizer:
    """Encodes valid structures as sequences: ``[CLS]``, at most ``max_len - 2`` tokens, ``[SEP]``.

    A token's id is its index in ``tokens``.
    """

    tokens: tuple[str, ...]
    max_len: int

    def __post_init__(self) -> None:
        if self.max_len < 2:
            raise ValueError(
                f"max_len must leave room for {CLS} and {SEP}, not be {self.max_len}"
            )
        if not set(SPECIAL_TOKENS) <= set(self.tokens):
            raise ValueError(f"the vocabulary must hold {', '.join(SPECIAL_TOKENS)}")

    def to_checkpoint(self) -> dict[str, Any]:
        """Serialise to a JSON-compatible dict. ``max_len`` is stored in the manifest instead."""
        return {"tokens": self.tokens}

    @classmethod
    def from_checkpoint(cls, checkpoint: Mapping[str, Any], max_len: int) -> Tokenizer:
        """Restore a tokenizer from the output of :meth:`to_checkpoint`."""
        return cls(tuple(checkpoint["tokens"]), max_len)

    def counts(self, structures: pa.Array) -> SparseMatrix:
        """Return the token counts of each structure's sequence."""
        ids, rows, _ = self._truncated(structures)
        vocab_size = len(self.tokens)
        special_ids = [self.tokens.index(CLS), self.tokens.index(SEP)]
        special_indices = np.arange(len(structures))[:, None] * vocab_size + special_ids
        flat_indices, counts = np.unique(
            np.append(rows * vocab_size + ids, special_indices), return_counts=True
        )
        return SparseMatrix(*np.divmod(flat_indices, vocab_size), counts.astype(float))

    def shares(self, structures: pa.Array) -> SparseMatrix:
        """Return the relative frequency of each token in each structure's sequence."""
        rows, columns, counts = self.counts(structures)
        return SparseMatrix(rows, columns, counts / np.bincount(rows, counts)[rows])

    def sequences(self, structures: pa.Array) -> np.ndarray:
        """Return each structure's token ids, padded with -1 to the longest sequence."""
        ids, rows, positions = self._truncated(structures)
        lengths = np.bincount(rows, minlength=len(structures))
        padded = np.full((len(structures), lengths.max(initial=0) + 2), -1, np.int32)
        padded[:, 0] = self.tokens.index(CLS)
        padded[rows, positions + 1] = ids
        padded[np.arange(len(structures)), lengths + 1] = self.tokens.index(SEP)
        return padded

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_string())

    def _truncated(
        self, structures: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, rows, _ = split_tokens(structures)
        vocab_indices = pc.index_in(tokens, self._token_array)
        ids = (
            vocab_indices.fill_null(self.tokens.index(UNK)).to_numpy().astype(np.int64)
        )
        positions = (
            np.arange(len(rows))
            - np.searchsorted(rows, np.arange(len(structures)))[rows]
        )
        within_limit = positions < self.max_len - 2
        return ids[within_limit], rows[within_limit], positions[within_limit]


class InputBatch:
    """A batch of non-null inputs. Encodings are cached so that models can share them."""

    def __init__(self, values: pa.Array) -> None:
        self.values = values
        self._encodings: dict[tuple, Any] = {}

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def texts(self) -> list[str]:
        """The structures as Python strings, for models that use their own tokenizer."""
        return self.values.to_pylist()

    def encoded(
        self, encode: Callable[..., Encoding], tokenizer: Tokenizer | None
    ) -> Encoding:
        """Return ``encode(tokenizer, values)``, caching the result."""
        key = encode, tokenizer
        if key not in self._encodings:
            self._encodings[key] = encode(tokenizer, self.values)
        return self._encodings[key]


def as_matrix(vectors: pa.Array) -> SparseMatrix:
    """Convert equal-length numeric lists to a matrix with one row per list."""
    values = vectors.flatten().to_numpy().astype(float)
    return SparseMatrix(
        *np.divmod(np.arange(len(values)), len(values) // len(vectors)), values
    )


def list_array(matrix: np.ndarray) -> pa.Array:
    """Return the rows of a matrix as an Arrow array of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
