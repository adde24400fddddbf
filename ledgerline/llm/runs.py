"""Tokens of consecutive texts as Arrow buffers: runs of chosen bytes, lower-cased."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from ledgerline.llm.tables import SLICE_BYTES, byte_slices
from ledgerline.llm.words import LOWER


@dataclass
class Runs:
    """The tokens of several texts, in order, without the bytes between them."""

    data: np.ndarray
    offsets: np.ndarray  # where each token starts in ``data``, and where the last one ends
    text: np.ndarray  # the text that each token stands in
    piece: np.ndarray  # tokens with equal numbers stand in one piece of one text

    @property
    def values(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets.astype(np.int32)), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(self.text), buffers)

    @cached_property
    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each token, and the distinct tokens that the numbers stand for."""
        codes = self.values.dictionary_encode()
        return codes.indices.to_numpy(zero_copy_only=False).astype(np.int64), codes.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token; every distinct one is hashed once."""
        codes, distinct = self.coded
        return hashes_of(distinct)[codes]


def hashes_of(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text or byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values))


def split_runs(texts: pa.Array, token_bytes: np.ndarray, breaks: np.ndarray | None = None) -> Runs:
    """Runs of ``token_bytes`` in a binary array without NULLs; a byte of ``breaks`` starts a new piece.

    Both are tables of 256 booleans over bytes after lower-casing A-Z.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    source = texts.buffers()[2]
    data = LOWER[np.frombuffer(source, np.uint8)[offsets[0]:offsets[-1]]] if source else np.empty(0, np.uint8)
    bounds = (offsets - offsets[0]).astype(np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = token_bytes[data]
    edge = inside[1:] != inside[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & edge)
    ends = np.flatnonzero(inside[:-1] & edge)
    text = np.searchsorted(bounds, starts, "right") - 1
    piece = text
    if breaks is not None:
        piece = text + np.searchsorted(np.flatnonzero(breaks[data]), starts)
    return Runs(data[inside[1:-1]], np.concatenate([[0], np.cumsum(ends - starts)]), text, piece)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        start = 0
        for part in byte_slices(batch.column(column), limit):
            yield batch.slice(start, len(part))
            start += len(part)


def codes_of(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number per row that tells the combinations of ``columns`` apart, and the first row of each number."""
    coded = [c.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) for c in columns]
    first, codes = np.unique(joint_key([(c, int(c.max(initial=0)) + 1) for c in coded]), return_index=True,
                             return_inverse=True)[1:]
    return codes, first


def joint_key(columns: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """One exact integer key for several columns of numbers, each below its given bound."""
    key, size = np.zeros(len(columns[0][0]), np.int64), 1
    for values, bound in columns:
        if size * bound >= 1 << 62:
            distinct, key = np.unique(key, return_inverse=True)
            size = len(distinct)
        key, size = key * bound + values, size * bound
    return key
