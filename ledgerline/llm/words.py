"""Vectorised word hashing and winnowing over many texts at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# An odd base and its inverse modulo 2 ** 64: any stretch of a text can be hashed from running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 booleans that is true for the given byte ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# After lower-casing: digits, a-z and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads hash values over all 64 bits; never 0."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX | np.uint64(1)


# Powers are kept for this many exponents; a higher one is a product of two.
_POWERS = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int) -> np.ndarray:
    values = np.full(_POWERS, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def _running_sums(low: np.ndarray) -> np.ndarray:
    """Sums of all bytes before each place, each byte weighted by the power of the base for its own place."""
    sums = np.zeros(len(low) + 1, np.uint64)
    for block, start in enumerate(range(0, len(low), _POWERS)):
        part = low[start:start + _POWERS].astype(np.uint64) + np.uint64(1)
        part *= _powers(BASE)[:len(part)]
        sums[start + 1:start + 1 + len(part)] = part * np.uint64(pow(BASE, block * _POWERS, 1 << 64))
    return np.cumsum(sums, out=sums)


@dataclass
class Words:
    """The words of consecutive texts: byte positions, hashes, and each text's first word and first byte."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than there are texts, as are offsets
    offsets: np.ndarray
    sums: np.ndarray

    def stretch(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of lower-cased byte stretches; equal stretches hash alike wherever they stand."""
        sums = (self.sums[ends] - self.sums[starts]) * _powers(INVERSE)[starts % _POWERS]
        if len(self.sums) > _POWERS:
            sums *= _powers(pow(INVERSE, _POWERS, 1 << 64))[starts // _POWERS]
        return mixed(sums)

    @property
    def hashes(self) -> np.ndarray:
        return self.stretch(self.starts, self.ends)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, words, "right") - 1


def split_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC) -> Words:
    """Words of a binary array without NULLs: runs of ``word_bytes`` after lower-casing A-Z."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    low = LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.empty(0, np.uint8)
    bounds = (offsets - offsets[0]).astype(np.int64)
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = word_bytes[low]
    edge = np.zeros(len(low) + 1, bool)
    edge[bounds] = True
    changes = inside[1:] != inside[:-1]
    starts = np.flatnonzero(inside[1:] & (changes | edge))
    ends = np.flatnonzero(inside[:-1] & (changes | edge))
    return Words(starts, ends, np.searchsorted(starts, bounds), bounds, _running_sums(low))


def kgrams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive words; runs that cross texts are included."""
    if len(hashes) < k:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - k + 1, np.uint64)
    for i in range(k):
        total = total * np.uint64(BASE) + hashes[i:len(total) + i]
    return mixed(total)


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    out = values[:len(values) - size + 1].copy()
    for i in range(1, size):
        best(out, values[i:len(out) + i], out=out)
    return out


def winnow(words: Words, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints: the least k-gram of every ``window`` consecutive ones.

    Two texts that share ``k + window - 1`` consecutive words share a fingerprint.
    """
    grams = kgrams(words.hashes, k)
    if len(grams) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = _sliding(grams, window, np.minimum)
    at = np.arange(len(least))
    whole = words.first[words.text_of(at) + 1] >= at + k + window - 1
    padded = np.zeros(len(least) + 2 * (window - 1), np.uint64)
    padded[window - 1:window - 1 + len(least)] = np.where(whole, least, 0)
    chosen = np.flatnonzero(_sliding(padded, window, np.maximum) == grams)
    return chosen, grams[chosen]


@dataclass
class Postings:
    """An inverted index from hashes to (text, word position) pairs."""

    keys: np.ndarray
    text: np.ndarray
    position: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, text: np.ndarray, position: np.ndarray) -> Postings:
        order = np.argsort(keys, kind="stable")
        return cls(keys[order], text[order], position[order])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All matches, as pairs of an index into ``hashes`` and an index into the postings."""
        if not len(self.keys):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        left = np.searchsorted(self.keys, hashes)
        found = np.flatnonzero(self.keys[np.minimum(left, len(self.keys) - 1)] == hashes)
        left = left[found]
        counts = np.searchsorted(self.keys, hashes[found], "right") - left
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(found, counts), np.repeat(left, counts) + within
