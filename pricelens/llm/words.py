"""Vectorised words, word hashes and fixed-length word windows of Arrow text columns.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return. Every hash is a Rabin-Karp polynomial modulo 2**64: prefix sums over the
whole block give each word's (or window's) hash in constant time, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BLOCK_BYTES = 1 << 20

_codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_folded = _codes.copy()
_folded[ord("A"):ord("Z") + 1] = _codes[ord("a"):ord("z") + 1]
_is_space = np.isin(np.arange(256), list(SPACES))
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _power(name: str, factor: np.uint64, n: int) -> np.ndarray:
    """Powers 0..n-1 of ``factor`` modulo 2**64, kept for the next block."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def _sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values[i] * BASE**i``, with a leading zero."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("base", BASE, len(values)), out=out[1:])
    return out


@dataclass
class Words:
    """The words of some consecutive rows: hashes, byte spans and where each row's words begin."""

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words bounds[i]:bounds[i + 1] belong to row first_row + i
    data: np.ndarray  # the rows' UTF-8 bytes
    offsets: np.ndarray  # row i's bytes are data[offsets[i]:offsets[i + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """Row number, within this block, of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` consecutive words within a row."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        sums = _sums(self.hashes)
        hashes = (sums[size:] - sums[:-size]) * _power("inverse", INVERSE, n - size + 1)
        last = np.repeat(self.bounds[1:], self.counts)[: n - size + 1]
        first = np.flatnonzero(np.arange(size, n + 1) <= last)
        return mix(hashes[first]), first


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hash of each span of bytes; with ``fold``, the letters A-Z count as a-z."""
    sums = _sums((_folded if fold else _codes)[data])
    return mix((sums[ends] - sums[starts]) * _power("inverse", INVERSE, len(data) + 1)[starts])


def as_text(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One large-string array; nulls become empty texts."""
    column = column.cast(pa.large_string())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    return column.fill_null("") if column.null_count else column


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a large-string array, without a copy."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), at


def word_blocks(column: pa.Array | pa.ChunkedArray, fold: bool = False) -> Iterator[Words]:
    """Words of all rows, in blocks of about a megabyte of text (a longer text is its own block).

    With ``fold``, hashes treat the letters A-Z like a-z.
    """
    column = as_text(column)
    if not len(column):
        return
    data, at = raw(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        yield _words(row, data[at[row]:at[end]], at[row:end + 1] - at[row], fold)
        row = end


def _words(first_row: int, data: np.ndarray, offsets: np.ndarray, fold: bool) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_is_space[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    hashes = span_hashes(data, starts, ends, fold)
    return Words(first_row, hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)
