"""Compact blobs of 64-bit keys, so that Spark can shuffle one per corpus word.

A row per key would cost the shuffle some 30 bytes; a sorted blob costs about 6, because the
unused high bytes of its steps are stored together and compress to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """Bytes of ``values`` with all lowest bytes first, then all second ones, and so on."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type = np.uint64) -> np.ndarray:
    """Inverse of :func:`pack`."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Pack ascending 64-bit keys as steps."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """Inverse of :func:`pack_sorted`."""
    return np.cumsum(unpack(data), dtype=np.uint64)


def bucket_ranges(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, first, end) of the ascending ``keys`` in each non-empty range of the key space."""
    buckets = ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    edges = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] + np.uint64(1)))
    for first, end in zip(edges, [*edges[1:], len(keys)]):
        yield int(buckets[first]), int(first), int(end)


def members(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` is among the ascending ``of``."""
    if not len(of):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(of, keys), len(of) - 1)
    return of[at] == keys
