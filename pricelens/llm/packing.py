"""Turn documents into token ids and pack them into rows of equal length.

Pieces are packed best-fit-decreasing: the longest first, each into the fullest row that still
has room. A segment tree over free capacities finds that row in logarithmic time. Documents
longer than a row are cut, and every piece records where in its document it begins, so nothing is
lost.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm.words import as_text

ROW_TOKENS = 2048
GROUP_TOKENS = 4 << 20
CACHED_PIECES = 400_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULT = ("ids binary, n_tokens int, cu_seqlens array<int>, position_ids binary, "
          "doc_ids array<long>, token_starts array<long>")


def encoder(ranks_file: str) -> tuple[Callable[[str], bytes], int]:
    """A function from text to little-endian 16-bit token ids, and the id that ends a document.

    The ids are those of the byte-level BPE vocabulary in ``ranks_file``; the first id after
    the vocabulary ends a document. Words are remembered, as most recur.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    end = max(ranks.values()) + 1
    if end > 0xFFFF:
        raise ValueError("the vocabulary needs more than 16 bits")
    encode = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    known: dict[str, bytes] = {}

    def ids(text: str) -> bytes:
        if "  " in text or text.endswith(" "):  # here a token can span the blanks between words
            return np.array(encode(text), "<u2").tobytes()
        if len(known) > CACHED_PIECES:
            known.clear()
        out = []
        head, *rest = text.split(" ")
        for piece in (head, *[" " + r for r in rest]):
            have = known.get(piece)
            if have is None:
                have = known[piece] = np.array(encode(piece), "<u2").tobytes()
            out.append(have)
        return b"".join(out)

    return ids, end


class FreeRows:
    """Open rows by free capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free: int) -> None:
        self._rows[free].append(row)
        self._change(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, free capacity) of the fullest row with room for ``size``."""
        node = size + self._leaves
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._change(free, -1)
        return self._rows[free].pop(), free

    def _change(self, free: int, by: int) -> None:
        node = free + self._leaves
        while node:
            self._count[node] += by
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of indexes into ``lengths``, packed best-fit-decreasing."""
    rows: list[list[int]] = []
    open_rows = FreeRows(capacity)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = open_rows.take(lengths[i])
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        row, free = found
        rows[row].append(i)
        if free > lengths[i]:
            open_rows.add(row, free - lengths[i])
    return rows


def pack_documents(documents: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Packed rows of ``row_tokens`` 16-bit ids.

    ids is one row of the id matrix, filled up with the end id after n_tokens; cu_seqlens holds
    the cumulative lengths of its segments; position_ids restart at 0 with each segment; doc_ids
    and token_starts tell which document, and which of its tokens, a segment begins with. Every
    document ends in the end id, so null and empty texts have one token. Repeated rows are
    packed again; a null id stays null; other columns are ignored. ``ranks_file`` defaults to
    byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR. Rows are packed within groups of
    ``GROUP_TOKENS`` tokens, which bounds memory.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(ranks_file)
        last = np.array([end], "<u2").tobytes()
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), as_text(batch.column(1))):
                ids = encode(text.as_py()) + last
                pieces += [(doc_id, at // 2, ids[at:at + 2 * row_tokens]) for at in range(0, len(ids), 2 * row_tokens)]
                held += len(ids) // 2
                if held >= GROUP_TOKENS:
                    yield from _rows(pieces, row_tokens, last)
                    pieces, held = [], 0
        yield from _rows(pieces, row_tokens, last)

    return documents.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text").mapInArrow(run, RESULT)


def _rows(pieces: list[tuple[int | None, int, bytes]], row_tokens: int, fill: bytes) -> Iterator[pa.RecordBatch]:
    packed = best_fit([len(p[2]) // 2 for p in pieces], row_tokens)
    for first in range(0, len(packed), 500):
        rows = [[pieces[i] for i in row] for row in packed[first:first + 500]]
        ends = [np.cumsum([0, *[len(ids) // 2 for _, _, ids in row]]).astype(np.int32) for row in rows]
        yield pa.RecordBatch.from_arrays([
            pa.array([b"".join(ids for _, _, ids in row) + fill * (row_tokens - int(e[-1])) for row, e in zip(rows, ends)], pa.binary()),
            pa.array([int(e[-1]) for e in ends], pa.int32()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([_positions(e, row_tokens) for e in ends], pa.binary()),
            pa.array([[p[0] for p in row] for row in rows], pa.list_(pa.int64())),
            pa.array([[p[1] for p in row] for row in rows], pa.list_(pa.int64())),
        ], [field.split(" ")[0] for field in RESULT.split(", ")])


def _positions(ends: np.ndarray, row_tokens: int) -> bytes:
    """16-bit positions that restart at every segment; the filling counts as a last segment."""
    starts = np.repeat(ends, np.diff(ends, append=row_tokens))
    return (np.arange(row_tokens) - starts).astype("<u2").tobytes()
