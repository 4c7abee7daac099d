"""Cut documents into pieces whose lengths are powers of two, one training sequence each.

A document of n tokens becomes as many of the longest sequences as fit, then one piece for each
binary digit of the rest. Sequences of one length form a bucket, from which a trainer draws
batches: no sequence holds parts of two documents, and none needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricelens.llm.packing import encoder
from pricelens.llm.words import as_text

LONGEST = 2048
END_ID = 1
BATCH_SEQUENCES = 5000
SEQUENCE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, ids binary"


def binary_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``n``, none above ``longest``, in descending order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def sequences(documents: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
              longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: its place in its document and its little-endian 32-bit token ids.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all of them with
    ``end_id``, which closes every document; null and empty texts have that token alone. The ids
    are those of the byte-level BPE vocabulary in ``ranks_file``, by default byte_bpe_50k.tiktoken
    in the folder TOKENIZER_DIR. Repeated rows are cut again, a null id stays null, and other
    columns are ignored. ``longest`` has to be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, _ = encoder(ranks_file)
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), as_text(batch.column(1))):
                ids = np.frombuffer(encode(text.as_py()), "<u2").astype("<u4").tobytes() + end
                n, start = len(ids) // 4, 0
                for length in binary_lengths(n, longest):
                    rows.append((doc_id, start, length, n, next_id, ids[4 * start:4 * (start + length)]))
                    start += length
                    next_id += 1
                    if len(rows) == BATCH_SEQUENCES:
                        yield _batch(rows)
                        rows = []
        yield _batch(rows)

    return documents.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text").mapInArrow(cut, SEQUENCE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    kinds = [pa.int64()] * 5 + [pa.binary()]
    names = [field.split(" ")[0] for field in SEQUENCE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def write_buckets(cut: DataFrame, path: str) -> None:
    """Write sequences to ``path``, one folder ``length=...`` per bucket.

    A trainer reads a bucket as a matrix: all its id columns have the same number of bytes.
    """
    cut.write.partitionBy("length").parquet(path)
