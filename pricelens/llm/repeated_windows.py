"""Remove passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Each slice of documents sends
its distinct hashes, packed, to the task that owns that part of the hash space; there, a hash
seen in several slices belongs to the first of them, and the others are told. Slices follow the
order of document ids, so no ids travel with the hashes, and a passage held by a third of all
documents still sends one key per slice. Windows to remove merge into maximal word intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm import slices
from pricelens.llm.packed_keys import bucket_ranges, members, pack_sorted, unpack_sorted
from pricelens.llm.words import raw, as_text, word_blocks

WINDOW_WORDS = 13
RESULT = ("doc_id long, text string, n_words long, n_removed long, "
          "removed array<struct<first_word: int, end_word: int>>")


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = WINDOW_WORDS, slice_bytes: int = slices.SLICE_BYTES) -> DataFrame:
    """Drop each word covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: doc_id, the kept words joined by single blanks, the number of
    words and of removed words, and the removed word intervals. Windows are judged on the input
    texts. Null and empty texts have no words; texts shorter than a window lose nothing. Rows
    that share an id keep passages they have in common; a row without an id loses nothing and
    causes no removal. Other columns are ignored.
    """
    placed, n = slices.by_id(documents, id_col, text_col, slice_bytes)

    def send(table: pa.Table) -> pa.Table:
        if table["doc_id"].null_count:  # a slice of rows without ids
            table = table.slice(0, 0)
        keys = np.unique(_windows(table, size)[0])
        rows = [(b, pack_sorted(keys[i:j])) for b, i, j in bucket_ranges(keys, n)]
        place = table["slice"][0].as_py() if rows else None
        return pa.table({"slice": pa.array([place] * len(rows), pa.int64()),
                         "bucket": pa.array([r[0] for r in rows], pa.int64()),
                         "keys": pa.array([r[1] for r in rows], pa.binary())})

    def finish(table: pa.Table, known: pa.Table) -> pa.Table:
        seen = [unpack_sorted(k) for k in known["keys"].to_pylist()]
        return _without_repeats(table, np.sort(np.concatenate(seen)) if seen else np.empty(0, np.uint64), size)

    texts = placed.groupBy("slice")
    later = (texts.applyInArrow(send, "slice long, bucket long, keys binary")
             .groupBy("bucket").applyInArrow(_seen_before, "slice long, keys binary"))
    return texts.cogroup(later.groupBy("slice")).applyInArrow(finish, RESULT)


def _windows(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word (within the row) of every window in the slice."""
    hashes, rows, firsts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for block in word_blocks(table["text"]):
        found, first = block.windows(size)
        row = block.rows[first]
        hashes.append(found)
        rows.append(row + block.first_row)
        firsts.append(first - block.bounds[row])
    return np.concatenate(hashes), np.concatenate(rows), np.concatenate(firsts)


def _seen_before(table: pa.Table) -> pa.Table:
    """For each slice, those of its keys that an earlier slice has as well."""
    keys = [unpack_sorted(k) for k in table["keys"].to_pylist()]
    places = np.repeat(table["slice"].to_numpy(), [len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    again = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    keys, places = keys[again], places[again]
    to = np.unique(places)
    return pa.table({"slice": pa.array(to, pa.int64()),
                     "keys": pa.array([pack_sorted(keys[places == s]) for s in to], pa.binary())})


def _without_repeats(table: pa.Table, known: np.ndarray, size: int) -> pa.Table:
    """The slice's result; ``known`` holds the keys that earlier slices have."""
    hashes, rows, firsts = _windows(table, size)
    ids = table["doc_id"].to_numpy(zero_copy_only=False)
    repeated = np.zeros(len(hashes), bool)
    if len(ids) and not table["doc_id"].null_count:
        owner = ids[rows]
        order = np.lexsort((owner, hashes))
        by_key = hashes[order]
        new = np.flatnonzero(np.diff(by_key, prepend=by_key[:1] + np.uint64(1)))
        smallest = np.repeat(owner[order][new], np.diff(new, append=len(order)))
        repeated[order] = owner[order] > smallest
        repeated |= members(hashes, known)
    hit_rows, hit_firsts = rows[repeated], firsts[repeated]
    bounds = np.searchsorted(hit_rows, np.arange(table.num_rows + 1))
    data, at = raw(as_text(table["text"]))
    data = data.tobytes()
    kept, n_words, n_removed, cuts = [], [], [], []
    for row in range(table.num_rows):
        words = data[at[row]:at[row + 1]].split()
        spans = _merged(hit_firsts[bounds[row]:bounds[row + 1]], size)
        n_words.append(len(words))
        for first, end in reversed(spans):
            del words[first:end]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
        cuts.append([{"first_word": first, "end_word": end} for first, end in spans])
    return pa.table({
        "doc_id": table["doc_id"],
        "text": pa.array(kept, pa.binary()).cast(pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()),
        "removed": pa.array(cuts, pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))),
    })


def _merged(firsts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal intervals covered by windows that begin at the ascending ``firsts``."""
    if not len(firsts):
        return []
    gaps = np.flatnonzero(np.diff(firsts) > size)
    return list(zip(firsts[np.r_[0, gaps + 1]].tolist(), (firsts[np.r_[gaps, -1]] + size).tolist()))
