"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two sets that are similar enough differ in at most H shingles. All shingles are dealt by a hash
into more than H segments, as many as a document's size band asks for; by the pigeonhole
principle, similar documents agree in at least one whole segment, and in all but H of them. So:

1. Every document sends a signature per filled segment to the task that owns that part of the
   signature space, which counts for each document how many signatures others have too. A
   document with more than H segments of its own cannot have a partner and is done.
2. The remaining documents, one of each group of equal sets, index their segments. Each document
   probes its cheapest signatures only, as many as make up more than H with its own ones.
3. Documents that meet are compared exactly, block by block; a block returns a spanning forest
   of its links, never all pairs.

Every joined table grows with the documents, and stored ids take a tenth of the memory they need in
a hash table. So all joins are merges: none collects a table on Spark's driver to broadcast it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import components
from pricelens.llm.listed_ids import listed_rows
from pricelens.llm.packed_keys import bucket_ranges, pack, pack_sorted, unpack, unpack_sorted
from pricelens.llm.shared_folder import written
from pricelens.llm.words import Words, mix, word_blocks

SHINGLE_WORDS = 5
FLUSH_SIGNATURES = 1_000_000
REMEMBERED_SETS = 200_000
BUCKET_SIGNATURES = 3_000_000
COMPARED_BLOCK = 1024

# Size band k holds sets of BANDS[k] to BANDS[k + 1] - 1 shingles. At a similarity of 3/4, partners
# are in the same or in neighbouring bands.
BANDS = np.unique([-(-4**k // 3**k) for k in range(110)]).astype(np.int64)


def _segment_count(least: int) -> int:
    """Segments of a band; 0 where every shingle is a segment of its own."""
    return 0 if least < 64 else int(least * (0.55 + 3.5 / least**0.5))


SEGMENTS = np.array([_segment_count(int(b)) for b in BANDS])
_SEG, _BAND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOW = np.uint64(0xFFFFFFFF)


def shingles(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row: hashes and rows, by row. A text of fewer words is one shingle."""
    hashes, first = block.windows(SHINGLE_WORDS)
    rows = block.rows[first]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(block.counts == size)
        if len(short):
            whole, at = block.windows(size)
            pick = np.searchsorted(at, block.bounds[short])
            hashes, rows = np.r_[hashes, mix(whole[pick] + np.uint64(size))], np.r_[rows, short]
    order = np.lexsort((hashes, rows)) if (np.diff(rows) < 0).any() else None
    if order is not None:
        hashes, rows = hashes[order], rows[order]
    by_hash = np.argsort(hashes, kind="stable")
    same = (hashes[by_hash][1:] == hashes[by_hash][:-1]) & (rows[by_hash][1:] == rows[by_hash][:-1])
    keep = np.ones(len(hashes), bool)
    keep[by_hash[1:][same]] = False
    return hashes[keep], rows[keep]


def signatures(hashes: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each row's own band, then for the band below: signatures, their rows, and per row the
    number H of shingles in which it may differ from a partner (-1: no partner can be there)."""
    band = np.searchsorted(BANDS, sizes, "right") - 1
    for lower in (0, 1):
        scheme = band - lower
        partner = 4 * sizes // 3 if not lower else BANDS[band] - 1
        possible = (sizes > 0) & (scheme >= 0) & (4 * partner >= 3 * sizes)
        scheme = np.maximum(scheme, 0)
        differ = np.where(possible, (sizes + partner) // 7, -1)
        used = possible[rows]
        h, row = hashes[used], rows[used]
        count = SEGMENTS[scheme] * possible
        single = SEGMENTS[scheme][row] == 0
        alone = mix(h[single] + scheme[row[single]].astype(np.uint64) * _BAND)
        h, own = h[~single], row[~single]
        base = np.cumsum(count) - count
        seg = (((h & _LOW) * count[own].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        at, spread = base[own] + seg, mix(h + _SEG)
        total = int(count.sum())
        low = np.bincount(at, (spread & _LOW).astype(float), total)
        high = np.bincount(at, (spread >> np.uint64(32)).astype(float), total)
        filled = np.flatnonzero(low)
        of = np.repeat(np.arange(len(sizes)), count)[filled]
        key = low[filled].astype(np.uint64) + (high[filled].astype(np.uint64) << np.uint64(21))
        key = mix(mix(key) + (filled - base[of]).astype(np.uint64) * _SEG + scheme[of].astype(np.uint64) * _BAND)
        yield np.r_[alone, key], np.r_[row[single], of], differ


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: set size, set hash, and how many signatures must be shared to have a partner."""
    for batch in batches:
        for block in word_blocks(batch.column(1), fold=True):
            hashes, rows = shingles(block)
            n = len(block.counts)
            sizes = np.bincount(rows, minlength=n)
            needs = [np.where(differ < 0, 2**31 - 1, np.bincount(of, minlength=n) - differ) for _, of, differ in signatures(hashes, rows, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first_row, n), pa.array(sizes), pa.array(_set_hashes(hashes, sizes)), *map(pa.array, needs)],
                ["doc_id", "n_shingles", "set_hash", "need0", "need1"])


def _set_hashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes + _BAND), dtype=np.uint64)]
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes]).view(np.int64)


def _sender(n_buckets: int) -> object:
    """Packs all signatures of a task by bucket; of equal sets in a task, the first is enough."""
    def flush(keys: list[np.ndarray], refs: list[np.ndarray]) -> pa.RecordBatch:
        key, ref = np.concatenate(keys), np.concatenate(refs)
        order = np.argsort(key)
        key, ref = key[order], ref[order]
        found = list(bucket_ranges(key, n_buckets))
        return pa.RecordBatch.from_arrays([pa.array([b for b, _, _ in found], pa.int64()),
                                           pa.array([pack_sorted(key[i:j]) for _, i, j in found], pa.binary()),
                                           pa.array([pack(ref[i:j]) for _, i, j in found], pa.binary())], ["bucket", "keys", "refs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, refs, held, seen = [], [], 0, set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column(1), fold=True):
                hashes, rows = shingles(block)
                sizes = np.bincount(rows, minlength=len(block.counts))
                new = np.ones(len(sizes), bool)
                for i, s in enumerate(_set_hashes(hashes, sizes).tolist()):
                    new[i] = s not in seen
                    seen.add(s)
                keep = new[rows]
                for which, (key, of, _) in enumerate(signatures(hashes[keep], rows[keep], sizes * new)):
                    keys.append(key)
                    refs.append(ids[block.first_row + of].astype(np.int64) * 2 + which)
                    held += len(key)
                if len(seen) > REMEMBERED_SETS:
                    seen.clear()
                if held >= FLUSH_SIGNATURES:
                    yield flush(keys, refs)
                    keys, refs, held = [], [], 0
        if held:
            yield flush(keys, refs)
    return run


def _shared_counts(n_buckets: int) -> object:
    """How many of its signatures in a bucket each document shares with another, packed by document."""
    def run(table: pa.Table) -> pa.Table:
        refs, counts = np.unique(_shared(table)[1], return_counts=True)
        keys = mix(refs.view(np.uint64))
        order = np.argsort(keys)
        found = list(bucket_ranges(keys[order], n_buckets))
        return pa.table({"part": pa.array([b for b, _, _ in found], pa.int64()),
                         "refs": pa.array([pack(refs[order[i:j]]) for _, i, j in found], pa.binary()),
                         "counts": pa.array([pack(counts[order[i:j]]) for _, i, j in found], pa.binary())})
    return run


def _total_counts(table: pa.Table) -> pa.Table:
    """Sums of the packed counts, one row per document and band."""
    refs, counts = [np.concatenate([unpack(v, np.int64) for v in table[c].to_pylist()]) for c in ("refs", "counts")]
    refs, at = np.unique(refs, return_inverse=True)
    return pa.table({"ref": refs, "shared": np.bincount(at, counts, len(refs)).astype(np.int64)})


def _shared(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys that several documents have, each with its document reference and number of holders."""
    keys = np.concatenate([unpack_sorted(k) for k in table["keys"].to_pylist()])
    refs = np.concatenate([unpack(r, np.int64) for r in table["refs"].to_pylist()])
    order = np.argsort(keys)
    keys, refs = keys[order], refs[order]
    new = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    holders = np.diff(new, append=len(keys))
    holders = np.repeat(holders, holders)
    some = holders > 1
    return keys[some], refs[some], holders[some]


def _holders(table: pa.Table) -> pa.Table:
    """Rows of the index: signature, document reference, and number of holders."""
    keys, refs, holders = _shared(table)
    return pa.table({"key": pa.array(keys.view(np.int64)), "ref": pa.array(refs), "holders": pa.array(holders)})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingles as ascending 64-bit hashes."""
    for batch in batches:
        for block in word_blocks(batch.column(1), fold=True):
            hashes, rows = shingles(block)
            parts = np.split(hashes, np.cumsum(np.bincount(rows, minlength=len(block.counts)))[:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(parts)),
                                              pa.array([np.sort(p).tobytes() for p in parts], pa.binary())], ["doc_id", "hashes"])


def _links(table: pa.Table) -> pa.Table:
    """A spanning forest of the links among the documents of one or two blocks."""
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(h.as_py(), np.uint64) for h in table["hashes"]]
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    number = np.cumsum(count > 1) - 1
    met = count[column] > 1
    rows, column = rows[met], number[column[met]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common, width = np.zeros((len(ids), len(ids)), np.float32), 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(ids), width), np.float32)
        has[rows[i:j], column[i:j] - first] = 1
        common += has @ has.T
    linked = 100 * common >= 75 * (sizes[:, None] + sizes - common)
    root = np.full(len(ids), -1)
    for start in np.argsort(ids):
        if root[start] < 0:
            root[start], edge = start, linked[start] & (root < 0)
            while edge.any():
                root[edge] = start
                edge = linked[edge].any(0) & (root < 0)
    apart = root != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[apart]), "b": pa.array(ids[root[apart]])})


def groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, n_shingles and component_id, one row per input row.

    Two documents are linked when at least 75 of 100 shingles of their union are common;
    component_id is the smallest doc_id reachable by links. A-Z count as a-z. Null and empty
    texts have no shingles and are linked with nothing. Rows that share an id count as one
    document; a row without an id gets the component of an equal text, else null. Other columns
    are ignored.
    """
    texts = documents.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text")
    docs = written(texts.mapInArrow(_summary, "doc_id long, n_shingles long, set_hash long, need0 long, need1 long"), "shingle-sets")
    classes = docs.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("class_id"))

    total = docs.agg(F.sum("n_shingles")).first()[0] or 0
    n = 1 + total // BUCKET_SIGNATURES
    sent = texts.where("doc_id IS NOT NULL").mapInArrow(_sender(n), "bucket long, keys binary, refs binary")
    shared = sent.groupBy("bucket").applyInArrow(_shared_counts(n), "part long, refs binary, counts binary")
    shared = shared.groupBy("part").applyInArrow(_total_counts, "ref long, shared long")
    shared = shared.select(F.shiftright("ref", 1).alias("doc_id"), F.col("ref").bitwiseAND(1).alias("which"), "shared")
    needs = docs.select("doc_id", "set_hash", F.explode(F.array(F.struct(F.lit(0).alias("which"), F.col("need0").alias("need")), F.struct(F.lit(1).alias("which"), F.col("need1").alias("need")))).alias("n")).select("doc_id", "set_hash", "n.*")
    alive = needs.join(shared.hint("merge"), ["doc_id", "which"]).where("shared >= need").select("set_hash").distinct()
    alive = written(alive.join(classes.hint("merge"), "set_hash").select(F.col("class_id").alias("doc_id")).distinct(), "possible-duplicates")

    sets = written(listed_rows(texts, alive, "doc_id").mapInArrow(_sets, "doc_id long, hashes binary").dropDuplicates(["doc_id", "hashes"]), "possible-sets")
    links = _verified(sets, _meetings(sets, n))
    roots = components(links)
    found = classes.join(roots.hint("merge"), classes["class_id"] == roots["node"], "left").select("set_hash", F.coalesce("root", "class_id").alias("component_id"))
    return docs.join(found.hint("merge"), "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _meetings(sets: DataFrame, n_buckets: int) -> DataFrame:
    """Links between documents that meet in a signature which one of them probes."""
    index = written(sets.mapInArrow(_index_sender(n_buckets), "bucket long, keys binary, refs binary")
                    .groupBy("bucket").applyInArrow(_holders, "key long, ref long, holders long"), "signature-index")
    needs = sets.mapInArrow(_needs, "ref long, filled long, differ long")
    cheapest = Window.partitionBy("ref").orderBy("holders", "key")
    per_ref = index.groupBy("ref").agg(F.count("*").alias("shared")).join(needs.hint("merge"), "ref")
    probes = per_ref.select("ref", (F.col("differ") + 1 - (F.col("filled") - F.col("shared"))).alias("probes")).where("probes > 0")
    probed = index.join(probes.hint("merge"), "ref").withColumn("nth", F.row_number().over(cheapest)).where("nth <= probes").select("key").distinct()
    met = index.join(probed.hint("merge"), "key").select("key", F.shiftright("ref", 1).alias("doc_id"))
    centre = met.groupBy("key").agg(F.min("doc_id").alias("b"))
    return met.join(centre.hint("merge"), "key").select(F.col("doc_id").alias("a"), "b")


def _from_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sets = [np.frombuffer(h.as_py(), np.uint64) for h in batch.column(1)]
    sizes = np.array([len(s) for s in sets], np.int64)
    return batch.column(0).to_numpy(), np.concatenate([np.empty(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes), sizes


def _index_sender(n_buckets: int) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                ids, hashes, rows, sizes = _from_sets(batch.slice(first, 500))
                for which, (key, of, _) in enumerate(signatures(hashes, rows, sizes)):
                    order = np.argsort(key)
                    key, ref = key[order], ids[of[order]] * 2 + which
                    found = list(bucket_ranges(key, n_buckets))
                    yield pa.RecordBatch.from_arrays([pa.array([b for b, _, _ in found], pa.int64()),
                                                      pa.array([pack_sorted(key[i:j]) for _, i, j in found], pa.binary()),
                                                      pa.array([pack(ref[i:j]) for _, i, j in found], pa.binary())], ["bucket", "keys", "refs"])
    return run


def _needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document and band: its filled segments and the difference it may have."""
    for batch in batches:
        ids, hashes, rows, sizes = _from_sets(batch)
        for which, (_, of, differ) in enumerate(signatures(hashes, rows, sizes)):
            some = differ >= 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some] * 2 + which), pa.array(np.bincount(of, minlength=len(ids))[some]), pa.array(differ[some])],
                                             ["ref", "filled", "differ"])


def _verified(sets: DataFrame, meetings: DataFrame) -> DataFrame:
    """Exact links within groups of documents that met, as spanning forests ``a``, ``b``."""
    group = written(components(meetings), "meeting-groups")
    numbered = group.withColumn("part", F.floor(F.pmod(F.xxhash64("node"), F.lit(1 << 30))))
    size = group.groupBy("root").agg(F.count("*").alias("size"))
    parts = numbered.join(size.hint("merge"), "root").withColumn("parts", F.ceil(F.col("size") / COMPARED_BLOCK))
    parts = parts.withColumn("own", F.pmod("part", "parts"))
    # A block meets every block of its group once, itself included.
    pairs = parts.select("node", "root", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))).alias("pair"))
    placed = sets.join(pairs.hint("merge"), sets["doc_id"] == pairs["node"]).select("root", "pair.i", "pair.j", "doc_id", "hashes")
    return placed.groupBy("root", "i", "j").applyInArrow(lambda t: _links(t.select(["doc_id", "hashes"])), "a long, b long")
