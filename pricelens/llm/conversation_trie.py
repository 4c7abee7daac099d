"""The trie of all beginnings that conversations share, with the text a shared cache would save.

Every conversation is a path of turn digests. Some paths, the splitters, cut the sorted paths
into shards of bounded size. The splitters' own trie, the skeleton, is all that shards have in
common: every other node lies within a single shard, which finishes it in one pass over its sorted
paths. For skeleton nodes a shard returns partial aggregates, which Spark adds up; one pass over
the skeleton, whose size is bounded, then completes them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shared_folder import written

TURN_BYTES = 16  # 12 bytes of digest and 4 of text length
SHARD_BYTES = 1 << 20
MOST_SPLITTERS = 10_000
SKELETON_BYTES = 32 << 20
SAMPLED_PER_SHARD = 20
BATCH_ROWS = 10_000
LISTED_IDS = 50_000

FOLDED = ("kind string, owner int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, text_length long, shard int, part int, ends string")
SKELETON = ("owner int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long")
ENDS = "owner int, depth long, ends_sha256 string"
TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest id among the conversations that begin so, and names the node together
    with depth, its number of turns; parent_conv_id is that of the node one turn shorter.
    n_convs counts these conversations, n_children the different next turns, n_leaves the nodes
    below (or the node itself) without a next turn. saved_tokens adds up, over the node and all
    below it, the characters of the last turn times the conversations that need not repeat it.
    ends_sha256 is a digest of the ascending ids of the conversations that end here.

    Turns are ordered by number, nulls first; equal numbers keep a fixed order. Null roles and
    texts count as empty, repeated rows as further turns. Rows without a conv_id belong to no
    conversation, and other columns are ignored. ``conversations`` (conv_id) may name more
    conversations, which without turns end at the root. An empty table has no nodes.

    A task holds the digests of a conversation (16 bytes a turn), never its texts.
    """
    spark = turns.sparkSession
    paths = written(_paths(turns, conversations), "conversation-paths")
    splitters = _splitters(paths)
    sharded = paths.mapInArrow(lambda batches: _assign(batches, splitters), "shard int, path binary, conv_id long")
    folded = written(sharded.repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
                     .mapInArrow(lambda batches: _fold_shards(batches, splitters), FOLDED), "conversation-nodes")

    partial = folded.where("kind = 'partial'").groupBy("owner", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("text_length").alias("text_length"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    listed = (folded.where("kind = 'ends'").select("owner", "depth", "shard", "part", "ends")
              .repartition("owner", "depth").sortWithinPartitions("owner", "depth", "shard", "part")
              .mapInArrow(_digest_ends, ENDS))
    skeleton = written(partial.repartition(1).sortWithinPartitions("owner", "depth").mapInArrow(_fold_skeleton, SKELETON)
                       .join(listed, ["owner", "depth"], "left"), "conversation-skeleton")

    nodes = folded.where("kind = 'node'").withColumnRenamed("ends", "ends_sha256")
    above = F.broadcast(skeleton.select("owner", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = (nodes.join(above, ["owner", "depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(result))
    return below.union(skeleton.fillna({"ends_sha256": hashlib.sha256().hexdigest()}).select(result))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's id and the digests of its turns, joined in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    digest = F.concat(F.substring(F.sha2(said.cast("binary"), 256), 1, 24), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), digest.alias("digest")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("said"))["digest"]
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Ascending (path, conv_id) at which shards begin; together their paths stay below SKELETON_BYTES.

    Longer paths are no splitters. That can make a shard larger, but never changes the result.
    """
    size, count = paths.agg(F.sum(F.length("path") + TURN_BYTES), F.count("*")).first()
    n = min(-(-(size or 0) // SHARD_BYTES), MOST_SPLITTERS)
    if n < 2:
        return []
    drawn = paths.where(F.length("path") <= SKELETON_BYTES // n).sample(min(1.0, SAMPLED_PER_SHARD * n / count), seed=7)
    ranges = drawn.repartitionByRange(n, "path", "conv_id").groupBy(F.spark_partition_id()).agg(F.min(F.struct("path", "conv_id")).alias("at"))
    first = sorted((bytes(r["at"]["path"]), r["at"]["conv_id"]) for r in ranges.collect())
    return first[1:]


def _assign(batches: Iterator[pa.RecordBatch], splitters: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, paths = batch.column("conv_id"), batch.column("path")
        shards = [bisect_right(splitters, key) for key in zip(paths.to_pylist(), ids.to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), paths, ids], ["shard", "path", "conv_id"])


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES:middle * TURN_BYTES] == b[low * TURN_BYTES:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    """A node whose conversations are still being read."""

    __slots__ = ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "text_length", "ends", "on_skeleton", "children")

    def __init__(self, text_length: int, on_skeleton: bool):
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.text_length = text_length
        self.on_skeleton = on_skeleton
        self.ends = None
        self.children: list[tuple] = []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


class _Shard:
    """One pass over the ascending paths of a shard; ``rows`` collects what is finished."""

    def __init__(self, number: int, splitters: list[tuple[bytes, int]], rows: list[tuple]):
        self.number, self.rows = number, rows
        self.splitters = splitters
        self.borders = [splitters[i][0] for i in (number - 1, number) if 0 <= i < len(splitters)]
        self.path = b""
        self.open = [_Node(0, True)]
        self.listed: list[int] = []
        self.part = 0

    def add(self, path: bytes, conv_id: int) -> None:
        depth = len(path) // TURN_BYTES
        if path != self.path:
            self._close_to(shared_turns(path, self.path))
            skeleton = max((shared_turns(path, b) for b in self.borders), default=0)
            for d in range(len(self.open), depth + 1):
                self.open.append(_Node(int.from_bytes(path[d * TURN_BYTES - 4:d * TURN_BYTES], "big"), d <= skeleton))
            self.path = path
        node = self.open[-1]
        node.add(conv_id, 1)
        if node.on_skeleton:
            self.listed.append(conv_id)
            if len(self.listed) == LISTED_IDS:
                self._list_ends(depth)
        elif node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)

    def finish(self) -> None:
        self._close_to(-1)

    def _close_to(self, depth: int) -> None:
        if self.listed:
            self._list_ends(len(self.open) - 1)
        while len(self.open) > depth + 1:
            self._close(self.open.pop(), len(self.open))

    def _list_ends(self, depth: int) -> None:
        self.rows.append(("ends", self._owner(depth), depth, *[None] * 7, self.number, self.part, ",".join(map(str, self.listed))))
        self.part += 1
        self.listed = []

    def _close(self, node: _Node, depth: int) -> None:
        parent = self.open[-1] if self.open else None
        if parent:
            parent.add(node.conv_id, node.n_convs)
        if node.on_skeleton:
            self.rows.append(("partial", self._owner(depth), depth, node.conv_id, None, node.n_convs, node.n_children,
                              node.n_leaves, node.saved, node.text_length, None, None, None))
            return
        node.n_leaves = node.n_leaves or 1
        node.saved += (node.n_convs - 1) * node.text_length
        parent.n_children += 1
        parent.n_leaves += node.n_leaves
        parent.saved += node.saved
        self.rows += [("node", None, depth + 1, child[0], node.conv_id, *child[1:], None, None, None, ends)
                      for child, ends in node.children]
        done = (node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved)
        ends = (node.ends or hashlib.sha256()).hexdigest()
        if parent.on_skeleton:
            self.rows.append(("node", self._owner(depth - 1), depth, done[0], None, *done[1:], None, None, None, ends))
        else:
            parent.children.append((done, ends))

    def _owner(self, depth: int) -> int:
        """The first splitter that runs through the open skeleton node at ``depth``."""
        size = depth * TURN_BYTES
        prefix = self.path[:size]
        at = self.number - 1
        if at < 0 or self.splitters[at][0][:size] != prefix:
            return at + 1
        while at > 0 and self.splitters[at - 1][0][:size] == prefix:
            at -= 1
        return at


def _fold_shards(batches: Iterator[pa.RecordBatch], splitters: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    shard = None
    for batch in batches:
        for number, path, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if shard is None or shard.number != number:
                if shard:
                    shard.finish()
                shard = _Shard(number, splitters, rows)
            shard.add(path, conv_id)
            if len(rows) >= BATCH_ROWS:
                yield _batch(rows, FOLDED)
                rows.clear()
    if shard:
        shard.finish()
    for first in range(0, len(rows), BATCH_ROWS):
        yield _batch(rows[first:first + BATCH_ROWS], FOLDED)


def _fold_skeleton(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the skeleton's nodes, which arrive parents first."""
    done: list[tuple] = []
    above: list[dict] = []

    def close() -> None:
        node = above.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["text_length"]
        parent = above[-1] if above else None
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
        done.append((node["owner"], node["depth"], node["conv_id"], parent and parent["conv_id"], node["n_convs"],
                     node["n_children"], node["n_leaves"], node["saved_tokens"]))

    for batch in batches:
        for node in batch.to_pylist():
            while len(above) > node["depth"]:
                close()
            above.append(node)
    while above:
        close()
    for first in range(0, len(done), BATCH_ROWS):
        yield _batch(done[first:first + BATCH_ROWS], SKELETON)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per skeleton node, of id lists that arrive node by node and in order."""
    at, digest, done = None, None, []
    for batch in batches:
        for owner, depth, _, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if at == (owner, depth):
                digest.update(f",{ids}".encode())
                continue
            if at:
                done.append((*at, digest.hexdigest()))
            at, digest = (owner, depth), hashlib.sha256(ids.encode())
    if at:
        done.append((*at, digest.hexdigest()))
    yield _batch(done, ENDS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, TYPES[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])
