"""Find benchmark items that leaked into documents, also when some words were changed.

Words are the symbols. A CGK embedding walks over them: at every step it emits the current word
and moves on or stays, as a random function of step and word decides, which turns edits into few
differing steps. Some steps are sampled as a locality-sensitive key. A walk has as many steps as
the item has words, up to twelve. Items are embedded from each of their words, documents from
every few words. Walks are repeated until they find nearly all trial copies with as many edits as
the rule allows. Every meeting is verified: the exact word edit distance between the item and the
item-sized window it points to must be small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import Words, mix, word_blocks

WALKS = {1: 1, 2: 2, 4: 2, 8: 3, 12: 4}  # steps of a walk: how many of them make its key
EDITED_SHARE = 4  # one word in so many may differ
TARGET_RECALL = 0.995
MOST_REPETITIONS = 64
TRIALS = 400
TABLE_BITS = 22
BLOCK_BYTES = 8 << 20
CELLS = 1 << 21
LEAK = "array<struct<item_id: long, first_word: int, end_word: int, edits: int>>"


@dataclass(frozen=True)
class Walk:
    """One random walk: which words move it on at each step, and the steps that make the key."""

    moves: np.ndarray
    sampled: tuple[int, ...]

    @classmethod
    def random(cls, steps: int, repetition: int) -> Walk:
        rng = np.random.default_rng([steps, repetition])
        sampled = np.sort(rng.permutation(steps)[:WALKS[steps]])
        return cls(rng.integers(0, 2**63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1), tuple(sampled.tolist()))

    def keys(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the walks from ``starts``, and the numbers of those that stay before ``ends``."""
        at, which = starts, np.arange(len(starts))
        key = np.zeros(len(starts), np.uint64)
        for step in range(self.sampled[-1] + 1):
            inside = at < ends
            if not inside.all():
                at, which, ends, key = at[inside], which[inside], ends[inside], key[inside]
            word = words[at]
            if step in self.sampled:
                key = (key ^ word) * np.uint64(0xD6E8FEB86659FD93)
                key ^= key >> np.uint64(29)
            at = at + ((word * self.moves[step]) >> np.uint64(63)).astype(np.int64)
        return mix(key), which


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths: the run, and the place within it, of every member."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


class _Keys:
    """Where the walks of one repetition lead in the items, sorted by key."""

    def __init__(self, walk: Walk, items: _Items, members: np.ndarray):
        item, offset = _spread(items.sizes[members])
        item = members[item]
        begin = items.begins[item]
        keys, which = walk.keys(items.words, begin + offset, begin + items.sizes[item])
        order = np.argsort(keys, kind="stable")
        self.walk, self.keys = walk, keys[order]
        self.item, self.offset = item[which][order], offset[which][order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[keys >> np.uint64(64 - TABLE_BITS)] = True

    def meetings(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of ``starts`` whose walk an item shares, the item, and where in ``words`` it would begin."""
        keys, which = self.walk.keys(words, starts, ends)
        maybe = self.table[keys >> np.uint64(64 - TABLE_BITS)]
        keys, which = keys[maybe], which[maybe]
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        hit, nth = _spread(high - low)
        entry = low[hit] + nth
        return which[hit], self.item[entry], starts[which[hit]] - self.offset[entry]


class _Items:
    """Benchmark items as word hashes, with the walks that find them."""

    def __init__(self, ids: list[int], texts: pa.Array):
        blocks = list(word_blocks(texts, fold=True))
        self.ids = np.array(ids, np.int64)
        self.words = np.concatenate([np.empty(0, np.uint64), *[b.hashes for b in blocks]])
        self.sizes = np.concatenate([np.empty(0, np.int64), *[b.counts for b in blocks]])
        self.begins = np.cumsum(self.sizes) - self.sizes
        steps = np.array([0, *WALKS])[np.searchsorted([*WALKS], self.sizes, "right")]
        self.indexes = {int(s): self._repeated(int(s), np.flatnonzero(steps == s)) for s in np.unique(steps[steps > 0])}

    def _repeated(self, steps: int, members: np.ndarray) -> list[_Keys]:
        """As many repetitions as find the target share of edited copies of the shortest items."""
        rng = np.random.default_rng(steps)
        shortest = members[np.argsort(self.sizes[members], kind="stable")][:TRIALS // 4]
        copied = np.resize(shortest, TRIALS)
        trials = [np.r_[_noise(rng, rng.integers(0, 4)), _edited(self.words[b:b + n], n // EDITED_SHARE, rng), _noise(rng, steps)]
                  for b, n in zip(self.begins[copied], self.sizes[copied])]
        bounds = np.cumsum([0, *map(len, trials)])
        starts, row = _starts(bounds, steps)
        words, found, indexes = np.concatenate(trials), np.zeros(TRIALS, bool), []
        while len(indexes) < MOST_REPETITIONS and found.mean() < TARGET_RECALL:
            indexes.append(_Keys(Walk.random(steps, len(indexes)), self, members))
            which, item, _ = indexes[-1].meetings(words, starts, bounds[row + 1])
            found[row[which[item == copied[row[which]]]]] = True
        return indexes


def _noise(rng: np.random.Generator, n: int) -> np.ndarray:
    return rng.integers(0, 2**63, n, dtype=np.uint64)


def _edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy with some words removed, replaced or inserted."""
    out = words.tolist()
    for at, kind in zip(rng.permutation(len(words))[:edits], rng.integers(0, 3, edits)):
        at = min(int(at), len(out) - 1)
        out[at:at + (kind < 2)] = _noise(rng, int(kind > 0)).tolist()
    return np.array(out, np.uint64)


def _starts(bounds: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where walks begin, counted from each row's first word, and their rows."""
    stride = max(1, steps // 4)
    row, nth = _spread(-(-np.diff(bounds) // stride))
    return bounds[row] + nth * stride, row


def window_edits(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of rows: fewest word edits between the item and any window of the text, and the window's first and end word."""
    m, n = texts.shape
    steps = np.arange(n + 1)
    cost, begin = np.zeros((m, n + 1), np.int64), np.tile(steps, (m, 1))
    for word in items.T:
        swap = cost[:, :-1] + (texts != word[:, None])
        new, origin = cost + 1, begin.copy()
        better = swap <= new[:, 1:]
        new[:, 1:][better], origin[:, 1:][better] = swap[better], begin[:, :-1][better]
        # An extra text word costs one: carry the best value to the right.
        source = np.minimum.accumulate((new - steps + n) * (n + 1) + steps, axis=1) % (n + 1)
        cost = np.take_along_axis(new, source, 1) + steps - source
        begin = np.take_along_axis(origin, source, 1)
    end = cost.argmin(1)
    rows = np.arange(m)
    return cost[rows, end], begin[rows, end], end


def _distinct(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [c[fresh] for c in columns]


def _leaks_in(block: Words, items: _Items) -> pa.Array:
    """The leaks of each row of a block."""
    met = [[np.empty(0, np.int64)] * 3]
    for steps, indexes in items.indexes.items():
        starts, row = _starts(block.bounds, steps)
        for index in indexes:
            which, item, begin = index.meetings(block.hashes, starts, block.bounds[row + 1])
            # Beginnings that lie close together are verified as one.
            place = (begin - block.bounds[row[which]]) // (items.sizes[item] // EDITED_SHARE + 1)
            met.append(_distinct(row[which], item, place))
    row, item, place = _distinct(*map(np.concatenate, zip(*met)))
    found = [[np.empty(0, np.int64)] * 5]
    for size in np.unique(items.sizes[item]):
        mine = np.flatnonzero(items.sizes[item] == size)
        chunk = max(1, CELLS // (16 * int(size)))
        found += [_verified(block, items, int(size), row[p], item[p], place[p]) for p in np.split(mine, range(chunk, len(mine), chunk))]
    row, item, edits, first, end = map(np.concatenate, zip(*found))
    order = np.lexsort((first, edits, item, row))
    row, item = row[order], item[order]
    best = np.ones(len(order), bool)
    best[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
    row, item, order = row[best], item[best], order[best]
    fields = {"item_id": pa.array(items.ids[item]), **{name: pa.array(c[order].astype(np.int32)) for name, c in
                                                       (("first_word", first), ("end_word", end), ("edits", edits))}}
    offsets = np.searchsorted(row, np.arange(len(block.bounds))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([*fields.values()], [*fields]))


def _verified(block: Words, items: _Items, size: int, row: np.ndarray, item: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Row, item, edits, first and end word of the meetings whose text is close enough to an item of ``size`` words."""
    allowed = size // EDITED_SHARE
    low = place * (allowed + 1) - allowed
    width = size + 3 * allowed
    at = (block.bounds[row] + low)[:, None] + np.arange(width)
    inside = (at >= block.bounds[row][:, None]) & (at < block.bounds[row + 1][:, None])
    # Beyond the row stands a word that no item has: matching it costs what leaving the item's word out does.
    text = np.where(inside, block.hashes[np.clip(at, 0, len(block.hashes) - 1)], np.uint64(0))
    own = items.words[items.begins[item][:, None] + np.arange(size)]
    bits = (8 * width).bit_length()
    seen = np.zeros((len(row), 1 << bits), bool)
    np.put_along_axis(seen, (text >> np.uint64(64 - bits)).astype(np.int64), True, 1)
    close = np.take_along_axis(seen, (own >> np.uint64(64 - bits)).astype(np.int64), 1).sum(1) >= size - allowed
    row, item, low = row[close], item[close], low[close]
    edits, first, end = window_edits(own[close], text[close])
    good = edits <= allowed
    length = block.counts[row]
    return [c[good] for c in (row, item, edits, np.clip(low + first, 0, length), np.clip(low + end, 0, length))]


def leaks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Callable[[str], Column]:
    """A function from a text column to its leaks: item_id, first_word, end_word and edits.

    An item counts as leaked when a window of the text differs from it by at most a quarter of
    its words, inserted, removed or replaced; A-Z count as a-z. Exact edit distances decide; the
    search for places to compare finds about ``TARGET_RECALL`` of the copies changed that much,
    and more of the others. Null and empty texts and items leak nothing; items without an id are
    ignored; of repeated items each id is reported. The benchmark is sent to the executors in
    blocks of at most ``BLOCK_BYTES`` of text.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna().dropDuplicates(["id"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    blocks = [items.where(F.pmod(F.xxhash64("id"), F.lit(n)) == k).orderBy("id").toArrow() for k in range(n)]

    def finder(ids: list[int], texts: list[str]) -> Callable[[str], Column]:
        @F.arrow_udf(LEAK)
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = _Items(ids, pa.array(texts, pa.large_string()))
            none = _leaks_in(next(word_blocks(pa.array([""]))), index)[:0]
            for batch in batches:
                yield pa.concat_arrays([none, *[_leaks_in(block, index) for block in word_blocks(batch, fold=True)]])
        return find

    finders = [finder(b["id"].to_pylist(), b["text"].to_pylist()) for b in blocks]
    return lambda text: F.concat(*[find(text) for find in finders]) if n > 1 else finders[0](text)
