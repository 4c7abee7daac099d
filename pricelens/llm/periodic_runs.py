"""Find stretches of text that repeat themselves, such as looping output, and keep one turn of each.

A run is a stretch of words that equals itself moved by its period and that no neighbouring word
continues. Every run contains a Lyndon word of one period's length, and the longest Lyndon word at
each position, in the order of words and in its reverse, gives all candidates. Suffix trees of the
words and of their reversal tell how far a candidate continues to either side.

Only words in repeated windows can belong to a run, so trees are built for those stretches alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm.words import Words, mix, word_blocks

LEAST_WORDS = 24
LEAST_TURNS = 3
# A run of LEAST_WORDS words and LEAST_TURNS periods holds every window of this size twice.
WINDOW = LEAST_WORDS // LEAST_TURNS
RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of words, its runs, and its words without the repetitions.

    Runs have at least 24 words and three periods; ``start`` counts words from 0, and runs are
    ordered by start and period. ``text`` joins the kept words by single blanks: a run keeps its
    first period, unless another run drops words of that. Null and empty texts have no words.
    Repeated rows are each judged, null ids stay null, and other columns are ignored. A document is
    judged whole, in one task; a stretch in question takes about 500 bytes a word.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1)):
                n = len(words.bounds) - 1
                runs = _runs_by_row(words)
                texts = [_kept(words, row, runs.get(row, [])) for row in range(n)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first_row, n), pa.array(words.counts, pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs.get(row, [])] for row in range(n)], RUNS),
                    pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    return documents.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(judge, RESULT)


def _kept(words: Words, row: int, runs: list[tuple[int, int, int]]) -> bytes:
    """The row's words, without what follows the first period of a run."""
    all_words = words.data[words.offsets[row]:words.offsets[row + 1]].tobytes().split()
    dropped = np.zeros(len(all_words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    if runs:
        all_words = [all_words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return b" ".join(all_words)


def _runs_by_row(words: Words) -> dict[int, list[tuple[int, int, int]]]:
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, end in repeated_stretches(words):
        row = int(np.searchsorted(words.bounds, start, "right")) - 1
        runs = runs_of(words.hashes[start:end])
        if runs:
            offset = start - int(words.bounds[row])
            found.setdefault(row, []).extend((offset + at, length, period) for at, length, period in runs)
    return found


def repeated_stretches(words: Words) -> list[tuple[int, int]]:
    """Longest stretches (first word, end) in which every window of WINDOW words occurs twice."""
    hashes, first = words.windows(WINDOW)
    within = words.rows[first]
    while len(first):
        _, which, count = np.unique(mix(hashes + mix(within.astype(np.uint64))), return_inverse=True, return_counts=True)
        twice = count[which] > 1
        hashes, first, before = hashes[twice], first[twice], len(first)
        stretch = np.cumsum(np.diff(first, prepend=first[:1]) != 1)
        long = np.bincount(stretch, minlength=1)[stretch] > LEAST_WORDS - WINDOW
        hashes, first, within = hashes[long], first[long], stretch[long]
        if len(first) == before:
            break
    edges = np.flatnonzero(np.diff(within, prepend=-1))
    return [(int(first[a]), int(first[b - 1]) + WINDOW) for a, b in zip(edges, [*edges[1:], len(first)])]


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Ascending (start, length, period) of the runs in an array of word numbers or hashes."""
    n = len(words)
    codes = np.unique(words, return_inverse=True)[1] + 1
    forward = Extensions(codes)
    rank = forward.rank
    starts = np.tile(np.arange(n), 2)
    # In reverse order the closing letter is the largest, so words that reach it are no candidates.
    reverse = np.append(-rank[:-1], -n - 1)
    periods = np.array(_next_smaller(rank.tolist()) + _next_smaller(reverse.tolist())) - starts
    able = (periods * LEAST_TURNS <= n) & ((np.arange(2 * n) < n) | (starts + periods < n))
    starts, periods = starts[able], periods[able]
    ends = starts + periods + forward.common(starts, starts + periods)
    starts = starts - Extensions(codes[::-1]).common(n - starts, n - starts - periods)
    lengths = ends - starts
    whole = (lengths >= LEAST_WORDS) & (lengths >= LEAST_TURNS * periods)
    return sorted(set(zip(starts[whole].tolist(), lengths[whole].tolist(), periods[whole].tolist())))


def _next_smaller(values: list[int]) -> list[int]:
    """For each value but the last, which is the smallest: where the next smaller one stands.

    Applied to the ranks of suffixes, this is where the longest Lyndon word at a position ends.
    """
    out = [0] * (len(values) - 1)
    waiting: list[int] = []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


class Extensions:
    """How far two suffixes of a sequence agree, in constant time.

    The Euler tour of the suffix tree passes the lowest common ancestor of two leaves between
    them, as the least deep node. Of each stretch between neighbouring leaves only that node's
    depth is kept; a table of minima over 2, 4, 8, ... stretches answers any pair of leaves.
    """

    def __init__(self, codes: np.ndarray):
        """``codes`` are positive; a closing 0 makes every suffix, the empty one too, a leaf."""
        order, depths = _leaves(*suffix_tree([*codes.tolist(), 0], int(codes.max(initial=0)) + 1))
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self._minima = [np.array(depths, np.int32)]
        step = 1
        while 2 * step <= len(order):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that the suffixes at ``a`` and ``b`` (nowhere equal) begin with together."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            table = self._minima[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return out


def suffix_tree(text: list[int], letters: int) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's suffix tree of ``text``, whose last letter occurs once; letters are below ``letters``.

    Returns the child by node * letters + first letter, where in the text each node's edge begins
    and ends, and ``letters``. Edges of leaves end with the text; leaves are numbered in the order
    of their suffixes.
    """
    n = len(text)
    child: dict[int, int] = {}
    start, stop, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for i, letter in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * letters + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = start[below]
                span = stop[below] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if text[begin + length] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(start)
                child[key] = middle
                child[middle * letters + letter] = middle + 1
                child[middle * letters + text[begin + length]] = below
                start += (begin, i)
                stop += (begin + length, n)
                link += (0, 0)
                start[below] = begin + length
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return child, start, stop, letters


def _leaves(child: dict[int, int], start: list[int], stop: list[int], letters: int) -> tuple[list[int], list[int]]:
    """Suffixes in ascending order, and the depth of the node at which each parts from the one before."""
    keys = np.fromiter(child.keys(), np.int64, len(child))
    by_letter = np.argsort(-keys)  # a stack returns the smallest letter first
    children = np.fromiter(child.values(), np.int64, len(child))[by_letter].tolist()
    parents = keys[by_letter] // letters
    first = np.searchsorted(-parents, -np.arange(len(start)), "left").tolist()
    end = np.searchsorted(-parents, -np.arange(len(start)), "right").tolist()
    n = max(stop)
    suffix = (np.cumsum(np.array(stop) == n) - 1).tolist()
    order, depths = [], []
    stack, above = [0], [0]
    low = n
    while stack:
        node, depth = stack.pop(), above.pop()
        if depth < low:
            low = depth
        if first[node] == end[node]:
            order.append(suffix[node])
            depths.append(low)
            low = n
        else:
            depth += stop[node] - start[node]
            below = children[first[node]:end[node]]
            stack += below
            above += [depth] * len(below)
    return order, depths
