"""Score texts with a Brown class model: P(class | class before) * P(word | class).

Every word that occurs a few times in the training texts has a class of its own choice; rarer and
unseen words take the class of their ending. Exchange clustering of the most frequent words and
the endings gives the first classes. Then all words move in sweeps: slices of documents count the
classes next to their words, buckets of the vocabulary add these counts up, choose each word's
class and answer the slices. So the vocabulary stays distributed, whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.packed_keys import bucket_ranges, pack, pack_sorted, unpack, unpack_sorted
from pricelens.llm.shared_folder import written
from pricelens.llm.words import Words, as_text, raw, word_blocks

FREQUENT = 768
ENDINGS = 256
CLASSES = 48
SWEEPS = 8
OWN_CLASS_FROM = 3
SLICE_BYTES = 8 << 20
UNSEEN = 0.5
RESULT = ("doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double")
ENCODED = "slice long, doc_ids array<long>, training array<boolean>, bounds binary, words binary, keys binary, counts binary"
COUNTS = "slice long, bucket long, keys binary, counts binary"
AROUND = "slice long, bucket long, keys binary, classes binary, cells binary, counts binary"
REPLY = "slice long, bucket long, kind int, data binary"
ALL = CLASSES + 1


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs to know.

    ``replies`` tells each slice the counts and classes of its words, ``of_ending`` has the classes
    of the endings, ``first`` the units and classes to use where no word has moved yet; the last class
    is that of text ends. ``into[a, b]`` is log10 P(class b | class
    a); ``mass[c]`` is the denominator of word probabilities in class c.
    """

    n_slices: int
    tokens: int
    types: int
    texts: int
    replies: DataFrame
    of_ending: np.ndarray
    first: tuple[np.ndarray, np.ndarray] | None
    into: np.ndarray
    mass: np.ndarray


def tokens_of(block: Words) -> np.ndarray:
    """Word keys whose lowest byte tells the word's last two bytes, by a hash."""
    last = block.data[block.ends - 1].astype(np.uint64)
    before = block.data[np.maximum(block.ends - 2, block.starts)].astype(np.uint64)
    fold = lambda b: np.where((b >= 65) & (b <= 90), b + np.uint64(32), b)
    ending = ((fold(before) * np.uint64(31) + fold(last)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
    return (block.hashes & ~np.uint64(255)) | ending


def _units(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Unit of each word key; ``frequent`` is ascending."""
    ending = (keys & np.uint64(255)).astype(np.int64)
    if not len(frequent):
        return ending
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, ENDINGS + at, ending)


def exchange(counts: np.ndarray, n_classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit: units move, one by one, to the class that raises the likelihood most.

    ``counts[a, b]`` is how often unit b follows unit a. The last unit, the text end, keeps the
    last class for itself.
    """
    n = len(counts) - 1
    weight = counts.sum(0) + counts.sum(1)
    of = np.empty(n + 1, np.int64)
    order = np.argsort(-weight[:n], kind="stable")
    of[order] = np.arange(n) % n_classes
    of[n] = n_classes
    member = np.eye(n_classes + 1)[of]
    pairs = member.T @ counts @ member
    xlogx = lambda v: v * np.log(np.maximum(v, 1e-300))
    for _ in range(sweeps):
        moved = 0
        for u in order:
            if not weight[u]:
                continue
            right, left = counts[u] @ member, counts[:, u] @ member
            own, loop = of[u], counts[u, u]
            right[own] -= loop
            left[own] -= loop
            pairs[own] -= right
            pairs[:, own] -= left
            pairs[own, own] -= loop
            # Gain of joining class c: change of sum N(a,b) log N(a,b) - sum N(a) log N(a) - sum N(b) log N(b).
            rows, columns = pairs.sum(1), pairs.sum(0)
            joined = (xlogx(pairs + right) - xlogx(pairs)).sum(1) + (xlogx(pairs + left[:, None]) - xlogx(pairs)).sum(0)
            d = np.diag(pairs)
            joined += xlogx(d + right + left + loop) - xlogx(d + right) - xlogx(d + left) + xlogx(d)
            gain = joined - (xlogx(rows + right.sum() + loop) - xlogx(rows)) - (xlogx(columns + left.sum() + loop) - xlogx(columns))
            best = int(np.argmax(gain[:n_classes]))
            moved += best != own
            of[u] = best
            member[u] = 0
            member[u, best] = 1
            pairs[best] += right
            pairs[:, best] += left
            pairs[best, best] += loop
        if not moved:
            break
    return of


def _encoded(table: pa.Table) -> pa.Table:
    """A slice as one row: its distinct words, their counts in training texts, and its texts as numbers of these words."""
    keys, bounds = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in word_blocks(table["text"], fold=True):
        keys.append(tokens_of(block))
        bounds.append(bounds[-1][-1] + block.bounds[1:])
    keys, words = np.unique(np.concatenate(keys), return_inverse=True)
    bounds = np.concatenate(bounds)
    training = table["training"].to_numpy(zero_copy_only=False).astype(bool)
    counts = np.bincount(words, np.repeat(training, np.diff(bounds)), len(keys)).astype(np.uint64)
    row = [table["slice"][0].as_py(), table["doc_id"].to_pylist(), training.tolist(), pack(bounds), pack(words.astype(np.int32)), pack_sorted(keys), pack(counts)]
    return pa.table([pa.array([v], t) for v, t in zip(row, [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 4])], _names(ENCODED))


def _encode_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """A task's texts, encoded in slices of about ``slice_bytes`` (a longer text is its own slice)."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def encode() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        return _encoded(table.append_column("slice", pa.repeat(pa.scalar(number), len(table)))).to_batches()

    for batch in batches:
        _, at = raw(as_text(batch.column("text")))
        first = 0
        while first < len(batch):
            if size >= slice_bytes:
                yield from encode()
                number, held, size = number + 1, [], 0
            end = max(first + 1, int(np.searchsorted(at, at[first] + slice_bytes - size, "right")) - 1)
            held.append(batch.slice(first, end - first))
            size += int(at[end] - at[first]) + 1
            first = end
            if first < len(batch):
                size = max(size, slice_bytes)
    if held:
        yield from encode()


def _names(schema: str) -> list[str]:
    return [field.split(" ")[0] for field in schema.split(", ")]


def _counted(n_buckets: int) -> object:
    """Each slice's words and counts, cut into buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, keys, counts in zip(*(batch.column(c) for c in ("slice", "keys", "counts"))):
                keys, counts = unpack_sorted(keys.as_py()), unpack(counts.as_py())
                rows = [(place.as_py(), b, pack_sorted(keys[i:j]), pack(counts[i:j])) for b, i, j in bucket_ranges(keys, n_buckets)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _names(COUNTS))
    return run


def _replies(table: pa.Table, kind: int, values: list[np.ndarray]) -> pa.Table:
    return pa.table([table["slice"], table["bucket"], pa.array([kind] * len(table), pa.int32()), pa.array([pack(v) for v in values], pa.binary())], _names(REPLY))


def _totals(table: pa.Table) -> pa.Table:
    """Tells each slice how often its words occur in the whole corpus."""
    sent = [unpack_sorted(k) for k in table["keys"].to_pylist()]
    keys, inverse = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(inverse, np.concatenate([unpack(c) for c in table["counts"].to_pylist()]), len(keys)).astype(np.uint64)
    return _replies(table, 0, np.split(total[inverse], np.cumsum([len(s) for s in sent])[:-1]))


class _Slice:
    """A slice's texts, with the corpus counts and the classes of its words."""

    def __init__(self, encoded: pa.Table, replies: pa.Table, of_ending: np.ndarray | None = None, first: tuple[np.ndarray, np.ndarray] | None = None):
        row = {c: encoded[c][0].as_py() for c in encoded.column_names}
        self.place, self.doc_ids, self.training = row["slice"], row["doc_ids"], np.array(row["training"], bool)
        self.bounds, self.words = unpack(row["bounds"], np.int64), unpack(row["words"], np.int32)
        self.keys, self.local = unpack_sorted(row["keys"]), unpack(row["counts"])
        found = sorted(zip(*(replies[c].to_pylist() for c in ("kind", "bucket", "data"))))
        self.total = np.concatenate([np.empty(0, np.uint64), *[unpack(d) for kind, _, d in found if kind == 0]]).astype(np.int64)
        self.own = self.total >= OWN_CLASS_FROM
        if of_ending is None:
            return
        self.classes = of_ending[(self.keys & np.uint64(255)).astype(np.int64)]
        if first:
            frequent, of_unit = first
            self.classes[self.own] = of_unit[_units(self.keys[self.own], frequent)]
        else:
            self.classes[self.own] = np.concatenate([np.empty(0, np.uint8), *[unpack(d, np.uint8) for kind, _, d in found if kind == 1]])

    def sequence(self, of_word: np.ndarray, end: int) -> np.ndarray:
        """Values of the training texts' words, with ``end`` before, between and after the texts."""
        sizes = np.diff(self.bounds)
        words = self.words[np.repeat(self.training, sizes)]
        return np.insert(of_word[words].astype(np.int64), np.r_[0, np.cumsum(sizes[self.training])], end)

    def around(self, label: np.ndarray) -> np.ndarray:
        """A cell for each neighbour of each word with a label >= 0: label * 2 * ALL + class, plus ALL if it stands before."""
        classes, labels = self.sequence(self.classes, CLASSES), self.sequence(label, -1)
        after = (labels[:-1] * 2 * ALL + classes[1:])[labels[:-1] >= 0]
        return np.r_[after, (labels[1:] * 2 * ALL + ALL + classes[:-1])[labels[1:] >= 0]]


def _statistics(part: _Slice) -> pa.Table:
    """Neighbours of the rare words by ending; then, for each class, the classes after it and its number of words."""
    ending = np.where(part.own, -1, (part.keys & np.uint64(255)).astype(np.int64))
    rows = np.zeros((ENDINGS + ALL, 2 * ALL))
    rows[:ENDINGS] = np.bincount(part.around(ending), minlength=ENDINGS * 2 * ALL).reshape(ENDINGS, -1)
    classes = part.sequence(part.classes, CLASSES)
    rows[ENDINGS:, :ALL] = np.bincount(classes[:-1] * ALL + classes[1:], minlength=ALL * ALL).reshape(ALL, ALL)
    # A word's shares in all slices add up to one word.
    rows[ENDINGS:, ALL] = np.bincount(part.classes, part.local / np.maximum(part.total, 1), ALL)
    some = np.flatnonzero(rows.any(1))
    return pa.table([pa.array(some), pa.array([pack(rows[u]) for u in some], pa.binary())], ["unit", "counts"])


def _surroundings(part: _Slice, n_buckets: int) -> pa.Table:
    """The classes next to each word that chooses its own class, cut into buckets."""
    keys, classes = part.keys[part.own], part.classes[part.own].astype(np.uint8)
    cells, counts = np.unique(part.around(np.where(part.own, np.cumsum(part.own) - 1, -1)), return_counts=True)
    rows = []
    for bucket, i, j in bucket_ranges(keys, n_buckets):
        a, b = np.searchsorted(cells, [i * 2 * ALL, j * 2 * ALL])
        rows.append((part.place, bucket, pack_sorted(keys[i:j]), pack(classes[i:j]),
                     pack_sorted((cells[a:b] - i * 2 * ALL).astype(np.uint64)), pack(counts[a:b].astype(np.int32))))
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], _names(AROUND))


def _xlogx(v: np.ndarray) -> np.ndarray:
    return v * np.log(np.maximum(v, 1e-300))


def choose(cells: np.ndarray, counts: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class of each word that raises the likelihood most while all other words stay.

    ``cells`` are ascending: word * 2 * ALL + a class after it, or ALL more for one before it.
    ``own`` has the present classes, ``pairs`` the counts of neighbouring classes.
    """
    of, sides = own.copy(), np.vstack([pairs.T, pairs])  # by cell, then by class of the word
    words = cells // (2 * ALL)
    first = np.flatnonzero(np.diff(words, prepend=-1))
    for k in range(0, len(first), 1024):
        i, j = first[k], first[k + 1024] if k + 1024 < len(first) else len(cells)
        starts, word, n = first[k:k + 1024] - i, words[i:j], counts[i:j, None].astype(float)
        some = word[starts]
        others = sides[cells[i:j] % (2 * ALL)]
        others[np.arange(j - i), own[word]] -= n[:, 0]
        np.maximum(others, 0, out=others)
        gain = np.add.reduceat(_xlogx(others + n) - _xlogx(others), starts)
        size = np.add.reduceat(n, starts) / 2
        for total in (pairs.sum(0), pairs.sum(1)):
            rest = np.repeat(total[None], len(some), 0)
            rest[np.arange(len(some)), own[some]] -= size[:, 0]
            np.maximum(rest, 0, out=rest)
            gain -= _xlogx(rest + size) - _xlogx(rest)
        of[some] = np.argmax(gain[:, :CLASSES], 1)
    return of


def _moved(table: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Tells each slice the new classes of its words."""
    sent = [unpack_sorted(k) for k in table["keys"].to_pylist()]
    keys, at, inverse = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
    own = np.concatenate([unpack(c, np.uint8) for c in table["classes"].to_pylist()])[at].astype(np.int64)
    begins = np.cumsum([0, *map(len, sent)])
    cells = []
    for begin, part in zip(begins, table["cells"].to_pylist()):
        part = unpack_sorted(part).astype(np.int64)
        cells.append(inverse[begin + part // (2 * ALL)] * 2 * ALL + part % (2 * ALL))
    cells, place = np.unique(np.concatenate(cells), return_inverse=True)
    counts = np.bincount(place, np.concatenate([unpack(c, np.int32) for c in table["counts"].to_pylist()]), len(cells))
    of = choose(cells, counts, own, pairs).astype(np.uint8)
    return _replies(table, 1, np.split(of[inverse], begins[1:-1]))


def _neighbours(part: _Slice, frequent: np.ndarray) -> pa.Table:
    """A slice's counts of neighbouring units; one row per first unit."""
    n = ENDINGS + len(frequent) + 1
    units = part.sequence(_units(part.keys, frequent), n - 1)
    rows = np.bincount(units[:-1] * n + units[1:], minlength=n * n).reshape(n, n).astype(float)
    some = np.flatnonzero(rows.any(1))
    return pa.table([pa.array(some), pa.array([pack(rows[u]) for u in some], pa.binary())], ["unit", "counts"])


def _most_frequent(part: _Slice) -> pa.Table:
    top = np.argsort(part.total)[-FREQUENT:]
    return pa.table([pa.array(part.keys[top].view(np.int64)), pa.array(part.total[top])], ["key", "tokens"])


def _added(table: pa.Table) -> pa.Table:
    """Sum of a unit's packed counts over all slices."""
    total = sum(unpack(c.as_py(), np.float64) for c in table["counts"])
    return pa.table({"unit": table["unit"][:1], "counts": pa.array([pack(total)], pa.binary())})


def _matrix(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum of all slices' rows of counts."""
    out = np.zeros(shape)
    for row in parts.groupBy("unit").applyInArrow(_added, "unit long, counts binary").collect():
        out[row["unit"]] = unpack(bytes(row["counts"]), np.float64)
    return out


def sliced(documents: DataFrame, training: Column, id_col: str, text_col: str, slice_bytes: int) -> tuple[DataFrame, int]:
    """One row per slice of about ``slice_bytes`` of text, kept where later steps need it, and the number of slices."""
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // slice_bytes
    encoded = rows.mapInArrow(lambda batches: _encode_slices(batches, slice_bytes), ENCODED)
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return encoded.repartition(tasks, "slice").persist(StorageLevel.DISK_ONLY), n


def fit(rows: DataFrame, n_slices: int) -> ClassModel:
    """Learn from all texts of :func:`sliced` that are marked as training."""
    totals = written(rows.select("slice", "keys", "counts").mapInArrow(_counted(n_slices), COUNTS).groupBy("bucket").applyInArrow(_totals, REPLY), "word-totals")

    def each(replies: DataFrame, run: Callable[[_Slice], pa.Table], schema: str, *known: object) -> DataFrame:
        return rows.groupBy("slice").cogroup(replies.groupBy("slice")).applyInArrow(lambda e, r: run(_Slice(e, r, *known)), schema)

    top = each(totals, _most_frequent, "key long, tokens long").where("tokens > 0").distinct().orderBy(F.desc("tokens"), "key").limit(FREQUENT).collect()
    frequent = np.sort(np.array([r["key"] for r in top], np.int64).view(np.uint64))
    n = ENDINGS + len(frequent) + 1
    of_unit = exchange(_matrix(each(totals, lambda part: _neighbours(part, frequent), "unit long, counts binary"), (n, n)))

    replies, of_ending, first, best = totals, of_unit[:ENDINGS], (frequent, of_unit), None
    for sweep in range(SWEEPS + 1):
        known = of_ending, first
        found = _matrix(each(replies, _statistics, "unit long, counts binary", *known), (ENDINGS + ALL, 2 * ALL))
        pairs = found[ENDINGS:, :ALL]
        likelihood = _xlogx(pairs).sum() - _xlogx(pairs.sum(0)).sum() - _xlogx(pairs.sum(1)).sum()
        if best and likelihood <= best[0]:
            break
        best = likelihood, replies, known, found
        if sweep == SWEEPS:
            break
        sent = each(replies, lambda part: _surroundings(part, n_slices), AROUND, *known)
        replies = totals.unionByName(written(sent.groupBy("bucket").applyInArrow(lambda t: _moved(t, pairs), REPLY), "word-classes"))
        cells = np.flatnonzero(found[:ENDINGS])
        of_ending, first = choose(cells, found[:ENDINGS].ravel()[cells], of_ending, pairs), None

    _, replies, (of_ending, first), found = best
    pairs, types = found[ENDINGS:, :ALL], found[ENDINGS:, ALL]
    texts = int(pairs[:, CLASSES].sum())
    # Each class also keeps mass for one unseen word per ending.
    mass = pairs.sum(0) + UNSEEN * (types + np.bincount(of_ending, minlength=ALL) + (np.arange(ALL) == CLASSES))
    prior = (pairs.sum(0) + 1) / (pairs.sum() + ALL)
    into = np.log10((pairs + 5 * prior) / (pairs.sum(1, keepdims=True) + 5))
    return ClassModel(n_slices, int(pairs.sum()), round(types.sum()) + (texts > 0), texts, replies, of_ending, first, into, mass)


def score(rows: DataFrame, n_slices: int, model: ClassModel) -> DataFrame:
    """One row per text of :func:`sliced`; the slices must be those the model was learnt from.

    A text's tokens are its words and one end. n_known counts tokens that occur in training texts;
    base_score is the log10 probability under an add-one unigram model, score that under the class
    model.
    """
    if n_slices != model.n_slices:
        raise ValueError("the model was learnt from other slices")
    numbers = {f: getattr(model, f) for f in ("tokens", "types", "texts", "into", "mass")}
    known = model.of_ending, model.first
    return rows.groupBy("slice").cogroup(model.replies.groupBy("slice")).applyInArrow(lambda e, r: _scored(_Slice(e, r, *known), **numbers), RESULT)


def _scored(part: _Slice, tokens: int, types: int, texts: int, into: np.ndarray, mass: np.ndarray) -> pa.Table:
    ends = part.bounds[1:]
    count = np.insert(part.total[part.words], ends, texts)
    classes = np.insert(part.classes[part.words], ends, CLASSES)
    before = np.r_[CLASSES, classes[:-1]]
    base = np.log10((count + 1) / (tokens + types + 1))
    own = np.log10((count + UNSEEN) / mass[classes]) + into[before, classes]
    starts = part.bounds[:-1] + np.arange(len(ends))
    add = lambda v: np.add.reduceat(v, starts)
    return pa.table([pa.array(part.doc_ids, pa.int64()), pa.array(part.training), pa.array(np.diff(part.bounds) + 1),
                     pa.array(add((count > 0).astype(np.int64))), pa.array(add(base)), pa.array(add(own))], _names(RESULT))
