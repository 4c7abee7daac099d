"""Score texts for toxicity by how well two dictionaries compress them.

One zstandard dictionary holds fragments typical of toxic texts, the other fragments typical of
ordinary ones. Each word, with the blanks around it, is a window compressed with both. A window
that the toxic dictionary makes shorter by some share of its length counts as a hit. The number
and the density of hits, at several thresholds, give the probability through a logistic curve
calibrated on texts that did not make the dictionaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import as_text, raw

FRAGMENT = 6
CACHED_WINDOWS = 400_000
# zstandard finds no matches in the last bytes of an input, and leaves the input as it is unless
# that saves some bytes. Every window thus ends in a phrase that both dictionaries hold.
ENDING = b"this phrase ends every window of a text"
TOXIC_PARTS = 500
ORDINARY_WORDS = 4000
LEVEL = 12
REJECT_FROM = 0.7
THRESHOLDS = np.array([0.2, 0.28, 0.36, 0.45, 0.55])


@dataclass(frozen=True)
class FitLimits:
    """Bounds of the labelled sample: rows of each class, and the longest text taken into it."""

    toxic_rows: int = 3000
    ordinary_rows: int = 6000
    longest_text: int = 50_000


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


class _Scorer:
    """Share of each window that the toxic dictionary saves, remembered for frequent ones."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic, self._ordinary = _compressor(toxic), _compressor(ordinary)
        self._known: dict[bytes, float] = {}

    def saved(self, text: bytes) -> list[float]:
        known, out = self._known, []
        if len(known) > CACHED_WINDOWS:
            known.clear()
        for word in text.lower().split():
            gain = known.get(word)
            if gain is None:
                window = b" %b %b" % (word, ENDING)
                gain = known[word] = (len(self._ordinary(window)) - len(self._toxic(window))) / (len(word) + 2)
            out.append(gain)
        return out


def _compressor(content: bytes):
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False).compress


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", limits: FitLimits = FitLimits()) -> Model:
    """Learn from a bounded sample of labelled documents, chosen by a hash of their ids.

    Rows without an id, a label or a text are not used. Half of the sample makes the
    dictionaries, the other half calibrates. If the sample lacks a class, every score is the
    share of toxic rows.
    """
    ids = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    order = F.xxhash64("id", F.lit("sample"))
    chosen = [ids.where(F.col("label") == label).orderBy(order).limit(n)
              for label, n in ((1, limits.toxic_rows), (0, limits.ordinary_rows))]
    chosen = chosen[0].union(chosen[1]).dropDuplicates(["id"])
    sample = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        F.length("text") <= limits.longest_text).join(F.broadcast(chosen), "id")
    rows = sample.select("text", "label", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)).alias("half")).toArrow()
    texts = [t.encode() for t in rows["text"].to_pylist()]
    label, half = rows["label"].to_numpy(), rows["half"].to_numpy()
    return fit_sample(texts, label, half == 0)


def fit_sample(texts: list[bytes], label: np.ndarray, build: np.ndarray) -> Model:
    """Dictionaries from the rows marked by ``build``, calibration on the others."""
    base = Model(ENDING, ENDING, (_logit(label.mean() if len(label) else 0.0), *[0.0] * 2 * len(THRESHOLDS)))
    if min((label[build] == 1).sum(), (label[build] == 0).sum(), (label[~build] == 1).sum(), (label[~build] == 0).sum()) < 2:
        return base
    toxic, ordinary = _dictionaries(texts, label, build)
    scorer = _Scorer(toxic, ordinary)
    x = np.array([_features(scorer.saved(texts[i])) for i in np.flatnonzero(~build)])
    return Model(toxic, ordinary, tuple(_logistic(x, label[~build]).tolist()))


def _logit(p: float) -> float:
    p = min(max(float(p), 1e-3), 1 - 1e-3)
    return float(np.log(p / (1 - p)))


def _dictionaries(texts: list[bytes], label: np.ndarray, build: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionary contents, most useful words last, where they are cheapest to refer to.

    The ordinary dictionary has the words that most ordinary texts hold. The toxic one has them
    too, followed by the words and word parts that are typical of toxic texts.
    """
    words = {i: set(texts[i].lower().split()) for i in np.flatnonzero(build)}
    count = {k: Counter(w for i, own in words.items() if label[i] == k for w in own) for k in (0, 1)}
    rows = {k: max(1, sum(label[i] == k for i in words)) for k in (0, 1)}
    cut = {w: _cuts(w) for w in count[1]}
    seen = {0: Counter(), 1: Counter()}
    for i, own in words.items():
        seen[int(label[i])].update({f for w in own for f in (cut.get(w) or _cuts(w))})
    typical = {f for f, n in seen[1].items() if n >= 4 and n / rows[1] > 8 * (seen[0][f] + 1) / rows[0]}
    marks = Counter()
    for w, n in count[1].items():
        if not typical.isdisjoint(cut[w]):
            marks.update(dict.fromkeys(_covered(w, typical), n))
    toxic = sorted((n, w) for w, n in marks.items())[-TOXIC_PARTS:]
    common = sorted((n, w) for w, n in count[0].items())[-ORDINARY_WORDS:]
    ordinary = b" %b " % b" ".join(w for _, w in common)
    return ordinary + b"".join(w for _, w in toxic) + ENDING, ordinary + ENDING


def _covered(word: bytes, fragments: set[bytes]) -> set[bytes]:
    """The parts of a word that overlapping ``fragments`` make up."""
    word, parts, end = b" %b " % word, [], -1
    for i in range(max(1, len(word) - FRAGMENT + 1)):
        if word[i:i + FRAGMENT] in fragments:
            if i > end:
                parts.append(i)
            else:
                parts.pop()
            end = i + FRAGMENT
            parts.append(end)
    return {word[a:b] for a, b in zip(parts[::2], parts[1::2])}


def _cuts(word: bytes) -> set[bytes]:
    """Fragments of a word with a blank on either side."""
    word = b" %b " % word
    return {word[i:i + FRAGMENT] for i in range(max(1, len(word) - FRAGMENT + 1))}


def _features(gains: list[float]) -> np.ndarray:
    """A constant, then the number and the density of windows above each threshold."""
    hits = (np.array(gains, float)[:, None] >= THRESHOLDS).sum(0)
    return np.r_[1.0, np.log1p(hits), np.log1p(200 * hits / max(len(gains), 1))]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def probability(model: Model, text: str | Column = "text") -> Column:
    """Column with the probability, 0 to 1, that the text is toxic.

    Null and empty texts have no windows and get the probability of a text without hits.
    """
    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer, weights = _Scorer(model.toxic, model.ordinary), np.array(model.weights)
        for batch in batches:
            data, at = raw(as_text(batch))
            x = np.array([_features(scorer.saved(data[a:b].tobytes())) for a, b in zip(at[:-1], at[1:])]).reshape(-1, len(weights))
            yield pa.array(1 / (1 + np.exp(-(x @ weights))))

    return run(text)
