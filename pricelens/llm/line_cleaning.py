"""Clean texts line by line, then reject those that lose too much.

Lines are judged before documents: a line goes if it looks like navigation, is boilerplate or
lacks the punctuation of prose. A document goes if too little of its text is left, or if it is
very short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm.words import Words, as_text, mix, span_hashes, word_blocks

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?:;\"')]"
REPEAT_WINDOW = 8
# Phrases of page furniture, in lower case.
BOILERPLATE = (
    b"all rights reserved", b"accept cookies", b"cookie policy", b"enable javascript", b"javascript is disabled",
    b"privacy policy", b"terms of use", b"terms of service", b"click here to", b"sign up for our newsletter",
    b"licensed under the", b"lorem ipsum",
)
RESULT = ("doc_id long, text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_lines long, n_removed_lines long, lost_share double, base_failed boolean, kept boolean")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    navigation_marks: separators and symbols such as ``|`` that a line may have per word, besides one.
    unfinished_words: a line of at least so many words must end like a sentence.
    lost_share: a document goes when it loses more than this share of its words.
    """

    navigation_marks: float = 0.2
    unfinished_words: int = 60
    lost_share: float = 0.5
    least_words: int = 20
    repeated_percent: int = 30


def clean(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """One row per input row: the text without failing lines, counts, and whether the document is kept.

    Null and empty texts have no words and are not kept. Repeated rows and rows without an id are
    judged alike; other columns are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_text(batch.column(1))
            for block in word_blocks(texts):
                n = len(block.bounds) - 1
                yield _judged(block, batch.column(0).slice(block.first_row, n), texts.slice(block.first_row, n), rules)

    return documents.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text").mapInArrow(judge, RESULT)


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _repeated_words(block: Words) -> np.ndarray:
    """Per row, words inside windows that the row holds twice or more."""
    hashes, first = block.windows(REPEAT_WINDOW)
    keys = mix(hashes + block.rows[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    hits = first[order[np.r_[same, False] | np.r_[False, same]]] if len(keys) else first
    n = len(block.hashes) + 1
    covered = np.cumsum(np.bincount(hits, minlength=n) - np.bincount(hits + REPEAT_WINDOW, minlength=n)) > 0
    return _per_row(covered[:-1], block.bounds)


def _judged(block: Words, ids: pa.Array, texts: pa.Array, rules: LineRules) -> pa.RecordBatch:
    data, offsets = block.data, block.offsets
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))[data]
    starts_character = (data & 0xC0) != 0x80
    spaces = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))[data]

    # Lines: spans of bytes between line feeds and row ends.
    feeds = np.flatnonzero(data == 10)
    filled = np.flatnonzero(np.diff(offsets) > 0)
    begins = np.unique(np.r_[offsets[filled], feeds + 1])
    begins = begins[begins < len(data)]
    row = np.searchsorted(offsets, begins, "right") - 1
    stops = np.minimum(np.r_[begins[1:], len(data)], offsets[row + 1])
    at = np.searchsorted(block.starts, np.r_[begins, len(data)])
    n_words = np.diff(at)
    has_word = n_words > 0

    hashes = _line_hashes(data, begins, np.where(data[stops - 1] == 10, stops - 1, stops), row)
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(begins), bool)
    again[order[1:]] = hashes[order][1:] == hashes[order][:-1]

    last = np.where(has_word, block.ends[np.maximum(at[1:] - 1, 0)] - 1, 0) if len(block.ends) else np.zeros(len(begins), int)
    finished = np.isin(data[last], list(SENTENCE_ENDS)) if len(data) else np.zeros(0, bool)
    marks = np.zeros(len(data) + 1, np.int64)
    np.cumsum(is_symbol, out=marks[1:])
    navigation = (marks[stops] - marks[begins]) > 1 + rules.navigation_marks * n_words
    boilerplate = np.zeros(len(begins), bool)
    phrases = re.finditer(b"(?=(" + b"|".join(map(re.escape, BOILERPLATE)) + b"))", data.tobytes().lower())
    found = np.array([m.span(1) for m in phrases], np.int64).reshape(-1, 2)
    line = np.searchsorted(begins, found[:, 0], "right") - 1
    boilerplate[line[found[:, 1] <= stops[line]]] = True  # the block joins texts, so a match may run into the next one
    failed = has_word & (navigation | boilerplate | (~finished & (n_words >= rules.unfinished_words)))

    rows = len(offsets) - 1
    total = block.counts
    lost = np.bincount(row[failed], n_words[failed], rows)
    repeated = _repeated_words(block)
    share = lost / np.maximum(total, 1)
    base_failed = (total < rules.least_words) | (100 * repeated > rules.repeated_percent * total)
    counts = [total, _per_row(~spaces & starts_character, offsets), _per_row(is_symbol, offsets),
              np.bincount(row[again & has_word], minlength=rows), repeated,
              np.bincount(row[has_word], minlength=rows), np.bincount(row[failed], minlength=rows)]
    columns = [ids, _without(texts, data, begins[failed], stops[failed], row[failed]),
               *[pa.array(c.astype(np.int64)) for c in counts],
               pa.array(share), pa.array(base_failed), pa.array(~base_failed & (share <= rules.lost_share))]
    names = [field.split(" ")[0] for field in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays(columns, names)


def _line_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, row: np.ndarray) -> np.ndarray:
    """A hash of each line's bytes and row."""
    return mix(span_hashes(data, begins, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _without(texts: pa.Array, data: np.ndarray, begins: np.ndarray, stops: np.ndarray, row: np.ndarray) -> pa.Array:
    """The texts without the given byte spans; most have none and stay as they are."""
    if not len(row):
        return texts.cast(pa.string())
    out = texts.to_pylist()
    offsets = np.cumsum([0, *[len(t.encode()) for t in out]])
    for r in np.unique(row):
        mine = row == r
        edges = [offsets[r], *np.c_[begins[mine], stops[mine]].ravel(), offsets[r + 1]]
        out[r] = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
    return pa.array(out, pa.string())
