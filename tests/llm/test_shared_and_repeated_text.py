"""Length buckets, conversation tries and periodic runs against plain recomputations.

All texts and chat turns are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from pricelens.llm import conversation_trie, length_buckets, periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    (1, "plain words, with  two blanks and a tail  "), (2, None), (2, ""), (None, "no id"), (3, "word " * 3000),
    (3, "word " * 3000), (4, "\n\t  \U0001F600 it's 12½ <|endoftext|> ok"), (5, "long " + "x1 y2 z3 " * 40_000),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in TEXTS], "doc_id long, text string, length int, runs string")


def test_sequences_give_back_every_token(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = length_buckets.sequences(documents).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and len(r.ids) == 4 * r.length for r in rows)
    texts, at = [], 0
    rows.sort(key=lambda r: r.sequence_id)
    while at < len(rows):
        ids = b""
        n = rows[at].doc_tokens
        first = rows[at].doc_id
        while len(ids) < 4 * n:
            assert (rows[at].doc_id, rows[at].start) == (first, len(ids) // 4)
            ids += rows[at].ids
            at += 1
        texts.append((first, np.frombuffer(ids, "<u4").tolist()))
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in TEXTS]
    assert sorted(map(str, texts)) == sorted(map(str, want))


def test_few_sequences_per_document_and_a_folder_per_length(spark, documents, scratch_dir):
    assert length_buckets.binary_lengths(5000) == [2048, 2048, 512, 256, 128, 8]
    assert length_buckets.binary_lengths(2048) == [2048] and length_buckets.binary_lengths(1) == [1]
    with pytest.raises(ValueError):
        length_buckets.sequences(documents, longest=100)
    path = os.path.join(scratch_dir, "buckets")
    length_buckets.write_buckets(length_buckets.sequences(documents), path)
    sizes = spark.read.parquet(path).selectExpr("length", "octet_length(ids) n").distinct().collect()
    assert sizes and all(r.n == 4 * r.length for r in sizes)
    assert length_buckets.sequences(documents.where("false")).count() == 0


def _trie(rows, more=()):
    """Node values by (smallest id, depth), straight from the definition."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns[c])] for c in [*turns, *more]}
    members = defaultdict(list)
    for c, path in said.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    out = {}
    for p, convs in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(p))
        out[min(convs), len(p)] = (
            min(members[p[:-1]]) if p else None, len(convs), sum(len(q) == len(p) + 1 for q in below),
            sum(not any(r[:len(q)] == q and len(r) > len(q) for r in below) for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q), hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_trie_nodes_follow_the_definition(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(conversation_trie, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(conversation_trie, "LISTED_IDS", 3)
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "bot", None]), rng.choice(["hi", "héllo \U0001F600", "", None]))
            for c in range(60) for t in range(rng.randrange(1, 5))]
    rows += [(c, t, "user", "the same chat") for c in range(100, 140) for t in range(6)]  # a large group of copies
    rows += [(7, None, "user", "a turn without number"), (None, 1, "user", "belongs nowhere")]
    rows += [(200, t, "bot", str(t)) for t in range(300)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn int, role string, text string, depth int, path string")
    got = conversation_trie.prefix_trie(table, spark.createDataFrame([(7,), (900,)], "conv_id long")).collect()
    want = _trie(rows, [900])
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert conversation_trie.prefix_trie(table.where("false")).count() == 0


def _runs(words):
    """Maximal stretches by period, kept for their smallest period only."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if length >= max(24, 3 * p) and not any(q < p and p % q == 0 for q in found.get((i, length), [])):
                found.setdefault((i, length), []).append(p)
            i = j + 1
    return sorted((i, length, p) for (i, length), periods in found.items() for p in periods)


def test_runs_and_kept_words_follow_the_definition(spark):
    rng = random.Random(9)
    rows = [(1, None), (2, ""), (None, "x " * 30), (3, "a b " * 11 + "a"), (3, "a b " * 12), (4, "a b\n" * 12 + "c " + "b c\t" * 20)]
    for i in range(10, 250):
        words = [rng.choice("abcde") for _ in range(rng.randrange(120))]
        for _ in range(2):
            if len(words) > 40:
                first, period = rng.randrange(len(words) - 30), rng.randrange(1, 12)
                for k in range(first + period, min(len(words), first + rng.randrange(20, 60))):
                    words[k] = words[k - period]
        rows.append((i, rng.choice(" \n").join(words)))
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_words int")
    want = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = _runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(table).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and sum(bool(w[2]) for w in want) > 50
    assert periodic_runs.collapse_runs(table.where("false")).count() == 0


def test_a_long_loop_is_found_in_a_very_long_text(spark):
    words = [f"w{i}" for i in range(60_000)]
    text = " ".join(words + words[-10_000:] * 2)
    row = periodic_runs.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(50_000, 30_000, 10_000)] and row.text == " ".join(words)
