"""Operators that judge words, lines and secrets, against plain Python on small odd texts.

All texts, credentials among them, are made up for these tests.
"""

import hashlib
import re

import pytest

from pricelens.llm import class_model, line_cleaning, repeated_windows, secret_ledger
from pricelens.llm.shared_folder import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"w{i}" for i in range(20))
ROWS = [
    (1, f"start {PASSAGE} end."), (2, f"other\t{PASSAGE}"), (3, PASSAGE[3:]), (3, PASSAGE), (4, None), (5, ""),
    (6, "ü  x  \n\n"), (None, PASSAGE), (7, "again and " * 40), (8, "token=abcdefghijkl \U0001F600 AKIA" + "B7" * 8),
    (9, 'Password: "0123456789abcdef0123" x'), (9, 'Password: "0123456789abcdef0123" x'), (10, "secret=short deadbeefdeadbeef"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "extra", 0) for i, t in ROWS], "doc_id long, text string, slice string, keys int")


def test_repeats_follow_the_definition(documents):
    first = {}
    for i, text in ROWS:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12 if i is not None else 0):
            key = tuple(words[k:k + 13])
            first[key] = min(first.get(key, i), i)
    want = []
    for i, text in ROWS:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12 if i is not None else 0):
            if first[tuple(words[k:k + 13])] < i:
                gone[k:k + 13] = [True] * 13
        want.append((i, " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)))
    got = repeated_windows.remove_repeats(documents, slice_bytes=100).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:4]) for r in got)


def test_an_empty_table_has_no_repeats(documents):
    assert repeated_windows.remove_repeats(documents.where("false")).count() == 0


def test_line_statistics_and_verdict(spark, documents):
    got = {r.doc_id: r for r in line_cleaning.clean(documents).collect()}
    assert (got[7].n_words, got[7].n_repeat_words, got[7].base_failed) == (80, 80, True)
    assert (got[4].n_words, got[4].text, got[4].kept) == (0, "", False)
    assert got[6].word_chars == 3  # a no-break space belongs to a word
    prose = " ".join(f"word{i}" for i in range(30)) + "."
    menu = "\n".join(f"a{i} | b{i} | c{i} | d{i}" for i in range(20))
    rows = [(1, prose), (2, f"{prose}\n{menu}"), (3, f"{prose}\nAll rights reserved by nobody.\n{prose}")]
    got = {r.doc_id: r for r in line_cleaning.clean(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in (1, 2)] == [True, False]
    assert got[3].n_dup_lines == 1 and "reserved" not in got[3].text


def test_a_text_is_judged_alone(spark):
    first = " ".join(f"word{i}" for i in range(30)) + " by these terms of"
    texts = [first, " use " + first, first + " use."]
    together = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.n_removed_lines for r in line_cleaning.clean(together).collect()}
    alone = {i: line_cleaning.clean(together.where(f"doc_id = {i}")).first().n_removed_lines for i in range(3)}
    assert got == alone


def test_secrets_match_regular_expressions_and_are_scanned_once(spark, documents):
    ledger = new_folder(spark, "test-ledger")
    found = secret_ledger.scan(documents, ledger, "doc_id", "text").collect()
    got = sorted((str(r.path), [(f.start, f.kind, f.end) for f in r.findings]) for r in found)
    want = []
    for i, text in ROWS:
        spans = [(m.start(), n, rule.kind, m.end()) for n, rule in enumerate(secret_ledger.RULES)
                 for m in re.finditer(rule.pattern.replace("(?i:(", "((?i:"), text or "") if len(m[rule.group]) >= rule.least]
        want.append((str(i), [(a, kind, b) for a, _, kind, b in sorted(spans)]))
    assert got == sorted(want) and sum(len(s) for _, s in got) >= 6
    size = spark.read.parquet(ledger).count()
    assert size == 3 * len({t or "" for _, t in ROWS})
    assert secret_ledger.scan(documents, ledger, "doc_id", "text").count() == len(ROWS)
    assert spark.read.parquet(ledger).count() == size


def test_class_model_beats_unigrams_on_held_out_texts(spark):
    # Two made-up languages whose words never mix: knowing the class before tells the next one.
    import random
    rng = random.Random(5)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(40)}" for _ in range(60))) for i in range(200)] + [(None, None), (500, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    split, n = class_model.sliced(table, table["doc_id"] % 7 != 2, "doc_id", "text", 4000)
    model = class_model.fit(split, n)
    scored = class_model.score(split, n, model).collect()
    held = [r for r in scored if not r.training and r.n_tokens > 1]
    assert len(scored) == len(rows) and held
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_classes_are_learnt_for_a_large_vocabulary(spark):
    # Two made-up languages of 1,500 words each, all with the same ending: only neighbours tell them apart.
    import random
    rng = random.Random(6)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(1500)}zz" for _ in range(150))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    split, n = class_model.sliced(table, table["doc_id"] % 7 != 2, "doc_id", "text", 100_000)
    held = [r for r in class_model.score(split, n, class_model.fit(split, n)).collect() if not r.training]
    assert sum(r.score - r.base_score for r in held) > 0.2 * sum(r.n_tokens for r in held)
