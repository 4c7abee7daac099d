"""Near duplicates, leaks, mixing, packing and archives. All texts are made up for these tests."""

import datetime
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from pricelens.llm import contamination, mixture, near_duplicates, packing, toxicity, warc_chunks
from pricelens.llm.shared_folder import new_folder

RNG = random.Random(8)


def words(n, vocabulary=5000):
    return [f"v{RNG.randrange(vocabulary)}" for _ in range(n)]


def changed(text, n):
    text = list(text)
    for k in RNG.sample(range(len(text)), n):
        text[k] = f"new{RNG.randrange(10**6)}"
    return text


def test_groups_equal_those_of_all_pairs(spark):
    rows = []
    for size in (3, 7, 40, 150, 400):
        base = words(size)
        rows += [changed(base, k % (1 + size // 25)) for k in range(12)] + [words(size)]
    rows = [(i, " ".join(t)) for i, t in enumerate(rows)] + [(900, None), (901, " \n"), (902, rows and " ".join(rows[0]).upper())]
    sets = {}
    for i, text in rows:
        t = (text or "").lower().split()
        sets[i] = {tuple(t[k:k + 5]) for k in range(max(1, len(t) - 4))} if t else set()
    root = {i: i for i in sets}
    for _ in range(len(rows)):
        before = dict(root)
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    got = near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_leaks_survive_small_changes(spark):
    items = [words(n) for n in (15, 30, 60)] + [words(5)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(None, "x"), (9, None)], "item_id long, text string")
    texts = [words(50) + item + words(31) for item in items] + [words(20) + changed(items[2], 3) + words(9), words(300), []]
    docs = spark.createDataFrame([(i, " ".join(t) if t else None) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [(f.item_id, f.first_word, f.edits) for f in r.found]
           for r in docs.select("doc_id", contamination.leaks(benchmark)("text").alias("found")).collect()}
    assert got == {0: [(0, 50, 0)], 1: [(1, 50, 0)], 2: [(2, 50, 0)], 3: [(3, 50, 0)], 4: [(2, 20, 3)], 5: [], 6: []}


def test_mixture_keeps_all_and_respects_the_limit(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else None, "a b c", "x") for i in range(2000)] + [(5000, "empty", None, "x")]
    drawn = mixture.draw(spark.createDataFrame(rows, "doc_id long, source string, text string, block string"), max_repeats=2.0).toPandas()
    uses = drawn.groupby("doc_id").size()
    assert len(uses) == len(rows) and uses.max() <= 2 and drawn.position.between(0, 1).all()
    assert list(drawn.columns) == ["doc_id", "source", "text", "block", "n_words", "epoch", "position"]


def test_copies_of_a_text_spread_over_the_mixture(spark):
    rows = [(i, "big", f"a b {i}", {"k": i}) for i in range(3000)] + [(3000 + i, "small", "a b c" if i % 3 else f"a b {i}", {"k": i}) for i in range(2000)]
    drawn = mixture.draw(spark.createDataFrame(rows, "doc_id long, source string, text string, extra map<string, int>")).toPandas()
    copies = drawn[drawn.text == "a b c"]
    assert copies[copies.epoch == 0].position.nunique() > 500
    assert abs((drawn.source == "small").sum() / 3000 - 1) < 0.02


def test_best_fit_fills_rows_and_loses_nothing():
    lengths = [RNG.randrange(1, 65) for _ in range(500)]
    rows = packing.best_fit(lengths, 64)
    assert sorted(i for row in rows for i in row) == list(range(500))
    assert all(sum(lengths[i] for i in row) <= 64 for row in rows)
    assert len(rows) <= 1.05 * sum(lengths) / 64 + 1


def test_packed_rows_give_the_texts_back(spark):
    import base64
    import tiktoken
    texts = {1: "Hello  wide   world \n\n x ", 2: None, 3: "naïve café 日本語\t" * 300, 4: "a b\n c", 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = {}
    for row in packing.pack_documents(docs, row_tokens=128).collect():
        ids, at = np.frombuffer(row.ids, "<u2"), row.cu_seqlens
        positions = np.frombuffer(row.position_ids, "<u2")
        for k, (doc, start) in enumerate(zip(row.doc_ids, row.token_starts)):
            pieces.setdefault(doc, {})[start] = ids[at[k]:at[k + 1]]
            assert positions[at[k]] == 0 and positions[at[k + 1] - 1] == at[k + 1] - at[k] - 1
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        token = {int(r): base64.b64decode(t) for t, r in map(bytes.split, lines)}
    back = {doc: b"".join(token.get(int(i), b"\0") for s in sorted(p) for i in p[s]).decode() for doc, p in pieces.items()}
    assert back == {i: (t or "") + "\0" for i, t in texts.items()}


def test_archives_return_every_page(spark):
    long = "<p>é</p>" * 400
    pages = [(1, "http://a.example/ x", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "\r\n\r\nWARC/1.1\r\n" * 90)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc_chunks.write(table, new_folder(spark, "test-archives"), datetime.datetime(2020, 1, 1))
    chunks = warc_chunks.read(archives, chunk_bytes=1000).orderBy("page_id", "chunk_no").collect()
    ends = {r.page_id: r for r in chunks if r.is_last}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (ends[page_id].payload_bytes, ends[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id != 1:
            assert b"".join(r.data for r in chunks if r.page_id == page_id) == payload
    assert {i: r.refers_to for i, r in ends.items() if r.record_type == "revisit"} == {1: 2}


def test_archives_are_plain_gzip_with_a_member_per_record(spark, tmp_path):
    pages = [(i, "http://a.example/", f"page {i} " * 300) for i in range(5)]
    archives = warc_chunks.write(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/warc").collect()
    texts = []
    for archive in archives:
        left = open(archive.path.removeprefix("file://"), "rb").read()
        while left:
            member = zlib.decompressobj(31)
            texts.append(member.decompress(left))
            left = member.unused_data
    assert len(texts) == sum(a.records for a in archives) == 5
    assert all(t.startswith(b"WARC/1.1\r\n") and t.endswith(b"\r\n\r\n") for t in texts)
    assert {t.split(b"\r\n\r\n")[2].decode() for t in texts} == {html for _, _, html in pages}


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # A made-up archive: a description of the writer, then a page with a name and headers of its own.
    http = b"HTTP/1.1 200 OK\r\nX-Served-By: someone\r\n\r\n<p>hi</p>"
    records = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 7\r\n\r\nx: y\r\n\n\r\n\r\n",
               b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/http; msgtype=response\r\n"
               b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http)]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = warc_chunks.read(spark.createDataFrame([(f"file://{tmp_path}/other.warc.gz",)], "path string")).collect()
    assert [(r.page_id, bytes(r.data), r.payload_bytes) for r in rows] == [(None, b"<p>hi</p>", 9)]


def test_toxicity_finds_held_out_insults():
    texts, label = [], []
    for i in range(600):
        text = words(80, 300)
        if i % 3 == 0:
            text[RNG.randrange(80)] = RNG.choice(["blockhead", "nitwit"])
        texts.append(" ".join(text).encode())
        label.append(int(i % 3 == 0))
    label = np.array(label)
    model = toxicity.fit_sample(texts[:400], label[:400], np.arange(400) % 2 == 0)
    scorer = toxicity._Scorer(model.toxic, model.ordinary)
    score = np.array([toxicity._features(scorer.saved(t)) for t in texts[400:]]) @ np.array(model.weights)
    assert ((score > 0) == (label[400:] == 1)).mean() > 0.95


@pytest.mark.parametrize("labels", [[], [0, 0, 0]])
def test_toxicity_without_examples_gives_a_constant(labels):
    model = toxicity.fit_sample([b"text"] * len(labels), np.array(labels, int), np.arange(len(labels)) % 2 == 0)
    assert not any(model.weights[1:])
