"""The search for benchmark items against plain edit distances. All texts are made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import contamination

RNG = random.Random(11)


def word():
    return f"w{int(3000 * RNG.random() ** 3)}"


def edited(item, edits):
    out = list(item)
    for at in sorted(RNG.sample(range(len(item)), edits), reverse=True):
        out[at:at + RNG.randrange(2)] = [word() for _ in range(RNG.randrange(2))]
    return out


def plain_edits(item, text):
    """Fewest edits between the item and any window of the text, cell by cell."""
    cost = [0] * (len(text) + 1)
    for i, own in enumerate(item, 1):
        row = [i]
        for j, other in enumerate(text, 1):
            row.append(min(cost[j - 1] + (own != other), cost[j] + 1, row[-1] + 1))
        cost = row
    return min(cost)


def test_window_edits_equal_the_plain_distance():
    for n, m in ((1, 1), (3, 9), (8, 14), (12, 5)):
        items, texts = np.array([[[RNG.randrange(4) for _ in range(k)] for _ in range(60)] for k in (n, m)], object)
        items, texts = np.array(items.tolist(), np.uint64), np.array(texts.tolist(), np.uint64)
        edits, first, end = contamination.window_edits(items, texts)
        for item, text, e, a, b in zip(items.tolist(), texts.tolist(), edits, first, end):
            assert e == plain_edits(item, text) == plain_edits(item, text[a:b])


@pytest.mark.parametrize("size", [1, 3, 4, 6, 8, 12, 15, 30, 60])
def test_one_rule_holds_for_items_of_all_lengths(spark, size):
    items = [[f"{i}x{word()}" if k % 3 == 0 else word() for k in range(size)] for i in range(150)]
    texts = [[word() for _ in range(RNG.randrange(40))] + edited(item, size // 4) + [word() for _ in range(RNG.randrange(20))] for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, f.item_id): f for r in documents.select("doc_id", contamination.leaks(benchmark)("text").alias("f")).collect() for f in r.f}
    assert np.mean([(i, i) in got for i in range(len(items))]) >= 0.95
    for (doc, item), leak in got.items():
        assert leak.edits == plain_edits(items[item], texts[doc]) <= size // 4
        assert plain_edits(items[item], texts[doc][leak.first_word:leak.end_word]) == leak.edits


def test_leaks_do_not_depend_on_neighbouring_texts():
    items = contamination._Items([7, 7, 8], pa.array(["a b c d e f g h", "A b c d e f g h", ""], pa.large_string()))
    texts = ["x a b c d", "e f g h", "", "a b c d e f g i", "y " * 200_000 + "a b c d e f g h", "a b c d e f g h " * 20_000]

    def found(rows):
        return [leak for block in contamination.word_blocks(pa.array(rows), fold=True) for leak in contamination._leaks_in(block, items).to_pylist()]

    together = found(texts)
    assert together == [found([t])[0] for t in texts]
    assert [len(own) for own in together] == [0, 0, 0, 2, 2, 2]


def test_empty_tables_and_missing_values(spark):
    texts = spark.createDataFrame([(1, None), (1, ""), (None, "a b c d")], "doc_id long, text string")
    nothing = spark.createDataFrame([(None, "a b c d"), (3, None), (4, " ")], "item_id long, text string")
    for benchmark in (nothing, nothing.limit(0)):
        assert [r.f for r in texts.select(contamination.leaks(benchmark)("text").alias("f")).collect()] == [[], [], []]
    assert texts.limit(0).select(contamination.leaks(nothing)("text")).count() == 0
