import pytest
from pyspark.sql import functions as F

from pricelens.plans import search


def _titles(spark, rows):
    return spark.createDataFrame(rows, "app_id long, name string, review_count long")


def _log(spark, qs):
    return spark.createDataFrame([(i, q) for i, q in enumerate(qs)], "request_id long, q string")


def _like(name, term):
    """Brute-force SQL LIKE '%term%' with ASCII-only case folding."""
    import re
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.translate(fold))
    return re.search(rx, name.translate(fold), re.S) is not None


def test_search_cases(spark):
    # Title names and searches are made up for the test.
    titles = _titles(spark, [
        (1, "Counter-Strike", 500), (2, "counter clock", 900), (3, "Café Racer", 10),
        (4, "CAFÉ noir", 20), (5, "Árbol", None), (6, "a%b", 5), (7, "ab", 1),
    ])
    log = _log(spark, ["counter", "COUNTER-strike", "c", "unknown", "  café ", "É", "%", "%%", "a_b", "__",
                       "CAFÉ", "árbol", "ÁRBOL", "a\\b"])
    got = {}
    for r in search.search_titles(log, titles).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.app_id))
    answers = {k: [a for _, a in sorted(v)] for k, v in got.items()}
    assert answers[0] == [2, 1]
    assert answers[1] == [1]
    assert 2 not in answers and 3 not in answers
    assert answers[4] == [3]
    assert answers[7] == [2, 1, 4, 3, 6, 7, 5]
    assert answers[8] == [6]
    assert answers[9] == [2, 1, 4, 3, 6, 7, 5]
    assert answers[10] == [4]
    assert 11 not in answers and answers[12] == [5]
    assert 13 not in answers


def test_a_common_term_gathers_matches_of_the_first_titles_only(spark):
    # Title names are made up for the test; more reviews come with higher numbers, none with title 0.
    named = _titles(spark, [(i, f"Common {'Rare' if i % 50 == 0 else 'Name'} {i}", i or None) for i in range(300)]).selectExpr(
        "*", "lower(name) fname")
    terms = spark.createDataFrame([("common", "%common%", "co"), ("rare", "%rare%", "ra")], "term string, pattern string, gram string")
    found = {}
    for r in search.leading_matches(terms, named, limit=20, tasks=3, first=40).collect():
        found.setdefault(r.term, []).append(r.app_id)
    assert sorted(found["common"]) == list(range(260, 300))
    assert sorted(found["rare"]) == [0, 50, 100, 150, 200, 250]


def test_matching_is_spread_over_tasks(spark):
    # Title names are made up for the test.
    titles = _titles(spark, [(i, f"Common Name {i}", i) for i in range(300)]).coalesce(1)
    terms = spark.createDataFrame([("common", "%common%", "co")], "term string, pattern string, gram string")
    matches = search.leading_matches(terms, titles.selectExpr("*", "lower(name) fname"), limit=20, tasks=4, first=300)
    per_task = matches.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 300 and max(r["count"] for r in per_task) < 200


def test_search_matches_brute_force(spark, odd):
    titles = spark.read.parquet(f"{odd}/titles.parquet").select("app_id", "name", "review_count").collect()
    log = spark.read.parquet(f"{odd}/search_log.parquet").collect()
    want = {}
    for q in log:
        term = q.q.strip()
        if len(term) < 2:
            continue
        hits = [t for t in titles if t.name is not None and _like(t.name, term)]
        hits.sort(key=lambda t: (t.review_count is None, -(t.review_count or 0), t.app_id))
        want[q.request_id] = [t.app_id for t in hits[:20]]
    got = {}
    for r in search.title_search(spark, odd).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.app_id))
    got = {k: [a for _, a in sorted(v)] for k, v in got.items()}
    assert got == {k: v for k, v in want.items() if v}
