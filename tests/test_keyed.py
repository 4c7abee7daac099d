import datetime as dt

from pricelens import schemas
from pricelens.operators.keyed import delete_keys, first_arrivals, insert_ignore, keyed_merge


def test_insert_ignore_existing_key_wins(spark):
    target = spark.createDataFrame([(1, "old")], "app_id long, name string")
    incoming = spark.createDataFrame([(1, "new"), (2, "b"), (2, "b2")], "app_id long, name string")
    out = insert_ignore(target, incoming, ["app_id"], order=["name"])
    assert sorted(out.collect()) == [(2, "b")]
    again = insert_ignore(target.unionByName(out), incoming, ["app_id"], order=["name"])
    assert again.count() == 0


def test_upsert_replaces_and_keeps_others(spark):
    target = spark.createDataFrame([(1, 0.1), (2, 0.2)], "app_id long, p double")
    first = keyed_merge(target, spark.createDataFrame([(1, 0.5)], "app_id long, p double"), ["app_id"])
    second = keyed_merge(first, spark.createDataFrame([(1, 0.9)], "app_id long, p double"), ["app_id"])
    assert sorted(second.collect()) == [(1, 0.9), (2, 0.2)]


def test_delete_keys(spark):
    target = spark.createDataFrame([(1, 50, 30), (1, 30, 14), (2, 50, 30)], "app_id long, t int, h int")
    out = delete_keys(target, spark.createDataFrame([(1,)], "app_id long"), ["app_id"])
    assert out.collect() == [(2, 50, 30)]


def test_first_arrival_prefers_earliest_landing_then_seq(spark):
    d, t = dt.date(2026, 1, 1), dt.datetime(2027, 1, 1)
    rows = [
        (5, 1, d, 1.0, 10, None, None, "daily_scrape", t + dt.timedelta(hours=1)),
        (9, 1, d, 2.0, 20, None, None, "daily_scrape", t),
        (3, 1, d, 3.0, 30, None, None, "daily_scrape", t),
        (3, 1, d, 3.0, 30, None, None, "daily_scrape", t),
        (4, 1, d, 4.0, None, None, None, "itad_history", t),
    ]
    out = first_arrivals(spark.createDataFrame(rows, schemas.PRICE_EVENTS)).collect()
    assert sorted((r.source, r.seq) for r in out) == [("daily_scrape", 3), ("itad_history", 4)]
