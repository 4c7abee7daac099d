import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricelens import schemas


def _details(spark, rows):
    return spark.createDataFrame(
        [(i, app, dt.datetime(2027, 1, 4, 1, 0, i), body) for i, (app, body) in enumerate(rows)],
        schemas.DETAIL_PAYLOADS)


def test_release_dates_are_read_in_every_store_format(spark):
    """Write dates the way the store does and read them back, as exactly as each format tells them."""
    from pricelens.functions.scalars import parse_release_date
    want = {"soon, maybe": None, " ": None, "Q3 2031": None, "31 Feb, 2022": None}
    for day in (dt.date(1998, 3, 7), dt.date(2013, 10, 30), dt.date(2024, 2, 29)):
        for text in (f"{day.day} {day:%b, %Y}", f"{day:%b} {day.day}, {day.year}", f" {day.day} {day:%B  %Y}\t"):
            want[text] = day
        want[f"{day:%b %Y}"], want[f"{day:%Y}"] = day.replace(day=1), day.replace(month=1, day=1)
    rows = spark.createDataFrame([(text,) for text in want], "text string")
    assert {r.text: r.day for r in rows.select("text", parse_release_date("text").alias("day")).collect()} == want


def test_release_dates_agree_with_strptime(spark, odd):
    """Every release-date text in the landed payloads parses as Python's strptime would."""
    from pricelens.functions.scalars import parse_release_date
    fmts = ("%d %b, %Y", "%b %d, %Y", "%d %B %Y", "%b %Y", "%Y")

    def py(raw):
        if not raw:
            return None
        for f in fmts:
            try:
                return dt.datetime.strptime(raw.strip(), f).date()
            except ValueError:
                continue
        return None
    raw = (spark.read.parquet(f"{odd}/detail_payloads.parquet")
           .select(F.regexp_extract("body", '"date": "([^"]*)"', 1).alias("r")).distinct())
    for r in raw.select("r", parse_release_date("r").alias("d")).collect():
        assert r.d == py(r.r), r.r
