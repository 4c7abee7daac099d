import datetime as dt
import json

import pytest

from pricelens import schemas


def _titles(spark, rows):
    return spark.createDataFrame(
        [(a, f"g{a}", None, None, dt.date(2020, 1, 1), n, pct, dt.date(2020, 1, 1), free) for a, n, pct, free in rows],
        schemas.TITLES)


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, a, d, 9.99, disc, None, None, "daily_scrape", dt.datetime(2027, 1, 1, 0, 0, i))
         for i, (a, d, disc) in enumerate(rows)], schemas.PRICE_EVENTS)


def _hits(spark, rows):
    return spark.createDataFrame([(a, t, h, p, None) for a, t, h, p in rows], schemas.HIT_SCORES)


def test_wilson_values(spark):
    from pricelens.functions.scalars import wilson_lower_bound
    df = spark.createDataFrame([(3, 4), (80, 100), (0, 0)], "p long, n long")
    got = [r[0] for r in df.select(wilson_lower_bound("p", "n")).collect()]
    assert got[0] == pytest.approx(0.3006, abs=1e-3)
    assert got[1] == pytest.approx(0.7112, abs=1e-3)
    assert got[2] == 0.0
