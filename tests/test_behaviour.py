import datetime as dt

import numpy as np
import pytest

from pricelens import schemas
from pricelens.functions.scalars import days_until_next_sale_window


def _titles(spark, rows):
    return spark.createDataFrame(rows, schemas.TITLES)


def _events(spark, rows):
    full = [
        (i, app, d, 9.99, disc, None, None, "daily_scrape", dt.datetime(2027, 1, 1) + dt.timedelta(seconds=i))
        for i, (app, d, disc) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.PRICE_EVENTS)


def _title(app, release, is_free=None):
    return (app, f"t{app}", "RPG", "Pub", release, 100, 90.0, dt.date(2020, 1, 1), is_free)


def test_sale_calendar_cases(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 12, 25),), (dt.date(2026, 7, 1),), (dt.date(2026, 12, 5),),
         (dt.date(2026, 1, 5),), (dt.date(2026, 1, 20),)], "d date")
    got = [r[0] for r in df.select(days_until_next_sale_window("d")).collect()]
    assert got == [0, 0, 14, 15, 0]
