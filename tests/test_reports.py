import datetime as dt

import pytest

from pricelens import schemas


def test_conform_is_idempotent_and_fills_missing_column(spark):
    old = spark.createDataFrame([(1, " Name ", dt.date(2020, 1, 1))], "app_id long, name string, first_tracked_date date")
    once = schemas.conform(old, schemas.TITLES, schemas.COLUMN_DEFAULTS["titles"])
    twice = schemas.conform(once, schemas.TITLES, schemas.COLUMN_DEFAULTS["titles"])
    assert once.columns == schemas.TITLES.fieldNames()
    assert once.collect() == twice.collect()
    assert once.collect()[0].is_free is False and once.collect()[0].name == " Name "
