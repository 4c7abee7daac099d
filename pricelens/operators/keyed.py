"""Keyed-table operations: first arrival per key, insert-or-ignore, upsert, keyed delete.

Parquet has no row-level updates, so each operation returns the new content of the
table as a DataFrame; ``pricelens.sources.sinks`` writes it as a new table version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens import schemas

PRICE_KEY = schemas.TABLE_KEYS["price_events"]
ARRIVAL_ORDER = ("landed_at", "seq")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first row in ``order``.

    Planned as a row_number()=1 filter, which Spark runs as a per-partition top-1
    before the shuffle and again after it, so a hot key is reduced map-side and
    never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_arrivals(price_events: DataFrame) -> DataFrame:
    """Keyed price events: per (app_id, date, source) the row that landed first.

    First is the earliest landed_at, then the smallest seq; exact repeats collapse and
    later re-scrapes of a key are dropped even when their values differ.
    """
    return first_per_key(price_events, PRICE_KEY, ARRIVAL_ORDER)


def insert_ignore(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target``: the rows to append.

    Within ``incoming`` the first row per key in ``order`` wins (any row when no order
    is given). Only target keys that also occur in ``incoming`` are read back, so the
    anti join shuffles the small new side, not the whole table.
    """
    keys = list(keys)
    incoming = first_per_key(incoming, keys, order or [F.lit(1)])
    present = target.select(*keys).join(incoming.select(*keys).distinct(), keys, "left_semi")
    return incoming.join(present.distinct(), keys, "left_anti")


def keyed_merge(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: ``updates`` replace target rows with the same key; other target rows stay."""
    keys = list(keys)
    updates = updates.select(*target.columns)
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def delete_keys(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``doomed``."""
    keys = list(keys)
    return target.join(doomed.select(*keys).distinct(), keys, "left_anti")
