"""Select documents by a long list of ids, without moving all texts or collecting the ids.

A bitmap with one bit per hashed id has the same size for any number of ids. It tells which rows may
be on the list; only those are shuffled and compared with the ids themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def listed_rows(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose ``id_col`` is in the column of that name of ``ids``."""
    return _marked(rows, ids, id_col).where("_listed").select(rows.columns).join(ids.hint("merge"), id_col, "left_semi")


def unlisted_rows(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose ``id_col`` is null or not in ``ids``."""
    marked = _marked(rows, ids, id_col)
    perhaps = marked.where("_listed").select(rows.columns).join(ids.hint("merge"), id_col, "left_anti")
    return marked.where("not _listed").select(rows.columns).unionByName(perhaps.select(rows.columns))


def _bit(id_col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(BITS))


def _marked(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with a column _listed, which is false only where the id is surely not in ``ids``."""
    bits = ids.select(_bit(id_col).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bitmap"))
    at = F.bitmap_bit_position(_bit(id_col))
    byte = F.conv(F.hex(F.substring("_bitmap", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(_bit(id_col))).join(F.broadcast(bits), "_bucket", "left")
    return found.withColumn("_listed", F.coalesce(is_set, F.lit(False)))
