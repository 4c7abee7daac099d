"""Read stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelens import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one parquet dataset per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``root`` with its declared schema.

    Columns missing from older files read as null; use ``schemas.conform`` to fill
    declared defaults.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
