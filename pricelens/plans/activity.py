"""Batch discount-activity reports; the streaming jobs maintain the same tables incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.keyed import first_arrivals
from pricelens.sources.tables import Tables
from pricelens.streaming import edges, prices


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return first_arrivals(Tables(spark, root).price_events)


def daily_discount_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per price date: keyed rows, discounted rows, titles on sale, mean discount."""
    return prices.daily_activity(_keyed(spark, root))


def sale_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per title, runs of discounted price days split by gaps of two days or more."""
    return prices.sale_sessions(_keyed(spark, root))


def title_discount_state(spark: SparkSession, root: str) -> DataFrame:
    """Per title: keyed rows, best discount, latest date and latest known discount."""
    return prices.discount_state(_keyed(spark, root))


def new_deal_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a title's price from no discount to a discount, in arrival order."""
    return edges.new_deal_edges(Tables(spark, root).price_events)
