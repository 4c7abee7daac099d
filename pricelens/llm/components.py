"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shared_folder import written


def components(links: DataFrame) -> DataFrame:
    """Columns node and root (the component's smallest node) for all nodes in links ``a``, ``b``.

    Alternates the large-star and small-star steps until every node hangs on its root. The links
    stay distributed, are joined by merging and written each round, so any number of nodes or lost
    executors will do.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both, "b > a")
        links = written(_to_smallest(links, None), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = now


def _to_smallest(links: DataFrame, which: str | None) -> DataFrame:
    """Link the neighbours of each node a (those that ``which`` selects) to the smallest of them and a."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(least.hint("merge"), "a")
    if which:
        out = moved.where(which).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()
