"""Mix sources by temperature: flatten their token shares as far as a repetition limit allows.

Source i gets the weight p_i ** a / sum(p ** a), where p_i is its share of all words. The
exponent a is bisected until the mixture just meets a limit on repetition or a target entropy.
The weights are then realised by blocks: each source is dealt into blocks by a hash of whole
rows, so that copies of a text spread over all blocks. Every epoch puts the blocks in another
order, and the last epoch takes blocks until the source's budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricelens.llm.shared_folder import written

MAX_REPEATS = 2.0
BLOCKS = 1024
BISECTIONS = 20
WORD = r"[^\x20\x09-\x0D]+"


def solve_exponent(shares: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> float:
    """The smallest exponent in 0..1 within ``max_repeats``, or the largest that reaches ``entropy`` (in nats).

    ``shares`` has a column share, positive and adding up to 1. Sources are repeated relative to
    the largest one, which is used once, so no document is lost. If even exponent 1 misses the
    target, the result is 1 (repeats) or 0 (entropy).
    """
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        a = (low + high) / 2
        q = F.pow("share", F.lit(a))
        row = shares.agg(F.sum(q).alias("z"), F.sum(q * F.log(q)).alias("e"), F.min("share").alias("least"), F.max("share").alias("most")).first()
        if row["z"] is None:
            return 1.0
        if entropy is None:
            flatter = (row["most"] / row["least"]) ** (1 - a) <= max_repeats
        else:
            flatter = math.log(row["z"]) - row["e"] / row["z"] < entropy
        low, high = (low, a) if flatter else (a, high)
    return high if entropy is None else low


def draw(documents: DataFrame, source_col: str = "source", text_col: str = "text",
         max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """The columns of ``documents`` plus n_words, epoch and position, one row per use of a document.

    Every document is used at least once. Reading by ``position`` (0 to 1) gives each source its
    weight in every part of the mixture. Rows without a source form a source of their own; null
    and empty texts have no words and are used once. Rows equal in all columns are dealt alike. Existing
    columns called n_words, epoch or position are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("n_words", "epoch", "position")]
    source = F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit("-"))
    rows = documents.select(
        F.struct(*kept).alias("row"), source.alias("source"),
        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("long").alias("n_words"),
        F.pmod(F.xxhash64(text_col, *_hashable(documents.select(*kept))), F.lit(BLOCKS)).cast("int").alias("block"))
    blocks = written(rows.groupBy("source", "block").agg(F.sum("n_words").alias("words")), "mixture-blocks")
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("total")).where("total > 0")
    shares = written(sizes.select("source", "total", (F.col("total") / F.sum("total").over(Window.partitionBy())).alias("share")), "mixture-shares")
    repeats = F.pow(F.max("share").over(Window.partitionBy()) / F.col("share"), F.lit(1 - solve_exponent(shares, max_repeats, entropy)))
    plan = written(_block_plan(blocks, shares.select("source", "total", repeats.alias("repeats"))), "mixture-plan")
    used = rows.join(plan, "source", "left")
    n = F.coalesce(F.element_at("uses", F.col("block") + 1), F.lit(1))
    used = used.select("row", "n_words", "repeats", "source", "block", F.explode(F.sequence(F.lit(0), n - 1)).alias("epoch"))
    place = (F.col("epoch") + _order(F.col("source"), F.col("block"), F.col("epoch"))) / F.greatest(F.coalesce("repeats", F.lit(1.0)), F.col("epoch") + 1.0)
    return used.select("row.*", "n_words", "epoch", place.alias("position"))


def _hashable(rows: DataFrame) -> list[Column]:
    """All columns; those with maps or variants, which have no hash, as strings."""
    return [F.col(c).cast("string") if "map<" in kind or "variant" in kind else F.col(c) for c, kind in rows.dtypes]


def _order(source: Column, block: Column, epoch: Column) -> Column:
    """A number from 0 to 1 that puts a source's blocks in a new order each epoch."""
    return F.pmod(F.xxhash64(source, block, epoch), F.lit(1 << 30)) / float(1 << 30)


def _block_plan(blocks: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per source: its repeats, and for each of its blocks the number of epochs that use it."""
    whole = F.floor("repeats").cast("int")
    rows = blocks.join(repeats, "source").withColumn("whole", whole)
    order = Window.partitionBy("source").orderBy(_order(F.col("source"), F.col("block"), F.col("whole")), "block")
    before = F.sum("words").over(order) - F.col("words")
    extra = (before + F.col("words") / 2 < (F.col("repeats") - F.col("whole")) * F.col("total")).cast("int")
    uses = rows.select("source", "repeats", "block", (F.col("whole") + extra).alias("n"))
    found = uses.groupBy("source", "repeats").agg(F.map_from_entries(F.collect_list(F.struct("block", "n"))).alias("by_block"))
    return found.select("source", "repeats", F.transform(
        F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.coalesce(F.element_at("by_block", b), F.lit(1))).alias("uses"))
