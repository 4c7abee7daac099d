"""Cut a corpus into slices of bounded size whose order follows the document ids."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20


def by_id(documents: DataFrame, id_col: str, text_col: str, slice_bytes: int = SLICE_BYTES) -> tuple[DataFrame, int]:
    """Columns slice, doc_id and text, and the number of slices.

    A document with a smaller id is never in a later slice, and equal ids share one. Rows
    without an id spread over negative slices by their text. The driver gets one boundary per
    slice.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // slice_bytes))
    cuts = rows.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [float("-inf"), *sorted({*cuts, 0.0}), float("inf")]
    cutter = Bucketizer(splits=splits, inputCol="_id", outputCol="_slice", handleInvalid="keep")
    placed = cutter.transform(rows.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan")))))
    loose = -1 - F.pmod(F.xxhash64("text"), F.lit(n))
    where = F.when(F.col("doc_id").isNull(), loose).otherwise(F.col("_slice").cast("long"))
    return placed.select(where.alias("slice"), "doc_id", "text"), n
