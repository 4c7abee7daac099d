"""Corpus queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import class_model, contamination, length_buckets, line_cleaning, mixture, near_duplicates, packing, repeated_windows, secret_ledger, toxicity, warc_chunks
from pricelens.llm.shared_folder import new_folder
from pricelens.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def passages_kept_once(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of what is kept."""
    kept = repeated_windows.remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each kind, their spans, and a digest of the spans."""
    found = secret_ledger.scan(_table(spark, root, "documents"), new_folder(spark, "secret-ledger"), "doc_id", "text")
    kinds = F.transform("findings", lambda f: f["kind"])
    count = {kind: F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in ("assign", "access", "hex")}
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(F.col("path").alias("doc_id"), *[n.cast("long").alias(f"n_{kind}") for kind, n in count.items()],
                        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: text statistics, and whether it survives line-first cleaning."""
    judged = line_cleaning.clean(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_lines", "n_removed_lines", "lost_share")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: probability of being toxic, learnt from two thirds of the labelled ids."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit(documents.where(~held_out), labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.probability(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edit distance."""
    found = contamination.leaks(_table(spark, root, "benchmark"))
    documents = _table(spark, root, "documents")
    return documents.select("doc_id", F.explode(found("text")).alias("leak")).select("doc_id", "leak.*")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for a mixture of sources, with epoch and place in the mixture."""
    drawn = mixture.draw(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return drawn.select("doc_id", "source", "n_words", "epoch", "position")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, packed into rows of equal length."""
    return packing.pack_documents(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the web archives of all pages say about each, read back from the archives."""
    archives = warc_chunks.write(_table(spark, root, "pages"), new_folder(spark, "archives"))
    ends = warc_chunks.read(archives).where("is_last")
    return ends.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", (F.col("chunk_no") + 1).alias("n_chunks"))


def class_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability under a unigram and under a class model.

    One id in seven is held out and takes no part in learning.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    rows, n = class_model.sliced(_table(spark, root, "documents"), ~held_out, "doc_id", "text", class_model.SLICE_BYTES)
    model = class_model.fit(rows, n)
    scored = class_model.score(rows, n, model)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of shingles and the smallest id among its near duplicates."""
    return near_duplicates.groups(_table(spark, root, "documents"))


def sequences_by_length(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into sequences of power-of-two lengths, with a checksum of their token ids.

    A sequence holds one piece, which therefore begins at offset 0.
    """
    cut = length_buckets.sequences(_table(spark, root, "documents"))
    return cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                      "sequence_id", F.lit(0).cast("long").alias("offset"))
