"""Find secrets in every version of every file, scanning each distinct content once.

Contents are addressed by their SHA-256. A ledger table remembers which (content, rule version)
pairs were scanned and what they held, so a run scans only pairs it has not met, and copies and
unchanged files cost nothing. Findings are then joined back to every path that has the content.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.shared_folder import written

LEDGER = "blob string, kind string, version string, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        """Changes with the rule, so that a changed rule scans everything anew."""
        return hashlib.sha256(f"{self.pattern}\n{self.group}\n{self.least}".encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def scan(files: DataFrame, ledger: str, path_col: str, content_col: str,
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger table at ``ledger`` up to date and return the findings per row of ``files``.

    Result: path, blob and findings, an array of (start, kind_no, kind, end) in that order; offsets
    count characters and exclude the end. Null contents count as empty; a null path is a path of
    its own; repeated rows each get a row. Other columns are ignored.
    """
    spark = files.sparkSession
    _create(spark, ledger)
    rows = files.select(F.col(path_col).alias("path"), F.coalesce(F.col(content_col).cast("string"), F.lit("")).alias("content"))
    rows = rows.withColumn("blob", F.sha2("content", 256)).withColumn("at", F.coalesce(F.col("path").cast("string"), F.lit("")))
    _scan_unseen(rows, ledger, rules)
    found = _read(spark, ledger).join(F.broadcast(_rule_table(spark, rules).select("kind", "version", "kind_no")), ["kind", "version"])
    found = found.where(F.size("spans") > 0).dropDuplicates(["blob", "kind"])
    found = found.groupBy("blob").agg(F.flatten(F.collect_list(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), F.col("kind_no"), F.col("kind"), s["end"].alias("end"))))).alias("findings"))
    # Written, so that the join below reads two plain shuffles and Spark can split a content with many copies.
    found = written(found, "secret-findings")
    none = F.array().cast(found.schema["findings"].dataType)
    return rows.select("path", "blob").join(found, "blob", "left").select(
        "path", "blob", F.coalesce(F.array_sort("findings"), none).alias("findings"))


def _create(spark: SparkSession, ledger: str) -> None:
    """Appending no rows makes an empty table where there is none and leaves others as they are."""
    spark.sql("SELECT 1").where("false").select(
        *[F.lit(None).cast(kind).alias(name) for name, kind in _fields()]).write.mode("append").parquet(ledger)


def _fields() -> list[tuple[str, str]]:
    return [tuple(field.split(" ", 1)) for field in LEDGER.split(", ", 3)]


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(ledger)


def _rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per rule; as small as the list of rules."""
    fields = [F.struct(F.lit(i).alias("kind_no"), F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for i, r in enumerate(rules)]
    return spark.range(1).select(F.inline(F.array(*fields)))


def _scan_unseen(rows: DataFrame, ledger: str, rules: tuple[Rule, ...]) -> None:
    """Scan the contents of which the ledger lacks a rule version, and append what they hold."""
    one_each = rows.groupBy("blob").agg(F.min("at").alias("at"))
    pairs = one_each.select("blob", "at", F.explode(F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])).alias("rule"))
    pairs = pairs.select("blob", "at", "rule.*").join(_read(rows.sparkSession, ledger), ["blob", "kind", "version"], "left_anti")
    todo = pairs.groupBy("blob", "at").agg(F.collect_set("kind").alias("kinds"))
    texts = rows.select("blob", "at", "content").join(todo.hint("shuffle_hash"), ["blob", "at"])
    scanned = texts.select("blob", F.explode(F.array(*[
        F.when(F.array_contains("kinds", r.kind), F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("content"), r).alias("spans")))
        for r in rules])).alias("s"))
    scanned.where("s IS NOT NULL").select("blob", "s.*").dropDuplicates(["blob", "kind"]).write.mode("append").parquet(ledger)


def _spans(text: Column, rule: Rule) -> Column:
    """Character spans of the rule's matches.

    Splitting at the matches gives the gaps between them; adding up gap and match lengths gives
    the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                           F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
                           F.split(text, rule.pattern, -1).alias("gap"))
    spans = "array<struct<start: int, end: int>>"

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        valid = F.coalesce(F.length(match["part"]) >= rule.least, F.lit(False))
        new = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(valid, F.concat(done["spans"], new)).otherwise(done["spans"]).cast(spans).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, start, step, lambda done: done["spans"])).otherwise(F.array().cast(spans))
