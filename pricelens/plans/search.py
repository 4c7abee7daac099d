"""Batch title search: answer every logged search with up to 20 most-reviewed matches.

Matching follows SQL ``LIKE '%term%'``: ``%`` and ``_`` in the term are wildcards and
only ASCII A-Z fold case. Each distinct folded term is answered once. Candidates come from
a gram index of the title names (every one- and two-character substring): a term is
joined only with the titles holding its rarest literal gram, and the exact LIKE test
runs on those candidates. The most-reviewed titles are searched first, and the others only
for terms that still lack matches, so a common term never gathers all its matches. Terms
made only of wildcards match on name length alone and are answered from the 20 most-reviewed
titles of each name length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens import params
from pricelens.functions.scalars import ascii_lower, strip_blank
from pricelens.sources.tables import Tables

# So many of the most-reviewed titles are searched before the others.
SEARCHED_FIRST = 5_000
# Slices into which the titles of a gram are cut.
SLICES = 16
# Titles for which one task is added; matches of a few thousand titles fit it easily.
TITLES_PER_TASK = 5_000


def _bigrams(s: Column) -> Column:
    subs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - 1, F.lit(1))), lambda i: F.substring(s, i, 2))
    return F.filter(subs, lambda g: F.length(g) == 2)


def _unigrams(s: Column) -> Column:
    return F.filter(F.split(s, ""), lambda g: F.length(g) == 1)


def _name_grams() -> Column:
    return F.explode(F.array_distinct(F.concat(_bigrams(F.col("fname")), _unigrams(F.col("fname")))))


def _rank_order() -> list[Column]:
    return [F.col("review_count").desc_nulls_last(), F.col("app_id").asc()]


def _like_matches(terms: DataFrame, named: DataFrame, tasks: int) -> DataFrame:
    """Titles that each term's pattern matches, found through the term's gram in ``tasks`` tasks.

    The titles of a gram are cut into slices, so that a frequent gram is not one task's work.
    """
    index = named.select("*", F.pmod(F.xxhash64("app_id"), F.lit(SLICES)).alias("slice"), _name_grams().alias("gram"))
    wanted = terms.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))).alias("slice"))
    keys = ["slice", "gram"]
    return index.repartition(tasks, *keys).join(wanted.repartition(tasks, *keys), keys).where(
        F.like(F.col("fname"), F.col("pattern"))).select("term", "app_id", "name", "review_count")


def leading_matches(terms: DataFrame, named: DataFrame, limit: int, tasks: int, first: int = SEARCHED_FIRST) -> DataFrame:
    """Matches of each term (columns term, pattern, gram) that hold its ``limit`` most-reviewed ones.

    A term with ``limit`` matches among the ``first`` most-reviewed titles needs no others.
    """
    bar = named.orderBy(F.col("review_count").desc_nulls_last()).limit(first).select(F.min("review_count")).scalar()
    leads = F.coalesce(F.col("review_count") >= bar, F.lit(False))
    among_first = _like_matches(terms, named.where(leads), tasks)
    answered = among_first.groupBy("term").count().where(F.col("count") >= limit)
    return among_first.unionByName(_like_matches(terms.join(answered, "term", "left_anti"), named.where(~leads), tasks))


def search_titles(search_log: DataFrame, titles: DataFrame, min_length: int = params.SEARCH_MIN_LENGTH,
                  limit: int = params.SEARCH_LIMIT) -> DataFrame:
    """(request_id, rank, app_id, name) for up to ``limit`` matches of each logged search."""
    requests = search_log.select("request_id", strip_blank("q").alias("q")).where(
        F.length("q") >= min_length).select("request_id", ascii_lower("q").alias("term"))
    terms = requests.select("term").distinct().select(
        "term",
        F.concat(F.lit("%"), F.regexp_replace("term", r"\\", r"\\\\"), F.lit("%")).alias("pattern"),
        F.split("term", "[%_]").alias("segs"),
        (F.length("term") - F.length(F.regexp_replace("term", "_", ""))).alias("n_any"),
    )
    segs = F.col("segs")
    bigrams = F.flatten(F.transform(segs, _bigrams))
    unigrams = F.flatten(F.transform(segs, _unigrams))
    terms = terms.withColumn("grams", F.when(F.size(bigrams) > 0, bigrams).otherwise(unigrams))

    # Matching costs far more than reading the few bytes of a title, so all cores get a share of
    # them, whatever the size of their files.
    cores = titles.sparkSession.sparkContext.defaultParallelism
    named = titles.where(F.col("name").isNotNull()).select(
        "app_id", "name", "review_count", ascii_lower("name").alias("fname")).repartition(cores, "app_id")
    gram_counts = named.select(_name_grams().alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))
    term_grams = terms.where(F.size("grams") > 0).select("term", "pattern", F.explode("grams").alias("gram")).join(gram_counts, "gram", "left")
    rarest = term_grams.groupBy("term", "pattern").agg(F.min_by("gram", F.coalesce("_n", F.lit(0))).alias("gram"))
    matches = leading_matches(rarest, named, limit, max(cores, titles.count() // TITLES_PER_TASK))

    # Terms of wildcards only: a title matches when its name has at least n_any characters.
    wild = terms.where(F.size("grams") == 0).select("term", "n_any")
    by_length = named.select("app_id", "name", "review_count", F.length("name").alias("len"))
    per_len = by_length.withColumn(
        "_r", F.row_number().over(Window.partitionBy("len").orderBy(*_rank_order()))).where(F.col("_r") <= limit)
    max_len = named.select(F.max(F.length("name"))).scalar()
    wild_lengths = wild.select("term", F.explode(F.sequence(F.col("n_any"), F.greatest(max_len, F.col("n_any"))))
                               .alias("len"))
    wild_matches = wild_lengths.join(per_len, "len").select("term", "app_id", "name", "review_count")

    ranked = matches.unionByName(wild_matches).withColumn(
        "rank", F.row_number().over(Window.partitionBy("term").orderBy(*_rank_order())).cast("int")
    ).where(F.col("rank") <= limit)
    return requests.join(ranked, "term").select("request_id", "rank", "app_id", "name")


def title_search(spark: SparkSession, root: str) -> DataFrame:
    """Answers to every logged title search."""
    t = Tables(spark, root)
    return search_titles(t.search_log, t.titles)


TITLE_SEARCH_SQL = r"""
WITH req AS (
  SELECT request_id, regexp_replace(q, '^\s+|\s+$', '', 'g') AS term FROM search_log
), ok AS (SELECT * FROM req WHERE length(term) >= 2),
m AS (
  SELECT ok.request_id, t.app_id, t.name, t.review_count
  FROM ok JOIN titles t
    ON translate(t.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       LIKE '%' || translate(ok.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' ESCAPE '\'
)
SELECT request_id, rank::INT AS rank, app_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY review_count DESC NULLS LAST, app_id) AS rank FROM m
) WHERE rank <= 20
"""
