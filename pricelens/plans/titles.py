"""Tracked titles with current facts instead of those of the day they were discovered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators.keyed import first_per_key
from pricelens.plans.ingest import REVIEWS_CTE, USABLE_DETAILS_CTE
from pricelens.sources import payloads
from pricelens.sources.store import Store
from pricelens.sources.tables import Tables

FROM_DETAILS = ("name", "genre", "publisher", "release_date")
FROM_REVIEWS = ("review_count", "review_score_pct")


def compute_current_titles(titles: DataFrame, detail_payloads: DataFrame, review_payloads: DataFrame) -> DataFrame:
    """``titles`` with the facts of each title's latest usable payloads.

    An empty or missing new value never replaces a stored one. Review count and score change
    together, and only by a payload that has both positive and negative counts.
    """
    newest = [F.col("fetched_at").desc(), F.col("fetch_id").desc()]
    stats = F.from_json("body", payloads.REVIEW_STATS)
    complete = review_payloads.where(stats["positive"].isNotNull() & stats["negative"].isNotNull())
    tracked = titles.select("app_id")
    fresh = titles
    for rows, columns in ((payloads.flatten_details(detail_payloads)[0], FROM_DETAILS),
                          (payloads.flatten_review_stats(complete).where("review_count > 0"), FROM_REVIEWS)):
        latest = first_per_key(rows.join(tracked, "app_id", "left_semi"), ["app_id"], newest)
        fresh = fresh.join(latest.select("app_id", *[F.col(c).alias(f"new_{c}") for c in columns]), "app_id", "left")

    def current(name: str) -> Column:
        new = F.col(f"new_{name}")
        return F.coalesce(F.nullif(new, F.lit("")) if name in ("name", "genre", "publisher") else new, F.col(name)).alias(name)

    return fresh.select(*[current(c) if c in FROM_DETAILS + FROM_REVIEWS else c for c in schemas.TITLES.fieldNames()])


def current_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every tracked title with its current name, publisher, release date and reviews."""
    t = Tables(spark, root)
    return compute_current_titles(t.titles, t.detail_payloads, t.review_payloads)


def run_current_titles(spark: SparkSession, store: Store) -> int:
    """Store the current facts as table current_titles, beside titles; returns the number of rows."""
    rows = compute_current_titles(store.read("titles"), store.read("detail_payloads"), store.read("review_payloads"))
    store.replace("current_titles", rows, schemas.TITLES)
    return store.read("current_titles", schemas.TITLES).count()


# Reference SQL (DuckDB), used to test the result.
CURRENT_TITLES_SQL = "WITH " + USABLE_DETAILS_CTE + "," + REVIEWS_CTE + """,
d AS (SELECT DISTINCT ON (app_id) * FROM details_flat ORDER BY app_id, fetched_at DESC, fetch_id DESC),
r AS (
  SELECT DISTINCT ON (v.app_id) v.* FROM reviews v JOIN rp USING (fetch_id)
  WHERE v.review_count > 0 AND CASE WHEN json_valid(body) THEN body->>'positive' IS NOT NULL AND body->>'negative' IS NOT NULL END
  ORDER BY v.app_id, v.fetched_at DESC, v.fetch_id DESC
)
SELECT t.app_id, coalesce(nullif(d.name, ''), t.name) AS name, coalesce(nullif(d.genre, ''), t.genre) AS genre,
       coalesce(nullif(d.publisher, ''), t.publisher) AS publisher, coalesce(d.release_date, t.release_date) AS release_date,
       coalesce(r.review_count, t.review_count) AS review_count, coalesce(r.review_score_pct, t.review_score_pct) AS review_score_pct,
       t.first_tracked_date, t.is_free
FROM titles t LEFT JOIN d ON d.app_id = t.app_id LEFT JOIN r ON r.app_id = t.app_id
"""
