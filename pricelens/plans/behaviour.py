"""Discount behaviour of titles: features and the seasonal sale calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.scalars import days_until_next_sale_window, in_sale_window
from pricelens.operators.features import compute_discount_features
from pricelens.sources.tables import Tables


def discount_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-title discount features of every paid title with at least three discounts."""
    t = Tables(spark, root)
    return compute_discount_features(t.titles, t.price_events)


def sale_calendar(spark: SparkSession, root: str) -> DataFrame:
    """For every price date: inside a seasonal sale window, and days until the next one."""
    dates = Tables(spark, root).price_events.select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select(
        "date",
        in_sale_window("date").alias("in_sale_window"),
        days_until_next_sale_window("date").alias("days_until_next_sale_window"),
    )


# Reference SQL (DuckDB) for the discount features, used to test the Spark plan.
DISCOUNT_FEATURES_SQL = """
WITH ev AS (
  SELECT * FROM price_events
  QUALIFY row_number() OVER (PARTITION BY app_id, date, source ORDER BY landed_at, seq) = 1
), pos AS (
  SELECT e.app_id, e.discount_pct::DOUBLE AS y, (e.date - t.release_date)::DOUBLE AS x
  FROM ev e JOIN titles t USING (app_id)
  WHERE e.discount_pct > 0 AND NOT coalesce(t.is_free, false)
), agg AS (
  SELECT app_id, count(*) AS n, avg(y) AS mean_y, stddev_samp(y) AS sd_y, min(x) AS min_x, max(x) AS max_x,
         regr_slope(y, x) AS slope
  FROM pos GROUP BY app_id HAVING count(*) >= 3
)
SELECT a.app_id, a.n AS num_discount_events, a.mean_y AS avg_discount_depth, a.sd_y AS discount_depth_std,
       a.n / greatest((a.max_x - a.min_x) / 365.25, 30.0 / 365.25) AS discount_frequency_per_year,
       a.min_x AS time_to_first_discount_days,
       CASE WHEN a.max_x > a.min_x THEN greatest(-100.0, least(100.0, a.slope * 365.25)) END AS discount_depth_trend,
       t.genre, t.publisher, t.review_count, t.review_score_pct
FROM agg a JOIN titles t USING (app_id)
WHERE a.sd_y IS NOT NULL AND a.min_x IS NOT NULL
  AND (CASE WHEN a.max_x > a.min_x THEN a.slope END) IS NOT NULL
"""

# Reference SQL (DuckDB) for the sale calendar.
SALE_CALENDAR_SQL = """
WITH d AS (SELECT DISTINCT date FROM price_events WHERE date IS NOT NULL),
w AS (SELECT * FROM (VALUES (1,20,17),(3,14,8),(6,26,15),(11,26,8),(12,19,15)) v(m, dd, len)),
s AS (
  SELECT d.date, make_date(year(d.date) + dy, w.m, w.dd) AS st, w.len
  FROM d, w, (VALUES (-1),(0),(1)) y(dy)
)
SELECT date,
       bool_or(date BETWEEN st AND st + (len - 1)) AS in_sale_window,
       CASE WHEN bool_or(date BETWEEN st AND st + (len - 1)) THEN 0
            ELSE min(CASE WHEN st > date THEN date_diff('day', date, st) END) END::INT AS days_until_next_sale_window
FROM s GROUP BY date
"""
