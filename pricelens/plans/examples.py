"""Point-in-time training and scoring sets for the hit model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.examples import build_scoring_examples, build_training_examples
from pricelens.sources.tables import Tables


def training_examples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled examples: each paid title every 7 days since release, per scenario."""
    t = Tables(spark, root)
    return build_training_examples(t.titles, t.price_events, t.segment_labels)


def scoring_examples(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled examples as of the latest event date, per paid title and scenario."""
    t = Tables(spark, root)
    return build_scoring_examples(t.titles, t.price_events, t.segment_labels)


_CONTEXT = """
ev AS (
  SELECT * FROM price_events
  QUALIFY row_number() OVER (PARTITION BY app_id, date, source ORDER BY landed_at, seq) = 1
),
ctx AS (
  SELECT t.app_id, t.release_date, t.review_score_pct, t.genre, t.publisher,
         coalesce((SELECT any_value(s.cluster_id) FROM segment_labels s WHERE s.app_id = t.app_id AND s.cluster_id IS NOT NULL), -1)::INT AS cluster_id
  FROM titles t WHERE NOT coalesce(t.is_free, false) AND t.release_date IS NOT NULL
),
sc AS (SELECT * FROM (VALUES (50, 30), (30, 14), (70, 60)) v(target_discount, horizon_days)),
w AS (SELECT * FROM (VALUES (1,20,17),(3,14,8),(6,26,15),(11,26,8),(12,19,15)) v(m, dd, len))"""

_SALE_DAYS = """(
  SELECT CASE WHEN bool_or(o.obs BETWEEN st AND st + (len - 1)) THEN 0
              ELSE min(CASE WHEN st > o.obs THEN date_diff('day', o.obs, st) END) END
  FROM (SELECT make_date(year(o.obs) + dy, w.m, w.dd) AS st, w.len FROM w, (VALUES (-1),(0),(1)) y(dy))
)::INT"""

TRAINING_EXAMPLES_SQL = "WITH " + _CONTEXT + """,
last AS (SELECT app_id, max(date) AS last_date FROM ev GROUP BY app_id),
obs AS (
  SELECT c.*, l.last_date, unnest(generate_series(c.release_date, l.last_date, INTERVAL 7 DAY))::DATE AS obs
  FROM ctx c JOIN last l USING (app_id) WHERE c.release_date <= l.last_date
),
f AS (
  SELECT o.*,
    coalesce((SELECT coalesce(e.discount_pct, 0) FROM ev e WHERE e.app_id = o.app_id AND e.date <= o.obs
              ORDER BY e.date DESC, e.landed_at DESC, e.seq DESC LIMIT 1), 0) AS current_discount,
    (SELECT max(e.date) FROM ev e WHERE e.app_id = o.app_id AND e.date <= o.obs AND e.discount_pct > 0) AS last_pos
  FROM obs o
)
SELECT f.app_id, f.obs AS obs_date, sc.target_discount, sc.horizon_days,
       (f.obs - f.release_date)::INT AS days_since_release,
       coalesce((f.obs - f.last_pos), 9999)::INT AS days_since_last_discount,
       (f.last_pos IS NOT NULL)::INT AS ever_discounted, f.current_discount::INT AS current_discount,
       """ + _SALE_DAYS.replace("o.obs", "f.obs") + """ AS days_until_next_sale_window,
       f.cluster_id, f.review_score_pct, f.genre, f.publisher,
       (EXISTS (SELECT 1 FROM ev e WHERE e.app_id = f.app_id AND e.date BETWEEN f.obs AND f.obs + sc.horizon_days
                AND coalesce(e.discount_pct, 0) >= sc.target_discount))::INT AS label
FROM f, sc
WHERE f.obs <= f.last_date - sc.horizon_days
"""

SCORING_EXAMPLES_SQL = "WITH " + _CONTEXT + """,
as_of_day AS (SELECT max(date) AS obs FROM price_events),
f AS (
  SELECT c.*, a.obs,
    coalesce((SELECT coalesce(e.discount_pct, 0) FROM ev e WHERE e.app_id = c.app_id
              ORDER BY e.date DESC, e.landed_at DESC, e.seq DESC LIMIT 1), 0) AS current_discount,
    (SELECT max(e.date) FROM ev e WHERE e.app_id = c.app_id AND e.discount_pct > 0) AS last_pos
  FROM ctx c, as_of_day a
)
SELECT f.app_id, sc.target_discount, sc.horizon_days,
       (f.obs - f.release_date)::INT AS days_since_release,
       coalesce((f.obs - f.last_pos), 9999)::INT AS days_since_last_discount,
       (f.last_pos IS NOT NULL)::INT AS ever_discounted, f.current_discount::INT AS current_discount,
       """ + _SALE_DAYS.replace("o.obs", "f.obs") + """ AS days_until_next_sale_window,
       f.cluster_id, f.review_score_pct, f.genre, f.publisher
FROM f, sc
"""
