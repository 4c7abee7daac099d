"""Backtests of stored hit probabilities and deal scores against what happened after they were scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.scalars import is_paid, utc_date, verdict
from pricelens.operators.keyed import first_arrivals
from pricelens.operators.latest import latest_where
from pricelens.operators.metrics import binary_metrics
from pricelens.sources.tables import Tables


def compute_backtest(hit_scores: DataFrame, titles: DataFrame, price_events: DataFrame) -> DataFrame:
    """Per scenario: ranking and threshold metrics of the stored probabilities.

    A score scored on day s is a hit when a keyed event in [s, s + horizon] reaches the
    target; scores whose horizon ends after the latest price date are left out.
    """
    last_day = price_events.select(F.max("date")).scalar()
    scored = (
        hit_scores.where(F.col("probability").isNotNull())
        .join(titles.where(is_paid()).select("app_id"), "app_id", "left_semi")
        .select("app_id", "target_discount", "horizon_days", "probability", utc_date("last_updated").alias("s"))
        .where(F.date_add(F.col("s"), F.col("horizon_days")) <= last_day)
    )
    key = ["app_id", "target_discount", "horizon_days", "s"]
    ev = first_arrivals(price_events).select(
        F.col("app_id").alias("e_app"), F.col("date").alias("e_date"), F.col("discount_pct").alias("e_disc"))
    hits = scored.join(
        ev,
        (scored["app_id"] == ev["e_app"]) & (ev["e_date"] >= scored["s"])
        & (ev["e_date"] <= F.date_add(scored["s"], scored["horizon_days"]))
        & (ev["e_disc"] >= scored["target_discount"]),
        "left_semi",
    ).select(*key).distinct().withColumn("label", F.lit(1))
    labelled = scored.join(hits, key, "left").withColumn("label", F.coalesce("label", F.lit(0)))
    return binary_metrics(labelled, ["target_discount", "horizon_days"])


def hit_score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of the stored hit probabilities per scenario."""
    t = Tables(spark, root)
    return compute_backtest(t.hit_scores, t.titles, t.price_events)


def compute_verdict_backtest(deal_scores: DataFrame, titles: DataFrame, price_events: DataFrame, wait_days: int = 30) -> DataFrame:
    """Per verdict: how many titles became cheaper within ``wait_days`` of their score, and by how much.

    A title's saving is the drop from its price on the scoring day to the lowest one after it, in
    percent, 0 when it never got cheaper. Titles without a price before or after the scoring day
    are left out, and so are scores whose waiting time ends after the latest price date.
    """
    last_day = price_events.select(F.max("date")).scalar()
    scored = (
        deal_scores.where("composite_score is not null")
        .join(titles.where(is_paid()).select("app_id"), "app_id", "left_semi")
        .select("app_id", verdict("composite_score").alias("verdict"), utc_date("last_updated").alias("s"))
        .where(F.date_add("s", wait_days) <= last_day)
    )
    after = (F.col("date") > F.col("s")) & (F.col("date") <= F.date_add("s", wait_days))
    prices = first_arrivals(price_events).where("price is not null").join(scored, "app_id").groupBy("app_id", "verdict", "s").agg(
        latest_where(F.col("price"), F.col("date") <= F.col("s")).alias("price_then"), F.min(F.when(after, F.col("price"))).alias("lowest"))
    drop = F.greatest(F.lit(0.0), 100.0 * (F.col("price_then") - F.col("lowest")) / F.col("price_then"))
    return prices.where("price_then > 0 and lowest is not null").groupBy("verdict").agg(
        F.count("*").alias("n_titles"), F.count_if(F.col("lowest") < F.col("price_then")).alias("n_cheaper_later"),
        F.avg(drop).alias("mean_saving_pct"))


def deal_verdict_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What buyers would have saved by waiting a month, per verdict of the stored deal scores."""
    t = Tables(spark, root)
    return compute_verdict_backtest(t.deal_scores, t.titles, t.price_events)


DEAL_VERDICT_BACKTEST_SQL = """
WITH ev AS (
  SELECT * FROM price_events
  QUALIFY row_number() OVER (PARTITION BY app_id, date, source ORDER BY landed_at, seq) = 1
), s AS (
  SELECT DISTINCT d.app_id, (d.last_updated AT TIME ZONE 'UTC')::DATE AS day,
         CASE WHEN composite_score >= 65 THEN 'Buy now' WHEN composite_score >= 35 THEN 'Decent deal' ELSE 'Wait for a better price' END AS verdict
  FROM deal_scores d JOIN titles t USING (app_id)
  WHERE composite_score IS NOT NULL AND last_updated IS NOT NULL AND NOT coalesce(t.is_free, false)
), p AS (
  SELECT s.verdict,
    (SELECT price FROM ev WHERE ev.app_id = s.app_id AND date <= day AND price IS NOT NULL
     ORDER BY date DESC, landed_at DESC, seq DESC LIMIT 1) AS price_then,
    (SELECT min(price) FROM ev WHERE ev.app_id = s.app_id AND date > day AND date <= day + 30) AS lowest
  FROM s WHERE day + 30 <= (SELECT max(date) FROM price_events)
)
SELECT verdict, count(*) AS n_titles, count(*) FILTER (WHERE lowest < price_then) AS n_cheaper_later,
       avg(greatest(0, 100 * (price_then - lowest) / price_then)) AS mean_saving_pct
FROM p WHERE price_then > 0 AND lowest IS NOT NULL GROUP BY verdict
"""

HIT_SCORE_BACKTEST_SQL = """
WITH ev AS (
  SELECT * FROM price_events
  QUALIFY row_number() OVER (PARTITION BY app_id, date, source ORDER BY landed_at, seq) = 1
), sc AS (
  SELECT h.app_id, h.target_discount, h.horizon_days, h.probability AS p,
         (h.last_updated AT TIME ZONE 'UTC')::DATE AS s
  FROM hit_scores h JOIN titles t USING (app_id)
  WHERE h.probability IS NOT NULL AND NOT coalesce(t.is_free, false)
), lab AS (
  SELECT sc.*, (EXISTS (SELECT 1 FROM ev e WHERE e.app_id = sc.app_id AND e.date BETWEEN sc.s AND sc.s + sc.horizon_days
                        AND e.discount_pct >= sc.target_discount))::INT AS y
  FROM sc WHERE sc.s + sc.horizon_days <= (SELECT max(date) FROM price_events)
), pairs AS (
  SELECT a.target_discount, a.horizon_days,
         sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins, count(*) AS pn
  FROM lab a JOIN lab b ON a.target_discount = b.target_discount AND a.horizon_days = b.horizon_days
  WHERE a.y = 1 AND b.y = 0 GROUP BY 1, 2
), thr AS (
  SELECT DISTINCT target_discount, horizon_days, p FROM lab
), ap AS (
  SELECT t.target_discount, t.horizon_days,
         sum((SELECT count(*) FILTER (WHERE y = 1) FROM lab l WHERE l.target_discount = t.target_discount AND l.horizon_days = t.horizon_days AND l.p >= t.p)::DOUBLE
             / (SELECT count(*) FROM lab l WHERE l.target_discount = t.target_discount AND l.horizon_days = t.horizon_days AND l.p >= t.p)
             * (SELECT count(*) FILTER (WHERE y = 1) FROM lab l WHERE l.target_discount = t.target_discount AND l.horizon_days = t.horizon_days AND l.p = t.p)) AS s
  FROM thr t GROUP BY 1, 2
), m AS (
  SELECT target_discount, horizon_days, count(*) AS n, sum(y) AS positives,
         count(*) FILTER (WHERE y = 1 AND p >= 0.5) AS tp, count(*) FILTER (WHERE y = 0 AND p >= 0.5) AS fp
  FROM lab GROUP BY 1, 2
)
SELECT m.target_discount, m.horizon_days, m.n::BIGINT AS n, m.positives::BIGINT AS positives,
       pairs.wins / pairs.pn AS roc_auc,
       CASE WHEN m.positives > 0 THEN ap.s / m.positives END AS average_precision,
       coalesce(m.tp::DOUBLE / nullif(m.tp + m.fp, 0), 0) AS precision,
       coalesce(m.tp::DOUBLE / nullif(m.positives, 0), 0) AS recall,
       coalesce(2 * (m.tp::DOUBLE / nullif(m.tp + m.fp, 0)) * (m.tp::DOUBLE / nullif(m.positives, 0))
                / nullif(m.tp::DOUBLE / nullif(m.tp + m.fp, 0) + m.tp::DOUBLE / nullif(m.positives, 0), 0), 0) AS f1
FROM m LEFT JOIN pairs USING (target_discount, horizon_days) LEFT JOIN ap USING (target_discount, horizon_days)
"""
