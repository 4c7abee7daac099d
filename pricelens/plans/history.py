"""What price history tells about current prices, review scores, stored segments and store-wide sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens import params
from pricelens.functions.scalars import is_paid
from pricelens.operators.keyed import first_arrivals
from pricelens.operators.latest import arrival_order, latest
from pricelens.sources.tables import Tables


def compute_price_percentile(titles: DataFrame, price_events: DataFrame) -> DataFrame:
    """Per paid title with events: its latest price and how many of its prices are lower or equal.

    price_percentile counts equal prices half, so a title that always had one price gets 50.
    Missing prices count nowhere; when the latest one is missing, there is nothing to compare.
    """
    now = F.max_by(F.struct("price"), arrival_order()).over(Window.partitionBy("app_id"))["price"]
    compared = first_arrivals(price_events).join(titles.where(is_paid()).select("app_id"), "app_id", "left_semi").withColumn("now", now)
    counts = compared.groupBy("app_id").agg(
        F.first("now").alias("price"), F.count("price").alias("n_prices"),
        *[F.when(F.first("now").isNotNull(), F.count_if(condition)).alias(name)
          for name, condition in (("n_lower", F.col("price") < F.col("now")), ("n_equal", F.col("price") == F.col("now")))])
    return counts.withColumn("price_percentile", 100.0 * (F.col("n_lower") + F.col("n_equal") / 2) / F.col("n_prices"))


def title_price_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Where each title's current price sits within its own price history."""
    t = Tables(spark, root)
    return compute_price_percentile(t.titles, t.price_events)


def compute_segment_drift(segments: DataFrame, price_events: DataFrame) -> DataFrame:
    """Per segment and month: its titles, how many were on sale, and their mean deepest discount.

    A title counts from the month of its first event to that of its last. The discount in force
    on the 1st of a month belongs to that month too, however long ago it was set.
    """
    labelled = segments.where("cluster_id is not null").select("app_id", "cluster_id")
    month = F.trunc("date", "month")
    known = F.col("discount_pct").isNotNull()
    by_month = first_arrivals(price_events).groupBy("app_id", month.alias("month")).agg(
        F.max("discount_pct").alias("deepest"), F.max_by("discount_pct", F.when(known, arrival_order())).alias("last"),
        F.bool_or(known & (F.col("date") == month)).alias("set_on_first"))
    spans = by_month.groupBy("app_id").agg(F.min("month").alias("begin"), F.max("month").alias("end")).join(labelled, "app_id")
    months = spans.select("app_id", "cluster_id", F.explode(F.expr("sequence(begin, end, interval 1 month)")).alias("month"))
    earlier = Window.partitionBy("app_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    in_force = F.when(~F.coalesce("set_on_first", F.lit(False)), F.last("last", ignorenulls=True).over(earlier))
    deepest = months.join(by_month, ["app_id", "month"], "left").select("cluster_id", "month", F.greatest("deepest", in_force).alias("deepest"))
    on_sale = F.col("deepest") > 0
    return deepest.groupBy(F.col("cluster_id").cast("int").alias("cluster_id"), "month").agg(
        F.count("*").alias("n_titles"), F.count_if(on_sale).alias("n_on_sale"),
        (F.count_if(on_sale) / F.count("*")).alias("share_on_sale"), F.avg(F.when(on_sale, F.col("deepest"))).alias("mean_discount"))


def segment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monthly discount behaviour of the stored segments, to see when it changes."""
    t = Tables(spark, root)
    return compute_segment_drift(t.segment_labels, t.price_events)


def _editions(first_year: Column, last_year: Column, windows: Sequence[tuple[int, int, int]]) -> Column:
    """Array of (window_start, window_end) of all sale windows that begin in these years."""
    def of_year(year: Column) -> Column:
        starts = [(F.make_date(year, F.lit(month), F.lit(day)), length) for month, day, length in windows]
        return F.array(*[F.struct(start.alias("window_start"), F.date_add(start, length - 1).alias("window_end")) for start, length in starts])

    return F.flatten(F.transform(F.sequence(first_year, last_year), of_year))


def compute_sale_windows(titles: DataFrame, price_events: DataFrame,
                         windows: Sequence[tuple[int, int, int]] = params.SALE_WINDOWS) -> DataFrame:
    """Per edition of a store-wide sale: titles observed, titles on sale, their depth and new records.

    A title is observed unless its events all lie before the edition or all after it. Its depth is
    its largest discount within the edition; it sets a record when that exceeds every earlier one.
    ``windows`` must not overlap.
    """
    events = first_arrivals(price_events).join(titles.where(is_paid()).select("app_id"), "app_id", "left_semi")
    spans = events.groupBy("app_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    observed = spans.select("first", "last", F.explode(_editions(F.year("first") - 1, F.year("last"), windows)).alias("edition")).where(
        "edition.window_end >= first and edition.window_start <= last").groupBy("edition").agg(F.count("*").alias("n_titles"))

    # Every event belongs to the edition it lies in, or to the time before the next one.
    ahead = F.filter(_editions(F.year("date") - 1, F.year("date") + 1, windows), lambda e: e["window_end"] >= F.col("date"))
    within = F.col("date") >= F.col("edition.window_start")
    per_title = events.where("discount_pct is not null").withColumn("edition", F.array_min(ahead)).groupBy("app_id", "edition").agg(
        F.max(F.when(within & (F.col("discount_pct") > 0), F.col("discount_pct"))).alias("depth"),
        F.max(F.when(~within, F.col("discount_pct"))).alias("before"), F.max("discount_pct").alias("deepest"))
    earlier = Window.partitionBy("app_id").orderBy("edition").rowsBetween(Window.unboundedPreceding, -1)
    best = F.greatest("before", F.max("deepest").over(earlier))
    joined = per_title.withColumn("best", best).where("depth is not null").groupBy("edition").agg(
        F.count("*").alias("n_on_sale"), F.avg("depth").alias("mean_depth"),
        F.count_if(F.col("best").isNull() | (F.col("depth") > F.col("best"))).alias("n_new_best"))
    return observed.join(joined, "edition", "left").select(
        "edition.*", "n_titles", F.coalesce("n_on_sale", F.lit(0)).alias("n_on_sale"), "mean_depth",
        F.coalesce("n_new_best", F.lit(0)).alias("n_new_best"))


def sale_window_results(spark: SparkSession, root: str) -> DataFrame:
    """What came of each store-wide sale."""
    t = Tables(spark, root)
    return compute_sale_windows(t.titles, t.price_events)


def compute_review_trend(titles: DataFrame, price_events: DataFrame) -> DataFrame:
    """Per title with review snapshots: its latest score, the change since tracking began, and the yearly trend.

    The trend is the least-squares slope over the days of the snapshots; a single day has none.
    """
    score, day = F.col("review_score_snapshot"), F.unix_date("date").cast("double")
    slope = F.when(F.min(score) == F.max(score), 0.0).otherwise(F.regr_slope(score, day) * params.DAYS_PER_YEAR)
    trends = first_arrivals(price_events).where(score.isNotNull()).groupBy("app_id").agg(
        F.count("*").alias("n_snapshots"), latest(score).alias("latest_score"),
        F.when(F.min("date") < F.max("date"), slope).alias("trend_per_year"))
    change = F.col("latest_score") - F.col("review_score_pct")
    return titles.join(trends, "app_id").select("app_id", "n_snapshots", "latest_score", change.alias("change_since_tracking"), "trend_per_year")


def review_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether each title's review score is improving or declining."""
    t = Tables(spark, root)
    return compute_review_trend(t.titles, t.price_events)


# Reference SQL (DuckDB) for the results above, used to test them.
_KEYED = """
ev AS (
  SELECT * FROM price_events
  QUALIFY row_number() OVER (PARTITION BY app_id, date, source ORDER BY landed_at, seq) = 1
)"""

TITLE_PRICE_PERCENTILE_SQL = "WITH " + _KEYED + """,
cur AS (
  SELECT app_id, price FROM ev JOIN (SELECT app_id FROM titles WHERE NOT coalesce(is_free, false)) USING (app_id)
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY date DESC, landed_at DESC, seq DESC) = 1
)
SELECT c.app_id, any_value(c.price) AS price, count(ev.price) AS n_prices,
       CASE WHEN any_value(c.price) IS NOT NULL THEN count(*) FILTER (WHERE ev.price < c.price) END AS n_lower,
       CASE WHEN any_value(c.price) IS NOT NULL THEN count(*) FILTER (WHERE ev.price = c.price) END AS n_equal,
       100.0 * (n_lower + n_equal / 2) / n_prices AS price_percentile
FROM cur c JOIN ev ON ev.app_id = c.app_id GROUP BY c.app_id
"""

SEGMENT_DRIFT_SQL = "WITH " + _KEYED + """,
m AS (
  SELECT s.app_id, s.cluster_id, unnest(generate_series(date_trunc('month', min(e.date)), date_trunc('month', max(e.date)), INTERVAL 1 MONTH))::DATE AS month
  FROM segment_labels s JOIN ev e USING (app_id) WHERE s.cluster_id IS NOT NULL GROUP BY s.app_id, s.cluster_id
), d AS (
  SELECT m.*, greatest(
    (SELECT max(e.discount_pct) FROM ev e WHERE e.app_id = m.app_id AND date_trunc('month', e.date) = m.month),
    (SELECT e.discount_pct FROM ev e WHERE e.app_id = m.app_id AND e.date <= m.month AND e.discount_pct IS NOT NULL
     ORDER BY e.date DESC, e.landed_at DESC, e.seq DESC LIMIT 1)) AS deepest
  FROM m
)
SELECT cluster_id, month, count(*) AS n_titles, count(*) FILTER (WHERE deepest > 0) AS n_on_sale,
       n_on_sale / n_titles AS share_on_sale, avg(deepest) FILTER (WHERE deepest > 0) AS mean_discount
FROM d GROUP BY cluster_id, month
"""

SALE_WINDOW_RESULTS_SQL = "WITH " + _KEYED + """,
paid AS (SELECT ev.* FROM ev JOIN titles t USING (app_id) WHERE NOT coalesce(t.is_free, false)),
w AS (
  SELECT make_date(y::INT, m, d) AS window_start, make_date(y::INT, m, d) + (len - 1) AS window_end
  FROM (VALUES (1,20,17),(3,14,8),(6,26,15),(11,26,8),(12,19,15)) v(m, d, len), generate_series(1990, 2040) g(y)
), t AS (
  SELECT w.*, s.app_id,
    (SELECT max(discount_pct) FROM paid p WHERE p.app_id = s.app_id AND p.discount_pct > 0 AND p.date BETWEEN w.window_start AND w.window_end) AS depth,
    (SELECT max(discount_pct) FROM paid p WHERE p.app_id = s.app_id AND p.date < w.window_start) AS best
  FROM w JOIN (SELECT app_id, min(date) AS a, max(date) AS b FROM paid GROUP BY app_id) s ON s.a <= w.window_end AND s.b >= w.window_start
)
SELECT window_start, window_end, count(*) AS n_titles, count(depth) AS n_on_sale, avg(depth) AS mean_depth,
       count(*) FILTER (WHERE depth > coalesce(best, -1)) AS n_new_best
FROM t GROUP BY window_start, window_end
"""

REVIEW_SCORE_TREND_SQL = "WITH " + _KEYED + """
SELECT t.app_id, count(*) AS n_snapshots, arg_max(review_score_snapshot, (date, landed_at, seq)) AS latest_score,
       latest_score - any_value(t.review_score_pct) AS change_since_tracking,
       CASE WHEN count(DISTINCT date) > 1 THEN regr_slope(review_score_snapshot, date - DATE '2020-01-01') * 365.25 END AS trend_per_year
FROM ev JOIN titles t USING (app_id) WHERE review_score_snapshot IS NOT NULL GROUP BY t.app_id
"""
