"""Price percentiles, trends, drift, sale results, verdicts, current titles and rejects against plain SQL."""

import pytest

from pricelens.plans import history, titles


def test_review_trend_example(spark):
    titles_ = spark.createDataFrame([(1, 79.0), (2, None), (3, 50.0)], "app_id long, review_score_pct double")
    rows = [(1, "2026-01-01", 80.0), (1, "2026-01-11", 81.0), (1, "2026-01-21", 82.0), (2, "2026-01-01", 64.1), (2, "2026-03-01", 64.1), (3, "2026-01-01", 51.0)]
    events = spark.createDataFrame([(i, a, d, s) for i, (a, d, s) in enumerate(rows)], "seq long, app_id long, date string, review_score_snapshot double").selectExpr(
        "seq", "app_id", "cast(date as date) date", "review_score_snapshot", "'daily_scrape' source", "timestamp'2026-02-01' landed_at")
    got = {r.app_id: r for r in history.compute_review_trend(titles_, events).collect()}
    assert (got[1].change_since_tracking, got[1].trend_per_year) == (3.0, pytest.approx(36.525))
    assert (got[2].change_since_tracking, got[2].trend_per_year) == (None, 0.0)
    assert (got[3].n_snapshots, got[3].trend_per_year) == (1, None)
