"""The time-to-discount model against a direct maximiser of the penalised partial likelihood."""

import datetime as dt
import random

import numpy as np
import pytest

from pricelens import schemas
from pricelens.operators import hazards
from pricelens.plans import timing


def _maximise(x, time, reached):
    """Newton steps on the likelihood as it is written: every event against everyone waiting then."""
    b = np.zeros(x.shape[1])
    for _ in range(60):
        gradient, curvature = -b, np.eye(len(b))
        risk = np.exp(x @ b)
        for i in np.flatnonzero(reached):
            at_risk = time >= time[i]
            share = risk[at_risk] / risk[at_risk].sum()
            mean = share @ x[at_risk]
            gradient = gradient + x[i] - mean
            curvature += (x[at_risk] * share[:, None]).T @ x[at_risk] - np.outer(mean, mean)
        b = b + np.linalg.solve(curvature, gradient)
    return b


@pytest.mark.parametrize("strength", [0.5, 4.0])
def test_coefficients_equal_a_direct_maximiser(spark, strength):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        genre, publisher, score = rng.choice("abc"), rng.choice("xy"), rng.gauss(0, 1)
        wait = int(rng.expovariate(0.1 * np.exp(strength * (score + (genre == "a")))))  # many ties
        rows.append((i % 2, min(wait, 12), wait <= 12 and i % 7 > 0, score, genre, publisher))
    table = spark.createDataFrame(rows, "run int, time int, reached boolean, score double, genre string, publisher string")
    names, got = hazards.fit(table, "score", ["genre", "publisher"], 3)
    assert names == [("score", None), *(("genre", g) for g in "abc"), ("publisher", "x"), ("publisher", "y")]
    for run in range(2):
        mine = [r for r in rows if r[0] == run]
        x = np.array([[r[3], *[r[4] == g for g in "abc"], *[r[5] == p for p in "xy"]] for r in mine], float)
        want = _maximise(x, np.array([r[1] for r in mine]), np.array([r[2] for r in mine]))
        assert np.allclose(got[run], want, atol=1e-7)
    assert not got[2].any()  # a run without subjects


def test_waiting_times(spark):
    day = dt.date(2026, 1, 1)
    titles = [(1, day, None), (2, day, True), (3, None, False), (4, day, False), (5, day, False)]
    events = [(1, -3, 90), (1, 4, 30), (1, 9, 55), (1, 9, None), (1, 20, 0), (2, 5, 80), (3, 5, 80), (4, -1, 50), (5, 0, 75)]
    title_rows = [tuple({"app_id": a, "release_date": r, "is_free": f}.get(c) for c in schemas.TITLES.fieldNames()) for a, r, f in titles]
    event_rows = [tuple({"seq": i, "app_id": a, "date": day + dt.timedelta(days=d), "discount_pct": p, "source": f"s{i}",
                         "landed_at": dt.datetime(2026, 5, 1)}.get(c) for c in schemas.PRICE_EVENTS.fieldNames())
                  for i, (a, d, p) in enumerate(events)]
    waits = timing.time_to_discount(spark.createDataFrame(title_rows, schemas.TITLES), spark.createDataFrame(event_rows, schemas.PRICE_EVENTS))
    assert sorted(map(tuple, waits.collect())) == [
        (1, 0, 4, True), (1, 1, 9, True), (1, 2, 20, False), (5, 0, 0, True), (5, 1, 0, True), (5, 2, 0, True)]


def test_every_subject_attribute_has_a_ratio(spark, odd):
    rows = timing.discount_timing_model(spark, odd).collect()
    assert len({(r.target_discount, r.covariate) for r in rows}) == len(rows)
    assert {r.target_discount for r in rows} == {30, 50, 70} and all(r.hazard_ratio > 0 for r in rows)
    reached = [next(r.n_reached for r in rows if r.target_discount == t) for t in (30, 50, 70)]
    assert reached == sorted(reached, reverse=True) and reached[0] <= rows[0].n_titles


def test_no_titles_no_ratios(spark):
    empty = timing.compute_discount_timing(spark.createDataFrame([], schemas.TITLES), spark.createDataFrame([], schemas.PRICE_EVENTS))
    assert empty.count() == 0
