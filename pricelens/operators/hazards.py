"""Cox model of the time until something happens, for subjects spread over a cluster.

The partial likelihood compares each event with all subjects still waiting then. Those risk sets
are running sums over time, so one aggregate by time gives every gradient term, and weighting each
subject with the hazard it has met gives the second derivatives as an aggregate over categories.
Times are whole days: what reaches the driver grows with the calendar, not with the subjects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 50
TOLERANCE = 1e-10


@dataclass
class Covariates:
    """One numeric column, and text columns of which every value has its own 0/1 covariate."""

    numeric: str
    levels: dict[str, list[str]]

    @property
    def names(self) -> list[tuple[str, str | None]]:
        return [(self.numeric, None), *((column, value) for column, values in self.levels.items() for value in values)]

    @property
    def starts(self) -> list[int]:
        """Place of each category's first covariate."""
        return np.cumsum([1, *[len(values) for values in self.levels.values()]])[:-1].tolist()

    def risk(self, coefficients: np.ndarray) -> Column:
        """exp of the subject's covariates times ``coefficients``, which has one row per run."""
        def pick(first: int, values: int, at: Column) -> Column:
            rows = [F.array(*[F.lit(float(b)) for b in run[first:first + values]]) for run in coefficients]
            return F.get(F.get(F.array(*rows), F.col("run")), at)

        total, first = F.col(self.numeric) * pick(0, 1, F.lit(0)), 1
        for column, values in self.levels.items():
            total = total + pick(first, len(values), F.col(f"{column}_at"))
            first += len(values)
        return F.exp(total)


def fit(subjects: DataFrame, numeric: str, categories: Sequence[str], runs: int, penalty: float = 1.0) -> tuple[list, np.ndarray]:
    """Covariate names and, per run, the coefficients of the most likely Cox model.

    ``subjects`` has run (0 to ``runs`` - 1), time (whole days), reached (false: still waiting when
    last seen, at risk up to and including that day), ``numeric`` and ``categories`` without nulls.
    Ties follow Breslow. ``penalty`` / 2 times the squared coefficients is taken from the log
    likelihood, so that every value of a category can have a coefficient of its own. Without
    subjects there are no covariates but ``numeric``, whose coefficient is 0.
    """
    levels = {c: sorted(r[0] for r in subjects.select(c).distinct().collect()) for c in categories}
    covariates = Covariates(numeric, levels)
    coded = subjects.select("run", "time", "reached", F.col(numeric).cast("double").alias(numeric), *[
        (F.array_position(F.array(*map(F.lit, levels[c])) if levels[c] else F.array().cast("array<string>"), F.col(c)) - 1)
        .cast("int").alias(f"{c}_at") for c in categories]).persist()
    try:
        return covariates.names, _newton(coded, covariates, runs, penalty)
    finally:
        coded.unpersist()


def _newton(coded: DataFrame, covariates: Covariates, runs: int, penalty: float) -> np.ndarray:
    size = len(covariates.names)
    observed = _by_time(coded.where("reached"), covariates, F.lit(1.0))
    best, step, likelihood = np.zeros((runs, size)), np.zeros((runs, size)), np.full(runs, -np.inf)
    for _ in range(STEPS):
        risk = covariates.risk(best + step)
        waiting = _by_time(coded, covariates, risk)
        parts = [_Part(observed.get(run), waiting.get(run), (best + step)[run], penalty) for run in range(runs)]
        now = np.array([part.likelihood for part in parts])
        if (now < likelihood - 1e-9 * np.abs(now)).any():
            step = step / 2
            continue
        best, likelihood = best + step, now
        products = _weighted_products(coded, covariates, risk, parts)
        step = np.array([np.linalg.solve(products[run] - part.explained + penalty * np.eye(size), part.gradient)
                         for run, part in enumerate(parts)])
        if np.abs(step).max() < TOLERANCE:
            return best + step
    raise RuntimeError(f"the coefficients did not settle within {STEPS} steps")


def _by_time(coded: DataFrame, covariates: Covariates, weight: Column) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per run, its times, latest first, and the sums there of ``weight`` alone and times each covariate."""
    at = [f"{column}_at" for column in covariates.levels]
    weighed = coded.select("run", "time", *at, weight.alias("w"), (weight * F.col(covariates.numeric)).alias("wz"))
    keys = [F.col("run"), F.col("time")]
    sums = weighed.groupingSets([keys, *[[*keys, F.col(c)] for c in at]], *keys, *map(F.col, at)).agg(
        F.sum("w").alias("w"), F.sum("wz").alias("wz")).toPandas()
    out = {}
    for run, rows in sums.groupby("run"):
        times = np.sort(rows["time"].unique())[::-1]
        row = np.searchsorted(-times, -rows["time"].to_numpy())
        table = np.zeros((len(times), 1 + len(covariates.names)))
        whole = rows[at].isna().all(axis=1).to_numpy()
        table[row[whole], :2] = rows.loc[whole, ["w", "wz"]]
        for column, first in zip(at, covariates.starts):
            level = rows[column].notna().to_numpy()
            table[row[level], 1 + first + rows.loc[level, column].to_numpy(int)] = rows.loc[level, "w"]
        out[int(run)] = times, table
    return out


class _Part:
    """Likelihood and derivatives of one run at given coefficients."""

    def __init__(self, observed: tuple | None, waiting: tuple | None, at: np.ndarray, penalty: float):
        self.likelihood, self.gradient = -penalty / 2 * float(at @ at), -penalty * at
        self.explained = np.zeros((len(at), len(at)))
        self.met: list[tuple[int, float]] = []  # the hazard met by those who wait until a time
        if observed is None:
            return
        event_times, seen = observed
        times, at_risk = waiting[0], waiting[1].cumsum(axis=0)
        where = np.searchsorted(-times, -event_times)  # whoever has an event waits until then
        events, total, means = seen[:, 0], at_risk[where, 0], at_risk[where, 1:] / at_risk[where, :1]
        self.likelihood += float(seen[:, 1:].sum(axis=0) @ at - events @ np.log(total))
        self.gradient = self.gradient + seen[:, 1:].sum(axis=0) - events @ means
        self.explained = (means * events[:, None]).T @ means
        hazard = np.append(0.0, np.cumsum((events / total)[::-1]))
        self.met = list(zip(times.tolist(), hazard[np.searchsorted(event_times[::-1], times, "right")].tolist()))


def _weighted_products(coded: DataFrame, covariates: Covariates, risk: Column, parts: list[_Part]) -> np.ndarray:
    """Per run, the sum over subjects of their covariates' products times the hazard each has met."""
    met = coded.sparkSession.createDataFrame(
        [(run, time, hazard) for run, part in enumerate(parts) for time, hazard in part.met], "run int, time int, hazard double")
    at = [f"{column}_at" for column in covariates.levels]
    weight, z = F.col("hazard") * risk, F.col(covariates.numeric)
    cells = coded.join(F.broadcast(met), ["run", "time"]).groupBy("run", *at).agg(
        F.sum(weight).alias("w"), F.sum(weight * z).alias("wz"), F.sum(weight * z * z).alias("wzz")).collect()
    size = len(covariates.names)
    out = np.zeros((len(parts), size, size))
    for cell in cells:
        own = [first + cell[column] for first, column in zip(covariates.starts, at)]
        matrix = out[cell["run"]]
        matrix[0, 0] += cell["wzz"]
        matrix[0, own] += cell["wz"]
        matrix[own, 0] += cell["wz"]
        matrix[np.ix_(own, own)] += cell["w"]
    return out
