"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens import params

MICROS_PER_DAY = 86_400_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Release-date formats of the store, tried in this order; the first match wins.
RELEASE_DATE_FORMATS: tuple[str, ...] = ("d MMM, yyyy", "MMM d, yyyy", "d MMMM yyyy", "MMM yyyy", "yyyy")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """Timestamp of 00:00 UTC on date ``d``."""
    return F.timestamp_seconds(F.unix_date(col(d)).cast("long") * F.lit(86400))


def is_paid(is_free: Column | str = "is_free") -> Column:
    """A title is paid unless its free flag is true; a missing flag means paid."""
    return ~F.coalesce(col(is_free), F.lit(False))


def clip(x: Column | str, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping null (Spark's greatest/least would skip it)."""
    x = col(x)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(lo), F.least(F.lit(hi), x)))


def strip_blank(s: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only the space character)."""
    return F.regexp_replace(col(s), r"(?U)^\s+|\s+$", "")


def ascii_lower(s: Column | str) -> Column:
    """Fold ASCII A-Z to lower case and leave every other character as it is."""
    return F.translate(col(s), _UPPER, _LOWER)


def parse_release_date(raw: Column | str) -> Column:
    """Read the store's free-text release date; the first matching format wins, else null.

    Month names match in any case; a month-only date is the 1st, a year-only date 1 January.
    """
    text = F.regexp_replace(strip_blank(raw), r"(?U)\s+", " ")
    return F.coalesce(*[F.to_date(F.try_to_timestamp(text, F.lit(f))) for f in RELEASE_DATE_FORMATS])


def review_score_pct(positive: Column | str, count: Column | str) -> Column:
    """100 x positive / count rounded half-even to one decimal; null when count is 0."""
    count = col(count)
    return F.bround(F.lit(100.0) * col(positive) / F.nullif(count, F.lit(0)).cast("double"), 1)


def wilson_lower_bound(positive: Column | str, total: Column | str, z: float = params.WILSON_Z) -> Column:
    """Lower bound of the Wilson score interval of positive/total, clipped to [0, 1]; 0 when total is 0."""
    n = F.nullif(col(total).cast("double"), F.lit(0.0))
    p = col(positive).cast("double") / n
    z2 = z * z
    centre = p + F.lit(z2) / (F.lit(2.0) * n)
    margin = F.lit(z) * F.sqrt((p * (F.lit(1.0) - p) + F.lit(z2) / (F.lit(4.0) * n)) / n)
    bound = (centre - margin) / (F.lit(1.0) + F.lit(z2) / n)
    return clip(F.coalesce(bound, F.lit(0.0)), 0.0, 1.0)


def discount_ratio(current: Column | str, best: Column | str) -> Column:
    """Current discount as a share of the title's best, clipped to [0, 1]; 0 when the best is 0."""
    ratio = col(current).cast("double") / F.nullif(col(best).cast("double"), F.lit(0.0))
    return clip(F.coalesce(ratio, F.lit(0.0)), 0.0, 1.0)


def verdict(score: Column | str) -> Column:
    """Verdict text of a 0-100 deal score; null score gives null."""
    s = col(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= params.VERDICT_BUY_AT, F.lit(params.VERDICT_BUY))
        .when(s >= params.VERDICT_DECENT_AT, F.lit(params.VERDICT_DECENT))
        .otherwise(F.lit(params.VERDICT_WAIT))
    )


def _window_starts(d: Column, windows: Iterable[tuple[int, int, int]]) -> list[tuple[Column, int]]:
    year = F.year(d)
    return [
        (F.make_date(year + F.lit(dy), F.lit(m), F.lit(day)), length)
        for (m, day, length) in windows
        for dy in (-1, 0, 1)
    ]


def in_sale_window(d: Column | str, windows: Iterable[tuple[int, int, int]] = params.SALE_WINDOWS) -> Column:
    """True when date ``d`` lies inside a seasonal sale window of the previous, same or next year."""
    d = col(d)
    checks = [(d >= s) & (d <= F.date_add(s, length - 1)) for s, length in _window_starts(d, windows)]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def days_until_next_sale_window(
    d: Column | str, windows: Iterable[tuple[int, int, int]] = params.SALE_WINDOWS
) -> Column:
    """0 inside a sale window, else the days from ``d`` to the nearest later window start."""
    d = col(d)
    windows = tuple(windows)
    later = [F.when(s > d, F.datediff(s, d)) for s, _ in _window_starts(d, windows)]
    return F.when(in_sale_window(d, windows), F.lit(0)).otherwise(F.least(*later)).cast("int")


def first_or_null(arr: Column | str) -> Column:
    """First element of an array, null when the array is null or empty."""
    return F.try_element_at(col(arr), F.lit(1))
