"""Declared schemas of the stored tables; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DT, TS, B = T.DateType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TITLES = _schema(
    ("app_id", L), ("name", S), ("genre", S), ("publisher", S), ("release_date", DT),
    ("review_count", L), ("review_score_pct", D), ("first_tracked_date", DT), ("is_free", B),
)

PRICE_EVENTS = _schema(
    ("seq", L), ("app_id", L), ("date", DT), ("price", D), ("discount_pct", I),
    ("original_price", D), ("review_score_snapshot", D), ("source", S), ("landed_at", TS),
)

DETAIL_PAYLOADS = _schema(("fetch_id", L), ("app_id", L), ("fetched_at", TS), ("body", S))
REVIEW_PAYLOADS = _schema(("fetch_id", L), ("app_id", L), ("fetched_at", TS), ("body", S))
HISTORY_PAYLOADS = _schema(
    ("fetch_id", L), ("app_id", L), ("fetched_at", TS),
    ("lookup_body", S), ("history_body", S), ("low_body", S),
)
CATALOG_PAGES = _schema(("fetch_id", L), ("page", L), ("fetched_at", TS), ("body", S))

SEGMENT_LABELS = _schema(
    ("app_id", L), ("cluster_id", I), ("avg_discount_depth", D), ("discount_depth_std", D),
    ("discount_frequency_per_year", D), ("time_to_first_discount_days", D),
    ("discount_depth_trend", D), ("last_updated", TS),
)
HIT_SCORES = _schema(
    ("app_id", L), ("target_discount", I), ("horizon_days", I), ("probability", D),
    ("last_updated", TS),
)
DEAL_SCORES = _schema(
    ("app_id", L), ("composite_score", D), ("discount_ratio", D), ("hit_probability", D),
    ("review_confidence", D), ("last_updated", TS),
)
SEARCH_LOG = _schema(("request_id", L), ("requested_at", TS), ("q", S))

# Rows written by the ingest jobs before they are appended to price_events.
NEW_PRICE_EVENTS = _schema(
    ("app_id", L), ("date", DT), ("price", D), ("discount_pct", I), ("original_price", D),
    ("review_score_snapshot", D), ("source", S),
)

TABLES: dict[str, T.StructType] = {
    "titles": TITLES,
    "price_events": PRICE_EVENTS,
    "detail_payloads": DETAIL_PAYLOADS,
    "review_payloads": REVIEW_PAYLOADS,
    "history_payloads": HISTORY_PAYLOADS,
    "catalog_pages": CATALOG_PAGES,
    "segment_labels": SEGMENT_LABELS,
    "hit_scores": HIT_SCORES,
    "search_log": SEARCH_LOG,
}

# Keys each stored table is unique on.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "titles": ("app_id",),
    "price_events": ("app_id", "date", "source"),
    "segment_labels": ("app_id",),
    "hit_scores": ("app_id", "target_discount", "horizon_days"),
}

# Columns added after the first version of a table, with the value older rows take.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "titles": {"is_free": False},
}


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Bring ``df`` to ``schema``: add missing columns, cast, order, fill declared defaults.

    Columns of ``df`` not in the schema are dropped. A column with a default takes it
    where it is missing or null; every other value is left as it is. Applying it twice
    gives the same result as applying it once.
    """
    defaults = defaults or {}
    have = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType) if field.name in have else F.lit(None).cast(field.dataType)
        if field.name in defaults:
            col = F.coalesce(col, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(col.alias(field.name))
    return df.select(*cols)
