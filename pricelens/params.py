"""Parameters shared by the jobs. Every job also accepts them as arguments."""

from __future__ import annotations

# Scenarios scored by the hit model: (target discount %, horizon in days).
SCENARIOS: tuple[tuple[int, int], ...] = ((50, 30), (30, 14), (70, 60))

# The scenario the deal score reads its probability from.
CANONICAL_SCENARIO: tuple[int, int] = (50, 30)

# Seasonal store-wide sale windows: (month, day of first sale day, length in days).
SALE_WINDOWS: tuple[tuple[int, int, int], ...] = (
    (1, 20, 17),
    (3, 14, 8),
    (6, 26, 15),
    (11, 26, 8),
    (12, 19, 15),
)

# Deal score weights: discount vs own best, hit probability, review confidence.
DEAL_WEIGHTS: dict[str, float] = {
    "discount_ratio": 0.40,
    "hit_probability": 0.35,
    "review_confidence": 0.25,
}

# Labels shown next to each deal-score contribution.
DEAL_COMPONENT_LABELS: dict[str, str] = {
    "discount_ratio": "Discount depth vs. own history",
    "hit_probability": "Hit odds",
    "review_confidence": "Review confidence",
}

WILSON_Z = 1.96

# Verdict bands on the 0-100 deal score.
VERDICT_BUY_AT = 65.0
VERDICT_DECENT_AT = 35.0
VERDICT_BUY = "Buy now"
VERDICT_DECENT = "Decent deal"
VERDICT_WAIT = "Wait for a better price"

# Discount features.
MIN_DISCOUNT_EVENTS = 3
MAX_ABS_TREND_PCT_PER_YEAR = 100.0
DAYS_PER_YEAR = 365.25
MIN_SPAN_DAYS = 30.0
DAYS_PER_MONTH = 30.44

# Point-in-time examples.
OBSERVATION_STEP_DAYS = 7
NEVER_DISCOUNTED_DAYS = 9999
UNCLUSTERED = -1

# Segmentation.
K_RANGE: tuple[int, ...] = tuple(range(2, 11))
MIN_SEGMENT_SIZE = 10
KMEANS_RESTARTS = 10
SEED = 42

FEATURE_COLUMNS: tuple[str, ...] = (
    "avg_discount_depth",
    "discount_depth_std",
    "discount_frequency_per_year",
    "time_to_first_discount_days",
    "discount_depth_trend",
)

# Hit model.
TOP_PUBLISHERS = 20
TEST_FRACTION = 0.2
DECISION_THRESHOLD = 0.5

# Discovery.
MIN_REVIEWS = 250
MIN_AGE_MONTHS = 6
TARGET_TRACKED_COUNT = 1500
CANDIDATE_POOL_MULTIPLIER = 2.0

# Reports.
LIST_LIMIT = 5
STALE_AFTER_DAYS = 14
SEARCH_MIN_LENGTH = 2
SEARCH_LIMIT = 20

SOURCE_DAILY = "daily_scrape"
SOURCE_HISTORY = "itad_history"
