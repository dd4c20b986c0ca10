"""Ten leakage-safe numeric features per page snapshot.

Each feature is a scalar expression over one snapshot row, so the whole table is
a single projection fused into the aggregate's output stage. Missing-value rules:
traffic counts are already zero-filled by the windows; position keeps null (null
is not a rank) and is paired with an availability flag; every other feature is
finite and never null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_count, clip, finite_or_null
from .windows import SNAPSHOT_COLUMNS

FEATURE_NAMES = (
    "log_clicks_lookback",
    "log_impressions_lookback",
    "observed_ctr",
    "position_available",
    "avg_position_lookback",
    "traffic_velocity_ratio",
    "position_momentum_ratio",
    "impression_volatility",
    "active_day_ratio",
    "ga4_available_indicator",
)

# The only feature allowed to stay null.
NULLABLE_FEATURES = ("avg_position_lookback",)


def log_count(c: Column) -> Column:
    """ln(1 + max(c, 0)) with missing as 0."""
    return F.log1p(clean_count(c).cast("double"))


def observed_ctr(clicks: Column, impressions: Column) -> Column:
    """clicks / impressions clipped to [0, 1]; 0 when impressions <= 0 or missing."""
    ratio = F.try_divide(clean_count(clicks).cast("double"), impressions.cast("double"))
    return F.when(F.coalesce(impressions, F.lit(0)) > 0, F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))) \
        .otherwise(F.lit(0.0))


def traffic_velocity(recent: Column, baseline: Column) -> Column:
    """recent / max(baseline, 1), clipped to [0, 10]."""
    r = clean_count(recent).cast("double")
    b = F.greatest(clean_count(baseline).cast("double"), F.lit(1.0))
    return F.least(F.greatest(r / b, F.lit(0.0)), F.lit(10.0))


def position_momentum(recent: Column, baseline: Column) -> Column:
    """max(recent,1) / max(baseline,1) clipped to [0.1, 10] when both observed, else 1."""
    ratio = F.greatest(recent, F.lit(1.0)) / F.greatest(baseline, F.lit(1.0))
    return F.when(recent.isNotNull() & baseline.isNotNull(),
                  F.least(F.greatest(ratio, F.lit(0.1)), F.lit(10.0))).otherwise(F.lit(1.0))


def impression_volatility(std: Column, mean: Column) -> Column:
    """max(std, 0) / (max(mean, 0) + 1) clipped to [0, 5]; missing parts count as 0."""
    s = F.greatest(F.coalesce(std, F.lit(0.0)), F.lit(0.0))
    m = F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0))
    return F.least(F.greatest(s / (m + F.lit(1.0)), F.lit(0.0)), F.lit(5.0))


def active_day_ratio(active_days: Column, lookback_days: int = 28) -> Column:
    return F.least(F.greatest(F.coalesce(active_days, F.lit(0)).cast("double") / F.lit(float(lookback_days)),
                              F.lit(0.0)), F.lit(1.0))


def analytics_available(columns: Sequence[str]) -> Column:
    """Whether the page has analytics: by its flag, else by any page views; true if neither column is there."""
    if "ga4_data_available" in columns:
        return F.coalesce(F.col("ga4_data_available"), F.lit(False))
    return F.col("ga4_pageviews").isNotNull() if "ga4_pageviews" in columns else F.lit(True)


def feature_columns(lookback_days: int = 28, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> list[Column]:
    """The ten features as expressions over rows that have the given columns of window snapshots.

    A feature whose source columns are not there takes its neutral value.
    """
    def having(sources: Sequence[str], feature: Callable[..., Column], neutral: float) -> Column:
        return feature(*map(F.col, sources)) if set(sources) <= set(columns) else F.lit(neutral)

    place = next((c for c in ("position", "gsc_avg_position") if c in columns), None)
    pos = F.col(place) if place else F.lit(None).cast("double")
    mean = "daily_impressions_mean" if "daily_impressions_mean" in columns else "impressions"
    exprs = {
        "log_clicks_lookback": log_count(F.col("clicks")),
        "log_impressions_lookback": log_count(F.col("impressions")),
        "observed_ctr": observed_ctr(F.col("clicks"), F.col("impressions")),
        "position_available": pos.isNotNull().cast("double"),
        "avg_position_lookback": clip(pos, 1.0, 100.0),
        "traffic_velocity_ratio": having(("recent_clicks", "baseline_clicks"), traffic_velocity, 1.0),
        "position_momentum_ratio": having(("recent_position", "baseline_position"), position_momentum, 1.0),
        "impression_volatility": having(("daily_impressions_std", mean), impression_volatility, 0.1),
        "active_day_ratio": having(("active_days",), lambda days: active_day_ratio(days, lookback_days), 1.0),
        "ga4_available_indicator": analytics_available(columns).cast("double"),
    }
    out = []
    for name in FEATURE_NAMES:
        e = finite_or_null(exprs[name].cast("double"))
        if name not in NULLABLE_FEATURES:
            e = F.coalesce(e, F.lit(0.0))
        out.append(e.alias(name))
    return out


def feature_table(snapshots: DataFrame, keys=("client_id", "content_id", "cutoff_date"),
                  lookback_days: int = 28) -> DataFrame:
    """Snapshot key plus the ten features; future and label columns are never carried."""
    return snapshots.select(*keys, *feature_columns(lookback_days, snapshots.columns))


def with_features(snapshots: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Snapshot rows with the ten features appended (for joint use with labels)."""
    return snapshots.select("*", *feature_columns(lookback_days, snapshots.columns))
