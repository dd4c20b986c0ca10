"""Transparent rule ranker: traffic scale plus position decay, each normalised by its maximum.

The maxima are taken over the rows being scored. They are computed as scalar
subqueries (one small aggregate job each) and folded into the projection, so the
scored frame is never joined or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..params import RankParams

# Columns that can carry each signal, best first, with the value of a missing entry.
TRAFFIC_SIGNALS = (
    ("log_clicks_lookback", lambda c: c, 0.0),
    ("clicks", lambda c: F.log1p(F.greatest(c, F.lit(0.0))), 0.0),
)
DECAY_SIGNALS = (
    ("position_momentum_ratio", lambda c: c, 1.0),
    ("avg_position_lookback", lambda c: c / 100, 0.5),
    ("position", lambda c: c / 100, 0.5),
)
NO_TRAFFIC, NO_DECAY = 0.0, 0.5


def _signal(df: DataFrame, choices, absent: float) -> Column:
    """The first signal whose column ``df`` has; the constant ``absent`` when it has none."""
    for name, scale, missing in choices:
        if name in df.columns:
            return F.coalesce(scale(F.col(name).cast("double")), F.lit(missing))
    return F.lit(absent)


def _normalised(c: Column, peak: Column) -> Column:
    return F.when(peak > 0, c / peak).otherwise(c)


def heuristic_score(df: DataFrame, p: RankParams | None = None, name: str = "heuristic_score") -> DataFrame:
    """Append the rule score, from the best traffic and decay columns that ``df`` has."""
    p = p or RankParams()
    t = _signal(df, TRAFFIC_SIGNALS, NO_TRAFFIC)
    d = _signal(df, DECAY_SIGNALS, NO_DECAY)
    peaks = df.select(F.max(t).alias("t"), F.max(d).alias("d"))
    max_t = peaks.select("t").scalar()
    max_d = peaks.select("d").scalar()
    score = F.lit(p.traffic_weight) * _normalised(t, max_t) + F.lit(p.decay_weight) * _normalised(d, max_d)
    return df.withColumn(name, score)


def heuristic_score_by_cutoff(feats: DataFrame, p: RankParams | None = None) -> DataFrame:
    """Append deterioration_risk_score: the rule score with the maxima of each cutoff, to 4 decimals.

    The maxima are one row per cutoff, so that side is broadcast.
    """
    p = p or RankParams()
    t = F.coalesce(F.col("log_clicks_lookback"), F.lit(0.0))
    d = F.coalesce(F.col("position_momentum_ratio"), F.lit(1.0))
    peaks = feats.groupBy("cutoff_date").agg(F.max(t).alias("_mt"), F.max(d).alias("_md"))
    score = F.lit(p.traffic_weight) * _normalised(t, F.col("_mt")) + F.lit(p.decay_weight) * _normalised(d, F.col("_md"))
    return feats.join(F.broadcast(peaks), "cutoff_date") \
        .withColumn("deterioration_risk_score", round_half_up(score, 4)).drop("_mt", "_md")
