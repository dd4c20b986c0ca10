"""Evidence codes and the prioritised refresh-review queue.

The queue is a top-k: ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject,
which keeps only n rows per task before a single merge, so the ranked rows are
the only data that ever meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up

# Evidence codes in the order they are listed on a snapshot.
EVIDENCE_CODES = (
    "HIGH_RECENT_DECLINE",
    "RECENT_RECOVERY",
    "STRONG_HISTORICAL_TRAFFIC",
    "LOW_VOLUME_LOW_CONFIDENCE",
    "HIGH_IMPRESSION_EXPOSURE",
    "POSITION_DRIFT",
    "HIGH_VOLATILITY",
)
NO_EVIDENCE = "MONITOR"

# Actions a queue row may carry.
ALLOWED_ACTIONS = ("REVIEW", "REFRESH_REVIEW", "MONITOR", "INVESTIGATE", "RECOVERY_REVIEW")


def evidence_codes() -> Column:
    """';'-joined evidence codes of a feature row, or MONITOR when none applies."""
    velocity = F.coalesce(F.col("traffic_velocity_ratio"), F.lit(1.0))
    clicks = F.coalesce(F.col("log_clicks_lookback"), F.lit(0.0))
    impressions = F.coalesce(F.col("log_impressions_lookback"), F.lit(0.0))
    momentum = F.coalesce(F.col("position_momentum_ratio"), F.lit(1.0))
    volatility = F.coalesce(F.col("impression_volatility"), F.lit(0.0))
    codes = F.array_compact(F.array(
        F.when(velocity < 0.8, F.lit("HIGH_RECENT_DECLINE")).when(velocity > 1.2, F.lit("RECENT_RECOVERY")),
        F.when(clicks > 4, F.lit("STRONG_HISTORICAL_TRAFFIC")).when(clicks < 1, F.lit("LOW_VOLUME_LOW_CONFIDENCE")),
        F.when(impressions > 6, F.lit("HIGH_IMPRESSION_EXPOSURE")),
        F.when(momentum > 1.15, F.lit("POSITION_DRIFT")),
        F.when(volatility > 0.5, F.lit("HIGH_VOLATILITY")),
    ))
    return F.when(F.size(codes) > 0, F.array_join(codes, ";")).otherwise(F.lit(NO_EVIDENCE))


def action_for_rank(rank: Column) -> Column:
    return (F.when(rank <= 20, F.lit("REFRESH_REVIEW"))
            .when(rank <= 40, F.lit("INVESTIGATE"))
            .otherwise(F.lit("MONITOR")))


def public_page_id(rank: Column) -> Column:
    return F.format_string("page_%06d", rank)


def build_queue(
    scored: DataFrame,
    score_col: str,
    tie_break: Sequence[str],
    private_cols: dict[str, str],
    size: int = 50,
) -> DataFrame:
    """Top ``size`` rows by rounded score (ties by ``tie_break`` ascending), ranked 1..n.

    ``private_cols`` maps output names to source columns that keep the true key.
    """
    risk = round_half_up(F.col(score_col), 4)
    ranked_input = scored.select(
        risk.alias("deterioration_risk_score"),
        evidence_codes().alias("observable_evidence_codes"),
        *[F.col(src).alias(dst) for dst, src in private_cols.items()],
    )
    order = [F.col("deterioration_risk_score").desc()] + [F.col(c).asc() for c in tie_break]
    top = ranked_input.orderBy(*order).limit(size)
    # At most ``size`` rows remain, so an unpartitioned window is bounded here.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    ranked = top.withColumn("queue_priority_rank", rank)
    return ranked.select(
        "queue_priority_rank",
        public_page_id(F.col("queue_priority_rank")).alias("content_id"),
        "deterioration_risk_score",
        action_for_rank(F.col("queue_priority_rank")).alias("recommended_action"),
        "observable_evidence_codes",
        *private_cols.keys(),
    )


def action_vocabulary_check(queue: DataFrame, allowed: Sequence[str] = ALLOWED_ACTIONS) -> DataFrame:
    return queue.groupBy("recommended_action").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "allowed", F.coalesce(F.col("recommended_action").isin(list(allowed)), F.lit(False)))
