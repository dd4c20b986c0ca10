"""Eligibility and deterioration label per page snapshot, with population diagnostics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..params import LabelParams
from .windows import SNAPSHOT_COLUMNS


# Columns that can tell the days of history and of future coverage, best first.
HISTORY = ("active_days", "lookback_active_days", "history_days", "lookback_days")
COVERAGE = ("future_active_days", "future_coverage_days", "future_days")


def _enough_days(names: Sequence[str], least: int, columns: Sequence[str]) -> Column:
    """Whether the first of the columns that is there has enough days; true if there is none."""
    found = next((c for c in names if c in columns), None)
    return F.coalesce(F.col(found), F.lit(0)) >= least if found else F.lit(True)


def traffic_ok(p: LabelParams) -> Column:
    return (F.coalesce(F.col("impressions"), F.lit(0)) >= p.min_impressions) & \
        (F.coalesce(F.col("clicks"), F.lit(0)) >= p.min_clicks)


def history_ok(p: LabelParams, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> Column:
    return _enough_days(HISTORY, p.min_active_days, columns)


def future_coverage_ok(p: LabelParams, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> Column:
    return _enough_days(COVERAGE, p.min_future_active_days, columns)


def future_observed(columns: Sequence[str] = SNAPSHOT_COLUMNS) -> Column:
    """Whether any outcome is known; true if there is no column for one."""
    found = [F.col(c).isNotNull() for c in ("future_clicks", "future_position") if c in columns]
    return reduce(or_, found) if found else F.lit(True)


def eligibility(p: LabelParams, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> Column:
    return traffic_ok(p) & history_ok(p, columns) & future_coverage_ok(p, columns) & future_observed(columns)


def click_drop(p: LabelParams, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> Column:
    """Whether clicks fell; without future clicks a stored downward trend stands in for them."""
    if "future_clicks" in columns:
        base = F.greatest(F.coalesce(F.col("clicks"), F.lit(0)), F.lit(1)).cast("double")
        return (F.coalesce(F.col("future_clicks"), F.lit(0)).cast("double") - base) / base <= F.lit(-float(p.click_drop))
    if "trend_direction" in columns:
        return F.coalesce(F.lower(F.trim("trend_direction")) == "down", F.lit(False))
    return F.lit(False)


def position_drop(p: LabelParams, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> Column:
    """Whether the position got worse; never where one of both is unknown."""
    if not {"position", "future_position"} <= set(columns):
        return F.lit(False)
    return F.coalesce((F.col("future_position") - F.col("position")) >= F.lit(float(p.position_drop)), F.lit(False))


def label_columns(p: LabelParams | None = None, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> list[Column]:
    """is_eligible and is_declining_label over rows that have the given columns.

    A condition without any of its columns holds, and an outcome without its columns does not occur.
    """
    p = p or LabelParams()
    elig = eligibility(p, columns)
    declining = click_drop(p, columns) | position_drop(p, columns)
    label = F.when(elig, F.when(declining, F.lit(1)).otherwise(F.lit(0))).cast("int")
    return [elig.alias("is_eligible"), label.alias("is_declining_label")]


def labels(snapshots: DataFrame, p: LabelParams | None = None,
           keys=("client_id", "content_id", "cutoff_date")) -> DataFrame:
    return snapshots.select(*keys, *label_columns(p, snapshots.columns))


def with_labels(snapshots: DataFrame, p: LabelParams | None = None) -> DataFrame:
    return snapshots.select("*", *label_columns(p, snapshots.columns))


def label_diagnostics(labelled: DataFrame) -> DataFrame:
    """One-row population summary of a labelled frame."""
    agg = labelled.agg(
        F.count(F.lit(1)).alias("total_population"),
        F.count(F.when(F.col("is_eligible"), 1)).alias("eligible_population"),
        F.count(F.when(F.col("is_declining_label") == 1, 1)).alias("positive_count"),
        F.count(F.when(F.col("is_declining_label") == 0, 1)).alias("negative_count"),
    )
    return agg.select(
        "total_population", "eligible_population",
        (F.col("total_population") - F.col("eligible_population")).alias("excluded_population"),
        "positive_count", "negative_count",
        round_half_up(F.col("positive_count") / F.greatest(F.col("eligible_population"), F.lit(1)), 4)
        .alias("positive_rate"),
    )


def exclusion_breakdown(snapshots: DataFrame, p: LabelParams | None = None) -> DataFrame:
    """Per-reason counts of failing snapshots (reasons overlap), always five rows."""
    p = p or LabelParams()
    counts = snapshots.agg(
        F.count(F.when(~traffic_ok(p), 1)).alias("traffic"),
        F.count(F.when(~history_ok(p, snapshots.columns), 1)).alias("history"),
        F.count(F.when(~future_coverage_ok(p, snapshots.columns), 1)).alias("future"),
    )
    return counts.select(F.inline(F.array(
        F.struct(F.lit("insufficient_traffic").alias("reason"), F.col("traffic").alias("excluded_count")),
        F.struct(F.lit("insufficient_history").alias("reason"), F.col("history").alias("excluded_count")),
        F.struct(F.lit("sparse_history").alias("reason"), F.col("history").alias("excluded_count")),
        F.struct(F.lit("insufficient_future_coverage").alias("reason"), F.col("future").alias("excluded_count")),
        F.struct(F.lit("missing_future_coverage").alias("reason"), F.col("future").alias("excluded_count")),
    )))


def rate_by_group(labelled: DataFrame, group_col: str, out_name: str) -> DataFrame:
    """Snapshots, eligible, positives, negatives and positive rate per group."""
    g = labelled.groupBy(F.col(group_col).alias(out_name)).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("is_eligible"), 1)).alias("eligible"),
        F.count(F.when(F.col("is_declining_label") == 1, 1)).alias("positives"),
        F.count(F.when(F.col("is_declining_label") == 0, 1)).alias("negatives"),
    )
    return g.withColumn("positive_rate",
                        round_half_up(F.col("positives") / F.greatest(F.col("eligible"), F.lit(1)), 4))
