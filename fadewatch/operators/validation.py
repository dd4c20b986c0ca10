"""Row validation of the raw daily fact.

A row is rejected when a rule fails; comparisons with a null never fail, and
nulls alone never reject a row. Reasons are listed in rule order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import GRAIN

# Validation rules in the order reasons are listed.
RULES = ("negative_clicks", "negative_impressions", "clicks_over_impressions", "month_mismatch")

# Rows equal on these columns are exact copies of each other.
ROW_IDENTITY = (*GRAIN, "loaded_at")


def rule_checks() -> dict[str, Column]:
    clicks, imps = F.col("gsc_clicks"), F.col("gsc_impressions")
    month_ok = F.col("month") == F.date_format(F.col("report_date"), "yyyy-MM")
    return {
        "negative_clicks": F.coalesce(clicks < 0, F.lit(False)),
        "negative_impressions": F.coalesce(imps < 0, F.lit(False)),
        "clicks_over_impressions": F.coalesce(clicks > imps, F.lit(False)),
        "month_mismatch": ~F.coalesce(month_ok, F.lit(False)),
    }


def reasons() -> Column:
    """';'-joined names of every failed rule; empty string when the row is valid."""
    checks = rule_checks()
    return F.array_join(F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES])), ";")


def is_valid() -> Column:
    checks = rule_checks()
    bad = F.lit(False)
    for r in RULES:
        bad = bad | checks[r]
    return ~bad


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Distinct valid rows, all columns unchanged."""
    return raw.where(is_valid()).dropDuplicates(list(ROW_IDENTITY))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Distinct rejected rows with their reasons."""
    return raw.where(~is_valid()).dropDuplicates(list(ROW_IDENTITY)).withColumn("reasons", reasons())
