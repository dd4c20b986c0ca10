"""Leakage gate: name rules, registry flags and a correlation screen.

The audit is a projection over the feature registry (a small table of candidate
names); the correlation screen computes every feature's Pearson r with the label
from power sums in one aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name fragments that mark future or target information anywhere in a feature name.
BLOCKED_TERMS = (
    "trend_direction", "trend_pct", "health_score", "recommended_action", "future_clicks",
    "future_impressions", "future_position", "is_declining_label", "target", "label",
)

# Identifier names: blocked when a feature is one of them or ends with "_" + one of them.
IDENTIFIER_TERMS = (
    "client_id", "client_hash_id", "client_hash", "tenant_id", "account_id", "page_id", "content_id",
    "content_hash_id", "content_hash", "url_id", "doc_id", "url", "domain",
)

CORRELATION_LIMIT = 0.95


class LeakageError(ValueError):
    """A feature set contains blocked features."""


def _contains_any(n: Column, terms: Sequence[str]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | n.contains(t)
    return out


def _identifier(n: Column, terms: Sequence[str]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | (n == t) | n.endswith("_" + t)
    return out


def audit_names(names: DataFrame, name_col: str = "feature_name") -> DataFrame:
    """Audit candidate names against the registry columns carried beside them.

    Expects ``status``, ``is_future_dependent`` and ``is_target_dependent`` columns
    (null when a name is not registered); output columns follow the audit report.
    """
    n = F.lower(F.trim(F.col(name_col)))
    fut = F.coalesce(F.col("is_future_dependent"), F.lit(False))
    tgt = F.coalesce(F.col("is_target_dependent"), F.lit(False))
    blocked_term = _contains_any(n, BLOCKED_TERMS)
    identifier = _identifier(n, IDENTIFIER_TERMS)
    registry_status = F.when(fut | tgt, F.lit("BLOCKED")).otherwise(
        F.coalesce(F.upper(F.trim(F.col("status"))), F.lit("BLOCKED")))
    return names.select(
        F.col(name_col).alias("feature_name"),
        n.alias("normalized_name"),
        F.when(blocked_term | identifier, F.lit("BLOCKED")).otherwise(registry_status).alias("status"),
        F.when(blocked_term, F.lit("blocked_term")).when(identifier, F.lit("identifier"))
        .otherwise(F.lit("registry")).alias("rule"),
        F.when(blocked_term, F.lit(True)).otherwise(fut).alias("is_future_dependent"),
        F.when(blocked_term, F.lit(True)).otherwise(tgt).alias("is_target_dependent"),
    )


def leakage_audit(registry: DataFrame) -> DataFrame:
    """One audit row per registry row."""
    return audit_names(registry)


def assert_no_leakage(gate: DataFrame) -> None:
    """Raise naming every feature that ``gate_matrix`` blocks, with its rule (one row per feature)."""
    blocked = gate.where(F.col("status") == "BLOCKED").select("feature", "rule").collect()
    if blocked:
        detail = ", ".join(f"{r['feature']} ({r['rule']})" for r in blocked)
        raise LeakageError(f"blocked features in the model input: {detail}")


def feature_label_correlation(pop: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Pearson r of each feature with the label over rows where the feature is non-null.

    Null when fewer than two rows or either side is constant; blocked when |r| > 0.95.
    """
    y = F.col(label_col).cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        ok = x.isNotNull() & y.isNotNull()
        aggs += [
            F.count(F.when(ok, 1)).alias(f"{f}__n"),
            F.sum(F.when(ok, x)).alias(f"{f}__sx"),
            F.sum(F.when(ok, y)).alias(f"{f}__sy"),
            F.sum(F.when(ok, x * x)).alias(f"{f}__sxx"),
            F.sum(F.when(ok, y * y)).alias(f"{f}__syy"),
            F.sum(F.when(ok, x * y)).alias(f"{f}__sxy"),
        ]
    sums = pop.agg(*aggs)
    rows = []
    for f in features:
        n = F.col(f"{f}__n").cast("double")
        sx, sy = F.col(f"{f}__sx"), F.col(f"{f}__sy")
        cov = n * F.col(f"{f}__sxy") - sx * sy
        vx = n * F.col(f"{f}__sxx") - sx * sx
        vy = n * F.col(f"{f}__syy") - sy * sy
        # Relative tolerance: a constant column leaves only rounding noise in vx.
        tiny_x = F.abs(vx) <= F.lit(1e-12) * F.greatest(n * F.col(f"{f}__sxx"), F.lit(1e-300))
        tiny_y = F.abs(vy) <= F.lit(1e-12) * F.greatest(n * F.col(f"{f}__syy"), F.lit(1e-300))
        r = F.when((n >= 2) & ~tiny_x & ~tiny_y,
                   F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
        rows.append(F.struct(F.lit(f).alias("feature"), r.alias("pearson_r")))
    out = sums.select(F.inline(F.array(*rows)))
    return out.withColumn("blocked", F.coalesce(F.abs(F.col("pearson_r")) > CORRELATION_LIMIT, F.lit(False)))


def gate_matrix(matrix: DataFrame, features: Sequence[str], registry: DataFrame, label_col: str) -> DataFrame:
    """Status, deciding rule and Pearson r with the label of every feature column of ``matrix``.

    The first rule that applies decides: blocked terms, identifiers, the registry (strictest of the names that
    are equal after trimming and lower-casing), correlation with the label. Other columns are CAUTION. A feature
    that ``matrix`` lacks is judged by its name alone.
    """
    absent = [x for x in features if x not in matrix.columns]
    matrix = matrix.withColumns({x: F.lit(None).cast("double") for x in absent})
    strictness = F.array_position(F.array(*map(F.lit, ("SAFE", "CAUTION", "BLOCKED"))), F.col("status"))
    registered = leakage_audit(registry).groupBy("normalized_name").agg(F.max_by("status", strictness).alias("_registered"))
    n = F.lower(F.trim("feature"))
    audit = feature_label_correlation(matrix, features, label_col).join(registered, n == F.col("normalized_name"), "left")
    rule = F.when(_contains_any(n, BLOCKED_TERMS), "blocked_term").when(_identifier(n, IDENTIFIER_TERMS), "identifier") \
        .when(F.col("_registered").isNotNull(), "registry").when(F.col("blocked"), "correlation").otherwise("unregistered")
    status = F.when(F.col("rule") == "registry", F.col("_registered")).when(F.col("rule") == "unregistered", "CAUTION") \
        .otherwise("BLOCKED")
    return audit.withColumn("rule", rule).select("feature", status.alias("status"), "rule", "pearson_r")
