"""Exact order statistics at scale.

Exact quantiles need the value at given ranks. Values are first counted per
distinct value (partial aggregation shrinks repeated values map-side), then ranked
with distributed running totals, and the few target ranks are looked up with an
equi-join on the group against a table of a handful of rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import running_totals


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (position (n-1)·p) per group; nulls ignored.

    Returns (group_col, p, value); value is null when a group has no values.
    """
    vals = long_df.where(F.col(value_col).isNotNull()).select(group_col, F.col(value_col).cast("double").alias("v"))
    distinct = vals.groupBy(group_col, "v").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_totals(distinct, [F.col(group_col).asc(), F.col("v").asc()], {"_cum": F.col("cnt")})
    group_totals = distinct.groupBy(group_col).agg(F.sum("cnt").alias("n"))
    group_start = running_totals(group_totals, [F.col(group_col).asc()], {"_gcum": F.col("n")}) \
        .select(group_col, "n", (F.col("_gcum") - F.col("n")).alias("_gstart"))
    # One row per group (the caller's columns or features), so both small sides are
    # broadcast: the large ranked frame is never shuffled on a few hot group keys.
    group_start = F.broadcast(group_start)
    # Position range [lo, hi) of each distinct value inside its group.
    spans = ranked.join(group_start, group_col).select(
        group_col, "v",
        (F.col("_cum") - F.col("cnt") - F.col("_gstart")).alias("lo"),
        (F.col("_cum") - F.col("_gstart")).alias("hi"),
    )
    targets = group_start.select(group_col, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    targets = targets.withColumn("h", (F.col("n") - 1).cast("double") * F.col("p")) \
        .withColumn("i_lo", F.floor("h").cast("long")).withColumn("i_hi", F.ceil("h").cast("long"))
    targets = F.broadcast(targets)
    at_lo = targets.join(spans, group_col).where((F.col("lo") <= F.col("i_lo")) & (F.col("i_lo") < F.col("hi"))) \
        .select(group_col, "p", "h", "i_lo", F.col("v").alias("v_lo"))
    at_hi = targets.join(spans, group_col).where((F.col("lo") <= F.col("i_hi")) & (F.col("i_hi") < F.col("hi"))) \
        .select(group_col, "p", F.col("v").alias("v_hi"))
    return at_lo.join(at_hi, [group_col, "p"]).select(
        group_col, "p",
        (F.col("v_lo") + (F.col("h") - F.col("i_lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("value"))


def unpivot(df: DataFrame, columns: Sequence[str], name_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Long form (name, value) of the given columns cast to double."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in columns
    ])).alias("_kv")).select(f"_kv.{name_col}", f"_kv.{value_col}")


def stability_index(reference: DataFrame, current: DataFrame, features: Sequence[str], bins: int = 10,
                    eps: float = 1e-4) -> DataFrame:
    """Population stability index of each feature from ``reference`` rows to ``current`` rows.

    Bin edges are the exact reference quantiles at 1/bins .. (bins-1)/bins (repeated
    edges merged); a value falls in the bin counting the edges strictly below it, and
    missing values form a bin of their own. With shares p (reference) and q
    (current), each floored at ``eps``, PSI = sum over bins of (q - p)·ln(q / p).
    The edges, at most bins - 1 per feature, are the only values read on the driver.
    """
    probs = [i / bins for i in range(1, bins)]
    edge_rows = exact_quantiles(unpivot(reference, features, "feature", "value"), "feature", "value", probs).collect()
    edges: dict[str, list[float]] = {}
    for r in edge_rows:
        edges.setdefault(r["feature"], []).append(float(r["value"]))

    def bin_of(f: str) -> Column:
        c = F.col(f"`{f}`").cast("double")
        idx: Column = F.lit(0)
        for e in sorted(set(edges.get(f, []))):
            idx = idx + (c > F.lit(e)).cast("int")
        return F.when(c.isNull(), F.lit(-1)).otherwise(idx)

    def binned(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), bin_of(f).alias("bin")) for f in features])
        return df.select(F.explode(pairs).alias("e")).select("e.feature", "e.bin", F.lit(side).alias("side"))

    counts = binned(reference, "ref").unionByName(binned(current, "cur")).groupBy("feature", "bin").agg(
        F.count(F.when(F.col("side") == "ref", 1)).alias("ref_rows"),
        F.count(F.when(F.col("side") == "cur", 1)).alias("cur_rows"))
    totals = Window.partitionBy("feature")
    p = F.greatest(F.col("ref_rows") / F.sum("ref_rows").over(totals), F.lit(eps))
    q = F.greatest(F.col("cur_rows") / F.sum("cur_rows").over(totals), F.lit(eps))
    # At most bins + 1 rows per feature remain, so the per-feature window is small.
    shares = counts.select("feature", "ref_rows", "cur_rows", ((q - p) * F.log(q / p)).alias("_term"))
    out = shares.groupBy("feature").agg(
        F.count(F.lit(1)).alias("bins"), F.sum("ref_rows").alias("reference_rows"),
        F.sum("cur_rows").alias("current_rows"), F.sum("_term").alias("psi"))
    level = F.when(F.col("psi") < 0.1, "stable").when(F.col("psi") < 0.25, "moderate").otherwise("shift")
    return out.withColumn("level", level)
