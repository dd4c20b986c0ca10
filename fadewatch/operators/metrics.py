"""Ranking metrics, exact with tied scores.

* precision / recall at K: one top-max(K) pass (TakeOrderedAndProject keeps K rows
  per task), then conditional counts for every K;
* average precision and ROC AUC: rows are grouped by distinct score and the
  cumulative counts over score groups come from distributed running totals, so no
  single-partition window is ever planned. AUC uses integer pair counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from .ordering import running_totals, with_position

LABEL = "is_declining_label"
KEY = ("client_id", "content_id", "cutoff_date")


def rank_order(score_col: str, key: Sequence[str] = KEY) -> list[Column]:
    return [F.col(score_col).desc()] + [F.col(k).asc() for k in key]


def population_stats(pop: DataFrame, label_col: str = LABEL) -> DataFrame:
    """One row: n, positives, base rate (rounded 4 dp)."""
    return pop.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(label_col) == 1, 1)).alias("positives"),
    ).withColumn("base_rate", F.when(F.col("n") > 0, round_half_up(F.col("positives") / F.col("n"), 4))
                 .otherwise(F.lit(0.0)))


def top_k_hits(pop: DataFrame, score_col: str, k_values: Sequence[int], label_col: str = LABEL,
               key: Sequence[str] = KEY) -> DataFrame:
    """One row per k: size of the top min(k, n) and its positives."""
    max_k = max(k_values)
    order = rank_order(score_col, key)
    top = pop.select(score_col, label_col, *key).orderBy(*order).limit(max_k)
    # At most max(k) rows remain, so the unpartitioned window is bounded.
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    per_k = ranked.agg(*[
        F.struct(F.lit(k).alias("k"),
                 F.count(F.when(F.col("_r") <= k, 1)).alias("top_size"),
                 F.count(F.when((F.col("_r") <= k) & (F.col(label_col) == 1), 1)).alias("top_hits"))
        .alias(f"k{k}") for k in k_values
    ])
    return per_k.select(F.inline(F.array(*[F.col(f"k{k}") for k in k_values])))


def precision_recall_at_k(pop: DataFrame, score_col: str, k_values: Sequence[int], label_col: str = LABEL,
                          key: Sequence[str] = KEY) -> DataFrame:
    """Rows (k, precision_at_k, recall_at_k, base_rate, n, positives)."""
    # One aggregate row for the population, joined to one row per k: both sides are
    # bounded by the number of k values, and the population is read once for it.
    stats = population_stats(pop, label_col).select("n", "positives")
    hits = top_k_hits(pop, score_col, k_values, label_col, key).crossJoin(F.broadcast(stats))
    n, positives = F.col("n"), F.col("positives")
    precision = F.when((F.col("k") > 0) & (F.col("top_size") > 0), F.col("top_hits") / F.col("top_size")) \
        .otherwise(F.lit(0.0))
    recall = F.when(positives > 0, F.col("top_hits") / positives).otherwise(F.lit(0.0))
    base = F.when(n > 0, positives / n).otherwise(F.lit(0.0))
    return hits.select(F.col("k").cast("int").alias("k"), precision.alias("precision_at_k"),
                       recall.alias("recall_at_k"), base.alias("base_rate"),
                       "n", "positives", "top_hits", "top_size")


def score_curves(pop: DataFrame, score_col: str, label_col: str = LABEL) -> DataFrame:
    """One row: average_precision and roc_auc (rounded 4 dp), exact over tied scores.

    The population is read once: rows are counted per distinct score, running totals
    are taken over those groups, and every sum below (including the totals) comes
    from one aggregate over the running totals.
    """
    groups = pop.groupBy(F.col(score_col).alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col(label_col) == 1, 1)).alias("_p"))
    cum = running_totals(groups, [F.col("_s").desc_nulls_last()], {"_cn": F.col("_n"), "_cp": F.col("_p")})
    big = "decimal(38,0)"
    neg_i = F.col("_n") - F.col("_p")
    cum_neg = F.col("_cn") - F.col("_cp")
    # Pairs (positive, negative) with the positive scored strictly higher: Neg·Pos - Σ p_i·cum_neg_i
    # (cum_neg_i counts negatives scored at or above group i); tied pairs Σ p_i·neg_i count half.
    # Twice the winning pairs is then 2·higher + ties, all in exact integers.
    agg = cum.agg(
        F.coalesce(F.sum("_p"), F.lit(0)).alias("_pos"),
        F.coalesce(F.sum(neg_i), F.lit(0)).alias("_neg"),
        F.sum(F.col("_p") * (F.col("_cp") / F.col("_cn"))).alias("_ap_sum"),
        F.sum(F.col("_p").cast(big) * cum_neg.cast(big)).alias("_below"),
        F.sum(F.col("_p").cast(big) * neg_i.cast(big)).alias("_ties"),
    )
    pos_all, neg_all = F.col("_pos"), F.col("_neg")
    pairs2 = (F.lit(2) * (neg_all.cast(big) * pos_all.cast(big) - F.col("_below")) + F.col("_ties")).cast("double")
    ap = F.when(pos_all > 0, round_half_up(F.col("_ap_sum") / pos_all, 4)).otherwise(F.lit(0.0))
    auc = F.when((pos_all > 0) & (neg_all > 0),
                 round_half_up(pairs2 / (F.lit(2.0) * pos_all.cast("double") * neg_all.cast("double")), 4)) \
        .otherwise(F.lit(0.5))
    return agg.select(ap.alias("average_precision"), auc.alias("roc_auc"))


def lift(model_precision: Column, baseline_precision: Column) -> Column:
    """model / baseline rounded to 2 dp; 1.0 when both are 0, 999.0 when only the baseline is."""
    return (F.when(baseline_precision == 0, F.when(model_precision == 0, F.lit(1.0)).otherwise(F.lit(999.0)))
            .otherwise(round_half_up(model_precision / baseline_precision, 2)))


def lift_by_decile(pop: DataFrame, score_col: str, label_col: str = LABEL, key: Sequence[str] = KEY,
                   buckets: int = 10) -> DataFrame:
    """Rows, positives, rate, lift and cumulative recall per score decile (rank-based)."""
    stats = population_stats(pop, label_col).first()
    n, positives = int(stats["n"]), int(stats["positives"])
    if n == 0:
        return pop.sparkSession.createDataFrame(
            [], "decile int, rows bigint, positives bigint, positive_rate double, lift double, "
                "cumulative_recall double")
    ranked = with_position(pop.select(score_col, label_col, *key), rank_order(score_col, key), "_r0")
    decile = (F.floor(F.col("_r0") * F.lit(buckets) / n) + 1).cast("int")
    per = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(label_col) == 1, 1)).alias("positives"))
    base_rate = F.lit(positives / n)
    rate = F.col("positives") / F.col("rows")
    # One row per decile remains, so the unpartitioned running sum is bounded.
    cum_pos = F.sum("positives").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    return per.select(
        "decile", "rows", "positives", rate.alias("positive_rate"),
        F.when(base_rate == 0, F.when(rate == 0, F.lit(1.0)).otherwise(F.lit(999.0)))
        .otherwise(round_half_up(rate / base_rate, 2)).alias("lift"),
        (cum_pos / F.lit(positives) if positives > 0 else F.lit(0.0)).alias("cumulative_recall"),
    )


def grouped_average_precision(df: DataFrame, group_col: str, score_col: str, label_col: str = LABEL) -> DataFrame:
    """Average precision per group (rows ``group_col``, average_precision), exact with ties.

    Running totals are global over (group, score desc); each group's start is
    subtracted using one total row per group.
    """
    groups = df.groupBy(group_col, F.col(score_col).alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col(label_col) == 1, 1)).alias("_p"))
    cum = running_totals(groups, [F.col(group_col).asc(), F.col("_s").desc_nulls_last()],
                         {"_cn": F.col("_n"), "_cp": F.col("_p")})
    totals = groups.groupBy(group_col).agg(F.sum("_n").alias("_gn"), F.sum("_p").alias("_gp"))
    starts = running_totals(totals, [F.col(group_col).asc()], {"_sn": F.col("_gn"), "_sp": F.col("_gp")}) \
        .select(group_col, "_gp", (F.col("_sn") - F.col("_gn")).alias("_n0"), (F.col("_sp") - F.col("_gp")).alias("_p0"))
    # One row per group (bounded by the caller's grouping), so it is broadcast.
    j = cum.join(F.broadcast(starts), group_col)
    term = F.col("_p") * ((F.col("_cp") - F.col("_p0")) / (F.col("_cn") - F.col("_n0")))
    agg = j.groupBy(group_col).agg(F.sum(term).alias("_t"), F.first("_gp").alias("_gp"))
    return agg.select(group_col, F.when(F.col("_gp") > 0, F.col("_t") / F.col("_gp")).otherwise(F.lit(0.0))
                      .alias("average_precision"))


def calibration_by_decile(pop: DataFrame, score_col: str, label_col: str = LABEL, key: Sequence[str] = KEY,
                          buckets: int = 10) -> DataFrame:
    """Mean predicted probability against the observed positive rate per score decile.

    Deciles are rank-based as in ``lift_by_decile`` (1 = highest scores, ties by key),
    so every decile holds n/buckets rows up to rounding however the scores tie.
    """
    labelled = pop.where(F.col(label_col).isNotNull())
    n = int(population_stats(labelled, label_col).first()["n"])
    if n == 0:
        return pop.sparkSession.createDataFrame(
            [], "decile int, rows bigint, mean_score double, observed_rate double, calibration_gap double, "
                "min_score double, max_score double")
    ranked = with_position(labelled.select(score_col, label_col, *key), rank_order(score_col, key), "_r0")
    decile = (F.floor(F.col("_r0") * F.lit(buckets) / n) + 1).cast("int")
    per = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score_col).alias("mean_score"),
        F.min(score_col).alias("min_score"),
        F.max(score_col).alias("max_score"),
        F.avg(F.col(label_col).cast("double")).alias("observed_rate"))
    return per.select("decile", "rows", "mean_score", "observed_rate",
                      (F.col("mean_score") - F.col("observed_rate")).alias("calibration_gap"),
                      "min_score", "max_score")


def precision_by_group(pop: DataFrame, group_col: str, score_cols: Sequence[str], k_values: Sequence[int],
                       label_col: str = LABEL, key: Sequence[str] = KEY) -> DataFrame:
    """Precision at each K of several rankers inside every group.

    Rows (group, k, rows, positives, top_size, and one ``<score>_precision`` per score).
    The per-group top max(K) is a rank filter over a window partitioned by group,
    which Spark plans with a partial group limit before the shuffle: a group holding
    a third of all rows still sends only max(K) rows per task to its reducer.
    """
    max_k = max(k_values)
    labelled = pop.where(F.col(label_col).isNotNull())
    stats = labelled.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(label_col) == 1, 1)).alias("positives"))
    out = stats.select(group_col, "rows", "positives",
                       F.explode(F.array(*[F.lit(k) for k in k_values])).alias("k"))
    out = out.withColumn("top_size", F.least(F.col("k"), F.col("rows")))
    for score in score_cols:
        order = [F.col(score).desc_nulls_last()] + [F.col(c).asc() for c in key if c != group_col]
        top = labelled.withColumn("_r", F.row_number().over(Window.partitionBy(group_col).orderBy(*order))) \
            .where(F.col("_r") <= max_k)
        hits = top.groupBy(group_col).agg(*[
            F.count(F.when((F.col("_r") <= k) & (F.col(label_col) == 1), 1)).alias(f"_h{k}") for k in k_values])
        pick = F.lit(None).cast("long")
        for k in k_values:
            pick = F.when(F.col("k") == k, F.col(f"_h{k}")).otherwise(pick)
        # One row per group on each side of this join (the groups' own cardinality).
        out = out.join(hits, group_col, "left").withColumn(
            f"{score}_precision",
            F.when(F.col("top_size") > 0, F.coalesce(pick, F.lit(0)) / F.col("top_size")).otherwise(F.lit(0.0))) \
            .drop(*[f"_h{k}" for k in k_values])
    return out.withColumn("k", F.col("k").cast("int"))


def top_k_agreement(a: DataFrame, score_a: str, b: DataFrame, score_b: str, k_values: Sequence[int],
                    key: Sequence[str] = KEY) -> DataFrame:
    """How far two rankings agree on their top K: rows (k, overlap, jaccard).

    Each side is cut to its top max(K) first (TakeOrderedAndProject), so the join
    and the unpartitioned rank windows see at most max(K) rows per side.
    """
    max_k = max(k_values)
    tops = []
    for df, score, tag in ((a, score_a, "a"), (b, score_b, "b")):
        order = rank_order(score, key)
        top = df.select(score, *key).orderBy(*order).limit(max_k)
        tops.append(top.withColumn(f"_r{tag}", F.row_number().over(Window.orderBy(*order))).select(*key, f"_r{tag}"))
    joined = tops[0].join(tops[1], list(key), "full_outer")
    per_k = joined.agg(*[
        F.struct(F.lit(k).alias("k"),
                 F.count(F.when((F.col("_ra") <= k) & (F.col("_rb") <= k), 1)).alias("overlap"),
                 F.count(F.when(F.coalesce(F.col("_ra") <= k, F.lit(False))
                                | F.coalesce(F.col("_rb") <= k, F.lit(False)), 1)).alias("union"))
        .alias(f"k{k}") for k in k_values])
    out = per_k.select(F.inline(F.array(*[F.col(f"k{k}") for k in k_values])))
    return out.select(F.col("k").cast("int").alias("k"), "overlap",
                      F.when(F.col("union") > 0, F.col("overlap") / F.col("union")).otherwise(F.lit(0.0))
                      .alias("jaccard"))
