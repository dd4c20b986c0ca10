"""Trailing and future window aggregates per page and cutoff date.

For a regular grid of cutoffs every daily row feeds only the few cutoffs whose
window [T - lookback, T + horizon] contains its date. Those cutoff indices come
from integer date arithmetic (``sequence`` + ``explode``), so no range join or
cross product is ever planned.

The whole computation costs a single shuffle: the raw rows are hash-partitioned
on (client, page); the per-day dedupe and the per-cutoff aggregate both group on
keys that extend (client, page), so Spark reuses that partitioning for both.
A page has at most one row per day and cutoff, so no group can grow beyond the
window length, whatever the skew between clients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_count
from ..params import CutoffGrid, WindowSpec
from .current import gather, latest_by_key

SNAPSHOT_KEY = ("client_id", "content_id", "cutoff_date")

SNAPSHOT_COLUMNS = (
    "client_id", "content_id", "cutoff_date", "clicks", "impressions", "position",
    "recent_clicks", "baseline_clicks", "recent_position", "baseline_position",
    "daily_impressions_mean", "daily_impressions_std", "active_days", "ga4_data_available",
    "future_clicks", "future_position", "future_active_days",
)

_DAILY_INPUT = ("client_hash_id", "content_hash_id", "report_date", "loaded_at",
                "gsc_clicks", "gsc_impressions", "gsc_avg_position", "ga4_data_available")


def fact_date_bounds(grid: CutoffGrid, spec: WindowSpec) -> tuple:
    """First and last report date that can feed any cutoff of the grid."""
    import datetime as dt

    dates = grid.dates()
    return (dates[0] - dt.timedelta(days=spec.lookback_days),
            dates[-1] + dt.timedelta(days=spec.horizon_days))


def prune_fact_for_grid(fact: DataFrame, grid: CutoffGrid, spec: WindowSpec) -> DataFrame:
    """Keep only the columns and dates the windows read (pushed into the Parquet scan)."""
    lo, hi = fact_date_bounds(grid, spec)
    return fact.select(*_DAILY_INPUT).where(F.col("report_date").between(F.lit(lo), F.lit(hi)))


def assign_cutoffs(daily: DataFrame, grid: CutoffGrid, spec: WindowSpec, date_col: str = "report_date") -> DataFrame:
    """Attach every grid cutoff T with T - lookback <= date <= T + horizon (one row each)."""
    offset = F.datediff(F.col(date_col), F.lit(grid.start))
    k_lo = F.greatest(F.ceil((offset - F.lit(spec.horizon_days)) / F.lit(grid.step_days)), F.lit(0)).cast("int")
    k_hi = F.least(F.floor((offset + F.lit(spec.lookback_days)) / F.lit(grid.step_days)),
                   F.lit(grid.count - 1)).cast("int")
    ks = F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi))
    return (daily.withColumn("_k", F.explode(ks))
            .withColumn("cutoff_date", F.date_add(F.lit(grid.start), F.col("_k") * F.lit(grid.step_days)))
            .drop("_k"))


def _between(c: Column, lo: int, hi: int) -> Column:
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def _exact_mean(cond: Column, v: Column) -> Column:
    """Mean of ``v`` where ``cond`` holds, null when none; ``v`` is summed as an exact
    decimal so the result does not depend on row order or partitioning."""
    picked = F.when(cond, v)
    return (F.sum(picked) / F.count(picked)).cast("double")


def snapshot_aggregates(spec: WindowSpec) -> list[Column]:
    """Conditional aggregates over rows carrying ``_off`` = report_date - cutoff_date."""
    off = F.col("_off")
    lb = _between(off, -spec.lookback_days, 0)
    recent = _between(off, -spec.recent_days, 0)
    base = _between(off, -spec.lookback_days, -spec.recent_days - 1)
    fut = _between(off, 1, spec.horizon_days)
    c, i, pos = F.col("_c"), F.col("_i"), F.col("_pos")
    n_lb = F.count(F.when(lb, F.lit(1)))
    s1 = F.sum(F.when(lb, i)).cast("decimal(38,0)")
    s2 = F.sum(F.when(lb, i.cast("decimal(20,0)") * i.cast("decimal(20,0)"))).cast("decimal(38,0)")
    n_dec = n_lb.cast("decimal(38,0)")
    var_num = (n_dec * s2 - s1 * s1).cast("double")
    std = F.when(n_lb >= 2, F.sqrt(F.greatest(var_num, F.lit(0.0))
                                   / (n_lb.cast("double") * (n_lb - 1).cast("double"))))
    return [
        F.coalesce(F.sum(F.when(lb, c)), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.sum(F.when(lb, i)), F.lit(0)).cast("long").alias("impressions"),
        _exact_mean(lb, pos).alias("position"),
        F.coalesce(F.sum(F.when(recent, c)), F.lit(0)).cast("long").alias("recent_clicks"),
        F.coalesce(F.sum(F.when(base, c)), F.lit(0)).cast("long").alias("baseline_clicks"),
        _exact_mean(recent, pos).alias("recent_position"),
        _exact_mean(base, pos).alias("baseline_position"),
        F.when(n_lb > 0, s1.cast("double") / n_lb.cast("double")).alias("daily_impressions_mean"),
        std.alias("daily_impressions_std"),
        F.count(F.when(lb & (c >= 1), F.lit(1))).alias("active_days"),
        F.coalesce(F.bool_or(F.when(lb, F.col("_ga4"))), F.lit(False)).alias("ga4_data_available"),
        F.sum(F.when(fut, c)).cast("long").alias("future_clicks"),
        _exact_mean(fut, pos).alias("future_position"),
        F.count(F.when(fut, F.lit(1))).alias("future_active_days"),
    ]


def window_snapshots(
    fact: DataFrame,
    grid: CutoffGrid | None = None,
    spec: WindowSpec | None = None,
    current_view: bool = True,
    by_page: bool = False,
) -> DataFrame:
    """One row per page and cutoff with at least one daily row in [T - lookback, T + horizon].

    ``fact`` is the raw daily fact (or any frame with its columns); with ``current_view``
    the latest-arrived row per client × page × day is used. ``by_page`` says that ``fact`` is stored
    by page already, as by ``sources.by_page``: then no daily row is shuffled.
    """
    grid = grid or CutoffGrid()
    spec = spec or WindowSpec()
    daily = prune_fact_for_grid(fact, grid, spec)
    if not by_page:
        daily = gather(daily, "client_hash_id", "content_hash_id")
    if current_view:
        daily = latest_by_key(daily, ("client_hash_id", "content_hash_id", "report_date"), "loaded_at",
                              list(_DAILY_INPUT))
    rows = assign_cutoffs(daily, grid, spec).select(
        F.col("client_hash_id").alias("client_id"),
        F.col("content_hash_id").alias("content_id"),
        "cutoff_date",
        F.datediff(F.col("report_date"), F.col("cutoff_date")).alias("_off"),
        clean_count("gsc_clicks").alias("_c"),
        clean_count("gsc_impressions").alias("_i"),
        # 18 decimals keep a position to 1e-18; NaN or out-of-range values become null.
        F.col("gsc_avg_position").try_cast("decimal(38,18)").alias("_pos"),
        F.col("ga4_data_available").alias("_ga4"),
    )
    # Grouping on (client_hash_id, content_hash_id, cutoff) under their new names: the
    # aliases keep the attribute lineage, so the hash partitioning above still applies.
    return rows.groupBy("client_id", "content_id", "cutoff_date").agg(*snapshot_aggregates(spec))


def cutoff_runs(grid: CutoffGrid, cutoffs) -> list[CutoffGrid]:
    """The given grid cutoffs as sub-grids of consecutive grid steps (runs), in date order."""
    wanted = set(cutoffs)
    runs: list[CutoffGrid] = []
    start, count = None, 0
    for day in grid.dates():
        if day in wanted:
            if start is None:
                start, count = day, 0
            count += 1
        elif start is not None:
            runs.append(CutoffGrid(start=start, step_days=grid.step_days, count=count))
            start = None
    if start is not None:
        runs.append(CutoffGrid(start=start, step_days=grid.step_days, count=count))
    return runs


def window_snapshots_at(fact: DataFrame, grid: CutoffGrid, cutoffs, spec: WindowSpec | None = None) -> DataFrame:
    """``window_snapshots`` for some cutoffs of ``grid`` only.

    Each run of consecutive cutoffs is computed on its own sub-grid, so the scan
    reads only the report dates those cutoffs' windows cover; a refresh of the
    latest cutoffs costs their window span, not the whole history.
    """
    runs = cutoff_runs(grid, cutoffs)
    if not runs:
        return window_snapshots(fact, grid, spec).limit(0)
    frames = [window_snapshots(fact, run, spec) for run in runs]
    out = frames[0]
    for extra in frames[1:]:
        out = out.unionByName(extra)
    return out
