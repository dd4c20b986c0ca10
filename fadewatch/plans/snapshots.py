"""Snapshot-level jobs: windows, features, labels, rule scores, evidence codes and the queue.

Every function takes a Spark session and the warehouse root folder and returns a
lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import labels as lab
from ..operators.queue import build_queue, evidence_codes
from ..operators.rankers import heuristic_score
from ..operators.windows import SNAPSHOT_KEY, window_snapshots
from ..params import DEFAULT, CutoffGrid, RunParams
from ..session import ensure_checkpoint_dir
from ..sources.warehouse import read_daily_fact


def snapshots(spark: SparkSession, root: str, params: RunParams = DEFAULT,
              grid: CutoffGrid | None = None) -> DataFrame:
    return window_snapshots(read_daily_fact(spark, root), grid or params.grid, params.windows)


def labelled_features(spark: SparkSession, root: str, params: RunParams = DEFAULT,
                      grid: CutoffGrid | None = None) -> DataFrame:
    """Snapshot key, the ten features, eligibility and label in one frame."""
    snap = snapshots(spark, root, params, grid)
    return snap.select(*SNAPSHOT_KEY, *feat.feature_columns(params.windows.lookback_days),
                       *lab.label_columns(params.labels))


def eligible_population(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    """Eligible snapshots at the grid cutoffs with features and label."""
    return labelled_features(spark, root, params).where(F.col("is_eligible")).drop("is_eligible")


def window_snapshots_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return snapshots(spark, root, params)


def feature_table_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return feat.feature_table(snapshots(spark, root, params), lookback_days=params.windows.lookback_days)


def labels_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return lab.labels(snapshots(spark, root, params), params.labels)


def label_diagnostics_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return lab.label_diagnostics(labels_job(spark, root, params))


def exclusion_breakdown_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return lab.exclusion_breakdown(snapshots(spark, root, params), params.labels)


def heuristic_scores_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    ensure_checkpoint_dir(spark)
    # The maxima and the scores both read the features, so they are kept: one scan of the facts.
    rows = eligible_population(spark, root, params).select(*SNAPSHOT_KEY, "log_clicks_lookback", "position_momentum_ratio")
    return heuristic_score(rows.checkpoint(eager=True), params.rank).select(*SNAPSHOT_KEY, "heuristic_score")


def score_export(export: DataFrame, key=("client_id", "content_id"), params: RunParams = DEFAULT) -> DataFrame:
    """Label and score a page table that may lack columns of the snapshots: its key, labels, features and rule score.

    Only clicks and impressions must be there. The score is null where a page is not eligible; its maxima are
    those of the table's eligible pages.
    """
    ensure_checkpoint_dir(export.sparkSession)
    names = export.columns
    rows = export.select(*key, *lab.label_columns(params.labels, names), *feat.feature_columns(params.windows.lookback_days, names))
    rows = rows.checkpoint(eager=True)
    scored = heuristic_score(rows.where("is_eligible"), params.rank)
    return scored.unionByName(rows.where("not is_eligible"), allowMissingColumns=True)


def reason_codes_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    ft = feature_table_job(spark, root, params)
    return ft.select(*SNAPSHOT_KEY, evidence_codes().alias("evidence_codes"))


def rule_queue_at(spark: SparkSession, root: str, cutoff: dt.date, params: RunParams = DEFAULT) -> DataFrame:
    """Refresh queue at one cutoff: all snapshots there, ranked by the rule score."""
    ensure_checkpoint_dir(spark)
    snap = snapshots(spark, root, params, CutoffGrid.single(cutoff))
    # The maxima and the scores both read the features, so they are kept: one scan of the facts.
    feats = feat.with_features(snap, params.windows.lookback_days).checkpoint(eager=True)
    scored = heuristic_score(feats, params.rank)
    return build_queue(
        scored,
        "heuristic_score",
        tie_break=("source_content_id", "source_client_id"),
        private_cols={"source_client_id": "client_id", "source_content_id": "content_id"},
        size=params.rank.queue_size,
    )


def priority_queue_job(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> DataFrame:
    return rule_queue_at(spark, root, params.queue_cutoff, params)


# --- reference SQL (DuckDB dialect) over the warehouse tables -----------------------------

CURRENT_VIEW_CTE = """cur AS (
    SELECT * FROM content_daily_performance
    QUALIFY row_number() OVER (PARTITION BY client_hash_id, content_hash_id, report_date
                               ORDER BY loaded_at DESC) = 1)"""

# Window aggregates at the 17 default cutoffs 2025-02-24 + 28·k.
WINDOW_SNAPSHOTS_SQL = f"""
WITH {CURRENT_VIEW_CTE},
cutoffs AS (SELECT DATE '2025-02-24' + CAST(28 * k AS INTEGER) AS t FROM range(17) r(k)),
rows AS (
    SELECT client_hash_id AS client_id, content_hash_id AS content_id, t AS cutoff_date,
           CAST(report_date - t AS INTEGER) AS off,
           greatest(coalesce(gsc_clicks, 0), 0) AS c,
           greatest(coalesce(gsc_impressions, 0), 0) AS i,
           gsc_avg_position AS pos, ga4_data_available AS ga4
    FROM cur JOIN cutoffs ON report_date BETWEEN t - 28 AND t + 28)
SELECT client_id, content_id, cutoff_date,
       coalesce(sum(c) FILTER (WHERE off BETWEEN -28 AND 0), 0) AS clicks,
       coalesce(sum(i) FILTER (WHERE off BETWEEN -28 AND 0), 0) AS impressions,
       avg(pos) FILTER (WHERE off BETWEEN -28 AND 0) AS position,
       coalesce(sum(c) FILTER (WHERE off BETWEEN -14 AND 0), 0) AS recent_clicks,
       coalesce(sum(c) FILTER (WHERE off BETWEEN -28 AND -15), 0) AS baseline_clicks,
       avg(pos) FILTER (WHERE off BETWEEN -14 AND 0) AS recent_position,
       avg(pos) FILTER (WHERE off BETWEEN -28 AND -15) AS baseline_position,
       avg(i) FILTER (WHERE off BETWEEN -28 AND 0) AS daily_impressions_mean,
       stddev_samp(i) FILTER (WHERE off BETWEEN -28 AND 0) AS daily_impressions_std,
       count(*) FILTER (WHERE off BETWEEN -28 AND 0 AND c >= 1) AS active_days,
       coalesce(bool_or(ga4) FILTER (WHERE off BETWEEN -28 AND 0), false) AS ga4_data_available,
       sum(c) FILTER (WHERE off BETWEEN 1 AND 28) AS future_clicks,
       avg(pos) FILTER (WHERE off BETWEEN 1 AND 28) AS future_position,
       count(*) FILTER (WHERE off BETWEEN 1 AND 28) AS future_active_days
FROM rows GROUP BY 1, 2, 3
"""

FEATURE_EXPRESSIONS_SQL = """
       ln(1 + clicks) AS log_clicks_lookback,
       ln(1 + impressions) AS log_impressions_lookback,
       CASE WHEN impressions > 0 THEN least(clicks / impressions, 1.0) ELSE 0.0 END AS observed_ctr,
       CASE WHEN position IS NOT NULL THEN 1.0 ELSE 0.0 END AS position_available,
       CASE WHEN position IS NULL THEN NULL ELSE least(greatest(position, 1.0), 100.0) END AS avg_position_lookback,
       least(recent_clicks / greatest(baseline_clicks, 1), 10.0) AS traffic_velocity_ratio,
       CASE WHEN recent_position IS NOT NULL AND baseline_position IS NOT NULL
            THEN least(greatest(greatest(recent_position, 1.0) / greatest(baseline_position, 1.0), 0.1), 10.0)
            ELSE 1.0 END AS position_momentum_ratio,
       least(coalesce(daily_impressions_std, 0) / (coalesce(daily_impressions_mean, 0) + 1), 5.0)
            AS impression_volatility,
       least(active_days / 28.0, 1.0) AS active_day_ratio,
       CASE WHEN ga4_data_available THEN 1.0 ELSE 0.0 END AS ga4_available_indicator"""

LABEL_EXPRESSIONS_SQL = """
       (impressions >= 100 AND clicks >= 10 AND active_days >= 14 AND future_active_days >= 14
        AND (future_clicks IS NOT NULL OR future_position IS NOT NULL)) AS is_eligible,
       ((coalesce(future_clicks, 0) - greatest(clicks, 1)) / greatest(clicks, 1) <= CAST(-0.2 AS DOUBLE)
        OR coalesce(future_position - position >= 2.0, false)) AS _declining"""

# Snapshot key, the ten features, eligibility and label at the default cutoffs.
LABELLED_FEATURES_SQL = f"""
SELECT client_id, content_id, cutoff_date, {FEATURE_EXPRESSIONS_SQL}, is_eligible,
       CASE WHEN is_eligible THEN CASE WHEN _declining THEN 1 ELSE 0 END END AS is_declining_label
FROM (SELECT *, {LABEL_EXPRESSIONS_SQL} FROM ({WINDOW_SNAPSHOTS_SQL}))
"""

FEATURE_TABLE_SQL = f"""
SELECT client_id, content_id, cutoff_date, {FEATURE_EXPRESSIONS_SQL} FROM ({WINDOW_SNAPSHOTS_SQL})
"""

LABELS_SQL = f"""
SELECT client_id, content_id, cutoff_date, is_eligible, is_declining_label FROM ({LABELLED_FEATURES_SQL})
"""

LABEL_DIAGNOSTICS_SQL = f"""
SELECT count(*) AS total_population,
       count(*) FILTER (WHERE is_eligible) AS eligible_population,
       count(*) - count(*) FILTER (WHERE is_eligible) AS excluded_population,
       count(*) FILTER (WHERE is_declining_label = 1) AS positive_count,
       count(*) FILTER (WHERE is_declining_label = 0) AS negative_count,
       round(count(*) FILTER (WHERE is_declining_label = 1)
             / greatest(count(*) FILTER (WHERE is_eligible), 1), 4) AS positive_rate
FROM ({LABELS_SQL})
"""

EXCLUSION_BREAKDOWN_SQL = f"""
WITH s AS ({WINDOW_SNAPSHOTS_SQL}),
c AS (SELECT count(*) FILTER (WHERE impressions < 100 OR clicks < 10) AS traffic,
             count(*) FILTER (WHERE active_days < 14) AS history,
             count(*) FILTER (WHERE future_active_days < 14) AS future FROM s)
SELECT 'insufficient_traffic' AS reason, traffic AS excluded_count FROM c
UNION ALL SELECT 'insufficient_history', history FROM c
UNION ALL SELECT 'sparse_history', history FROM c
UNION ALL SELECT 'insufficient_future_coverage', future FROM c
UNION ALL SELECT 'missing_future_coverage', future FROM c
"""

EVIDENCE_CODES_SQL = """
       coalesce(nullif(concat_ws(';',
           CASE WHEN traffic_velocity_ratio < 0.8 THEN 'HIGH_RECENT_DECLINE'
                WHEN traffic_velocity_ratio > 1.2 THEN 'RECENT_RECOVERY' END,
           CASE WHEN log_clicks_lookback > 4 THEN 'STRONG_HISTORICAL_TRAFFIC'
                WHEN log_clicks_lookback < 1 THEN 'LOW_VOLUME_LOW_CONFIDENCE' END,
           CASE WHEN log_impressions_lookback > 6 THEN 'HIGH_IMPRESSION_EXPOSURE' END,
           CASE WHEN position_momentum_ratio > 1.15 THEN 'POSITION_DRIFT' END,
           CASE WHEN impression_volatility > 0.5 THEN 'HIGH_VOLATILITY' END), ''), 'MONITOR')"""

REASON_CODES_SQL = f"""
SELECT client_id, content_id, cutoff_date, {EVIDENCE_CODES_SQL} AS evidence_codes FROM ({FEATURE_TABLE_SQL})
"""

HEURISTIC_SCORE_SQL = """
       0.6 * CASE WHEN max(log_clicks_lookback) OVER () > 0
                  THEN log_clicks_lookback / max(log_clicks_lookback) OVER () ELSE log_clicks_lookback END
     + 0.4 * CASE WHEN max(position_momentum_ratio) OVER () > 0
                  THEN position_momentum_ratio / max(position_momentum_ratio) OVER ()
                  ELSE position_momentum_ratio END"""

HEURISTIC_SCORES_SQL = f"""
SELECT client_id, content_id, cutoff_date, {HEURISTIC_SCORE_SQL} AS heuristic_score
FROM ({LABELLED_FEATURES_SQL}) WHERE is_eligible
"""

PRIORITY_QUEUE_SQL = f"""
WITH f AS (SELECT * FROM ({FEATURE_TABLE_SQL}) WHERE cutoff_date = DATE '2026-05-18'),
s AS (SELECT *, round({HEURISTIC_SCORE_SQL}, 4) AS deterioration_risk_score,
             {EVIDENCE_CODES_SQL} AS observable_evidence_codes FROM f),
top AS (SELECT * FROM s ORDER BY deterioration_risk_score DESC, content_id, client_id LIMIT 50),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY deterioration_risk_score DESC, content_id, client_id)
                         AS INTEGER) AS queue_priority_rank FROM top)
SELECT queue_priority_rank, 'page_' || lpad(CAST(queue_priority_rank AS VARCHAR), 6, '0') AS content_id,
       deterioration_risk_score,
       CASE WHEN queue_priority_rank <= 20 THEN 'REFRESH_REVIEW'
            WHEN queue_priority_rank <= 40 THEN 'INVESTIGATE' ELSE 'MONITOR' END AS recommended_action,
       observable_evidence_codes, client_id AS source_client_id, content_id AS source_content_id
FROM ranked
"""
