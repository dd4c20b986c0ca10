"""Every query with a reference SQL statement returns the same rows as DuckDB over the same tables."""

import pytest

from fadewatch.plans import evaluation as ev
from fadewatch.plans import ingest as ig
from fadewatch.plans import inspection as ins
from fadewatch.plans import reports as rp
from fadewatch.plans import snapshots as sn
from fadewatch.plans import texts as tx

from .compare import assert_same

CASES = {
    "grain_check": (ins.grain_check_job, ins.GRAIN_CHECK_SQL),
    "grain_duplicates": (ins.grain_duplicates_job, ins.GRAIN_DUPLICATES_SQL),
    "zero_inflation": (ins.zero_inflation_job, ins.ZERO_INFLATION_SQL),
    "daily_current_view": (ins.daily_current_view_job, ins.DAILY_CURRENT_VIEW_SQL),
    "late_arrival_report": (ins.late_arrival_report_job, ins.LATE_ARRIVAL_REPORT_SQL),
    "query_current_window": (ins.query_current_window_job, ins.QUERY_CURRENT_WINDOW_SQL),
    "query_fact_validation": (ins.query_fact_validation_job, ins.QUERY_FACT_VALIDATION_SQL),
    "page_query_summary": (ins.page_query_summary_job, ins.PAGE_QUERY_SUMMARY_SQL),
    "top_queries_per_page": (ins.top_queries_per_page_job, ins.TOP_QUERIES_PER_PAGE_SQL),
    "client_access_consistency": (ins.client_access_consistency_job, ins.CLIENT_ACCESS_CONSISTENCY_SQL),
    "referential_integrity": (ins.referential_integrity_job, ins.REFERENTIAL_INTEGRITY_SQL),
    "leakage_audit": (ins.leakage_audit_job, ins.LEAKAGE_AUDIT_SQL),
    "date_continuity_gaps": (ins.date_continuity_gaps_job, ins.DATE_CONTINUITY_GAPS_SQL),
    "metric_summary": (ins.metric_summary_job, ins.METRIC_SUMMARY_SQL),
    "bounded_sample": (ins.bounded_sample_job, ins.BOUNDED_SAMPLE_SQL),
    "window_snapshots": (sn.window_snapshots_job, sn.WINDOW_SNAPSHOTS_SQL),
    "feature_table": (sn.feature_table_job, sn.FEATURE_TABLE_SQL),
    "labels": (sn.labels_job, sn.LABELS_SQL),
    "label_diagnostics": (sn.label_diagnostics_job, sn.LABEL_DIAGNOSTICS_SQL),
    "exclusion_breakdown": (sn.exclusion_breakdown_job, sn.EXCLUSION_BREAKDOWN_SQL),
    "reason_codes": (sn.reason_codes_job, sn.REASON_CODES_SQL),
    "heuristic_scores": (sn.heuristic_scores_job, sn.HEURISTIC_SCORES_SQL),
    "priority_queue": (sn.priority_queue_job, sn.PRIORITY_QUEUE_SQL),
    "chronological_split": (ev.chronological_split_job, ev.CHRONOLOGICAL_SPLIT_SQL),
    "split_ranges": (ev.split_ranges_job, ev.SPLIT_RANGES_SQL),
    "client_grouped_split": (ev.client_grouped_split_job, ev.CLIENT_GROUPED_SPLIT_SQL),
    "grouped_kfold": (ev.grouped_kfold_job, ev.GROUPED_KFOLD_SQL),
    "label_rate_by_client": (rp.label_rate_by_client_job, rp.LABEL_RATE_BY_CLIENT_SQL),
    "feature_temporal_gate": (rp.feature_temporal_gate_job, rp.FEATURE_TEMPORAL_GATE_SQL),
    "label_temporal_gate": (rp.label_temporal_gate_job, rp.LABEL_TEMPORAL_GATE_SQL),
    "daily_fact_quarantine": (ig.daily_fact_quarantine_job, ig.DAILY_FACT_QUARANTINE_SQL),
    "daily_fact_ingest": (ig.daily_fact_ingest_job, ig.DAILY_FACT_INGEST_SQL),
    "daily_fact_upsert": (ig.daily_fact_upsert_job, ins.DAILY_CURRENT_VIEW_SQL),
    "incremental_snapshot_refresh": (ig.incremental_snapshot_refresh_job, sn.WINDOW_SNAPSHOTS_SQL),
    "pseudonymised_ids": (tx.pseudonymised_ids_job, tx.PSEUDONYMISED_IDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", ["window_snapshots", "labels", "daily_current_view", "grain_duplicates",
                                  "late_arrival_report", "query_fact_validation", "referential_integrity",
                                  "daily_fact_quarantine", "priority_queue", "chronological_split"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
