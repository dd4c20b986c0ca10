"""Facts stored by page are not shuffled, and the inventory of sources reads footers."""

import datetime as dt
from fadewatch.plans import inspection
from fadewatch.sources.warehouse import read_daily_fact, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_inventory_reads_footers_and_keeps_whole_errors(spark, tiny_dir, tmp_path):
    session = inspection._footer_session(spark)
    for name in ("content_daily_performance", "dim_content", "feature_registry"):
        assert "PushedAggregation: [COUNT" in _plan(inspection.source_totals(read_table(session, tiny_dir, name))), name
    rows = {r.source: r for r in inspection.source_inventory(spark, tiny_dir, ["content_daily_performance", "feature_registry", "absent"]).collect()}
    fact = rows["content_daily_performance"]
    assert (fact.row_count, fact.date_column) == (read_daily_fact(spark, tiny_dir).count(), "report_date")
    assert dt.date(2025, 1, 27) <= fact.date_min < fact.date_max <= dt.date(2026, 6, 30)
    assert rows["feature_registry"].date_column is None and rows["feature_registry"].row_count == 26
    assert rows["absent"].status == "UNREACHABLE" and f"{tiny_dir}/absent.parquet" in rows["absent"].error_text
