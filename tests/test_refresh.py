"""Refresh planning, today's scores, the gate on a feature matrix and the release of texts."""

import math

import pytest
from pyspark.sql import functions as F

from fadewatch.operators.leakage import LeakageError, gate_matrix
from fadewatch.operators.ordering import with_position
from fadewatch.plans import refresh as rf
from fadewatch.plans.snapshots import FEATURE_EXPRESSIONS_SQL, WINDOW_SNAPSHOTS_SQL
from fadewatch.plans.texts import text_release_run

from .compare import duck


def test_positions_number_all_rows_in_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("n")).repartition(7)
    assert with_position(rows, [F.col("n").desc()]).where("_pos != 999 - n").count() == 0
    assert with_position(rows.where("n < 0"), [F.col("n").asc()]).count() == 0


def test_calendar_equals_planning_week_by_week(spark, small_dir):
    weekly = WINDOW_SNAPSHOTS_SQL.replace("28 * k", "7 * k").replace("range(17)", "range(71)")
    rows = duck(small_dir, f"SELECT client_id, content_id, cutoff_date, {FEATURE_EXPRESSIONS_SQL} FROM ({weekly}) "
                           "WHERE impressions >= 100 AND clicks >= 10")
    want, last = [], {}
    for day, week in rows.groupby("cutoff_date"):
        t, d = week.log_clicks_lookback, week.position_momentum_ratio
        scores = 0.6 * t / t.max() + 0.4 * d / d.max()
        ranked = sorted((-math.floor(s * 1e4 + 0.5) / 1e4, p, c) for s, p, c in zip(scores, week.content_id, week.client_id))
        free = [(c, p) for _, p, c in ranked if (c, p) not in last or (day - last[c, p]).days >= 90]
        for rank, page in enumerate(free[:50], 1):
            want.append((day.date(), rank, *page, last[page].date() if page in last else None))
            last[page] = day
    got = [(r.cutoff_date, r.queue_priority_rank, r.client_id, r.content_id, r.previous_plan_date)
           for r in rf.refresh_calendar(spark, small_dir).collect()]
    assert sorted(got, key=lambda r: r[:2]) == want


def test_current_pages_are_ranked_and_the_head_is_published(spark, small_dir, tmp_path):
    rows = rf.current_page_scoring_run(spark, small_dir, out_path=str(tmp_path)).collect()
    rows.sort(key=lambda r: r.queue_priority_rank)
    assert [r.queue_priority_rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(0 <= r.risk_score <= 1 and (r.recommended_action is None) == (r.queue_priority_rank > 50) for r in rows)
    queue = spark.read.parquet(str(tmp_path / "queue")).orderBy("queue_priority_rank").collect()
    assert [r.source_content_id for r in queue] == [r.content_id for r in rows[:50]]


def test_matrix_gate_stops_a_fit_and_names_the_reasons(spark):
    label = (F.col("id") % 3 == 0).cast("int")
    matrix = spark.range(300).select(label.alias("is_declining_label"), (label * 2 + 1).alias("copy"), (F.col("id") % 7).alias("week"),
                                     F.lit(1.0).alias("flat"), F.rand(1).alias("future_clicks_sum"), F.rand(2).alias("page_id"))
    registry = spark.createDataFrame([(" Week", "safe", False, False), ("week ", "caution", False, False)],
                                     "feature_name string, status string, is_future_dependent boolean, is_target_dependent boolean")
    features = [c for c in matrix.columns if c != "is_declining_label"]
    found = {r.feature: (r.status, r.rule) for r in gate_matrix(matrix, features, registry, "is_declining_label").collect()}
    assert found == {"copy": ("BLOCKED", "correlation"), "week": ("CAUTION", "registry"), "flat": ("CAUTION", "unregistered"),
                     "future_clicks_sum": ("BLOCKED", "blocked_term"), "page_id": ("BLOCKED", "identifier")}
    with pytest.raises(LeakageError, match=r"(?=.*copy \(correlation\))(?=.*page_id \(identifier\))"):
        rf.fit_on_matrix(matrix, features, registry)


def test_only_clean_records_are_released(spark, tmp_path):
    # All texts, addresses and tokens here are made up for the test.
    tables = {
        "documents": ("doc_id long, text string", [(1, "plain words"), (1, "plain words"), (2, None), (3, "we reach 0.72 precision")]),
        "pages": ("page_id long, url string, html string", [(1, "https://www.shop.invented/a", "<p>hi</p>"),
                                                            (2, "http://other.invented/b", "<p>hi</p>")]),
        "conversations": ("conv_id long, turn long, text string", [(7, 0, "HF_TOKEN=hf_abcdefghijklmnopqrstuvwxyz"), (7, 1, "ok")]),
        "feature_registry": ("feature_name string, notes string", [("clicks", None)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = text_release_run(spark, str(tmp_path), out_path=str(tmp_path / "out"))
    got = sorted((r.source, r.row_id, -1 if r.turn is None else r.turn, r.released) for r in out.collect())
    assert got == [("conversations", "7", 0, False), ("conversations", "7", 1, True), ("documents", "1", -1, True),
                   ("documents", "1", -1, True), ("documents", "2", -1, True), ("documents", "3", -1, False),
                   ("feature_registry", "clicks", -1, True), ("pages", "1", -1, True), ("pages", "2", -1, False)]
    assert "text" in spark.read.parquet(str(tmp_path / "out" / "released")).columns
    assert not {"text", "url"} & set(spark.read.parquet(str(tmp_path / "out" / "held")).columns)
