"""Identifier columns, colliding names, merged queries and recovery after a stop, on small built tables."""

import datetime as dt

import pytest

from fadewatch.operators import dimensions as D
from fadewatch.operators.leakage import gate_matrix
from fadewatch.operators.splits import SplitError, assert_no_overlap, client_overlap
from fadewatch.plans import ingest as ig
from fadewatch.session import work_path
from fadewatch.sources.warehouse import  read_daily_fact, read_table


def test_queries_of_a_page_under_two_clients_are_merged(spark):
    rows = [("c2", "p", "q1", 5, 1), ("c1", "p", "q1", 4, None), ("c1", "p", "q2", 8, 0), ("c1", "p", None, 99, 0)]
    current = spark.createDataFrame(
        rows, "client_hash_id string, content_hash_id string, query_hash_id string, impressions_90d long, clicks_90d long")
    found = [tuple(r) for r in D.top_queries_per_page(current).orderBy("query_rank").collect()]
    assert found == [("c1", "p", 1, "q1", 9, 1), ("c1", "p", 2, "q2", 8, 0)]


def test_strictest_of_colliding_registry_names_decides(spark):
    registry = spark.createDataFrame(
        [("Page_Depth", "SAFE", False, False), (" page_depth ", "BLOCKED", False, False)],
        "feature_name string, status string, is_future_dependent boolean, is_target_dependent boolean")
    for order in (registry, registry.orderBy("status")):
        rows = spark.createDataFrame([(1, 0), (2, 1)], "page_depth int, declined int")
        assert gate_matrix(rows, ["page_depth"], order.coalesce(1), "declined").first()["status"] == "BLOCKED"


def test_overlap_stops_a_strict_run(spark):
    rows = spark.createDataFrame([("a", "train"), ("a", "test"), ("b", "train")], "client_id string, split string")
    with pytest.raises(SplitError):
        assert_no_overlap(client_overlap(rows))


def test_a_merge_that_stopped_while_replacing_partitions_is_completed(spark, tiny_dir, monkeypatch):
    fact = read_daily_fact(spark, tiny_dir).where("report_date >= '2026-06-20'")
    expected = sorted(map(str, ig.upsert_batches(fact, ig.DailyFactTable(spark, work_path(spark, "upsert"))).collect()))
    path = work_path(spark, "upsert")
    with monkeypatch.context() as broken:
        broken.setattr(ig, "_dynamic_overwrite", lambda *a: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            ig.upsert_batches(fact, ig.DailyFactTable(spark, path))
    table = ig.DailyFactTable(spark, path)
    assert sorted(map(str, ig.upsert_batches(fact.where("false"), table).collect())) == expected
    assert isinstance(table.last_applied(), dt.date)
