"""Labels and features of hand-worked rows, with all columns and without some."""

import math

import pytest

from fadewatch.operators.features import FEATURE_NAMES, with_features
from fadewatch.operators.labels import exclusion_breakdown, with_labels
from fadewatch.plans.snapshots import score_export


def _labels(spark, columns, rows):
    return [(r.is_eligible, r.is_declining_label) for r in with_labels(spark.createDataFrame(rows, columns).coalesce(1)).collect()]


def test_labels_of_full_rows(spark):
    columns = "clicks long, impressions long, position double, active_days long, future_clicks long, future_position double, future_active_days long"
    rows = [
        ((100, 1000, 5.0, 20, 80, 5.0, 20), (True, 1)),  # clicks fall by 20%
        ((100, 1000, 5.0, 20, 81, 5.0, 20), (True, 0)),
        ((100, 1000, 5.0, 20, 100, 7.0, 20), (True, 1)),  # two positions lost
        ((100, 1000, None, 20, 100, 30.0, 20), (True, 0)),  # a position that was unknown is not lost
        ((100, 1000, 5.0, 20, None, 6.0, 20), (True, 1)),  # no future clicks count as none
        ((9, 1000, 5.0, 20, 0, 9.0, 20), (False, None)),
        ((100, 99, 5.0, 20, 0, 9.0, 20), (False, None)),
        ((100, 1000, 5.0, 13, 0, 9.0, 20), (False, None)),
        ((100, 1000, 5.0, 20, 0, 9.0, 13), (False, None)),
        ((100, 1000, 5.0, 20, None, None, 20), (False, None)),
        ((None, None, None, None, None, None, None), (False, None)),
    ]
    assert _labels(spark, columns, [r for r, _ in rows]) == [want for _, want in rows]
    reasons = dict(map(tuple, exclusion_breakdown(spark.createDataFrame([r for r, _ in rows], columns)).collect()))
    assert reasons == {"insufficient_traffic": 3, "insufficient_history": 2, "sparse_history": 2,
                       "insufficient_future_coverage": 2, "missing_future_coverage": 2}


@pytest.mark.parametrize(("columns", "row", "want"), [
    ("clicks long, impressions long", (10, 100), (True, 0)),
    ("clicks long, impressions long, trend_direction string", (10, 100, " DOWN"), (True, 1)),
    ("clicks long, impressions long, trend_direction string", (10, 100, None), (True, 0)),
    ("clicks long, impressions long, future_clicks long, trend_direction string", (10, 100, 10, "down"), (True, 0)),
    ("clicks long, impressions long, history_days long", (10, 100, 13), (False, None)),
    ("clicks long, impressions long, history_days long, active_days long", (10, 100, 13, 14), (True, 0)),
    ("clicks long, impressions long, future_days long, future_clicks long", (10, 100, 14, 8), (True, 1)),
    ("clicks long, impressions long, future_position double", (10, 100, None), (False, None)),
    ("clicks long, impressions long, future_position double", (10, 100, 50.0), (True, 0)),
])
def test_labels_without_some_columns(spark, columns, row, want):
    assert _labels(spark, columns, [row]) == [want]


FULL = ("clicks long, impressions long, position double, recent_clicks long, baseline_clicks long, recent_position double, "
        "baseline_position double, daily_impressions_mean double, daily_impressions_std double, active_days long, ga4_data_available boolean")


@pytest.mark.parametrize(("columns", "row", "want"), [
    (FULL, (7, 28, 0.5, 6, 4, 9.0, 6.0, 3.0, 2.0, 21, True), (math.log(8), math.log(29), 0.25, 1, 1, 1.5, 1.5, 0.5, 0.75, 1)),
    (FULL, (-3, 0, None, 50, 0, None, 6.0, None, 9.0, None, None), (0, 0, 0, 0, None, 10, 1, 5, 0, 0)),
    (FULL, (9, 3, 400.0, 0, 9, 0.2, 30.0, 0.0, 0.0, 40, False), (math.log(10), math.log(4), 1, 1, 100, 0, 0.1, 0, 1, 0)),
    ("clicks long, impressions long", (0, 5), (0, math.log(6), 0, 0, None, 1, 1, 0.1, 1, 1)),
    ("clicks long, impressions long, gsc_avg_position double, ga4_pageviews long, history_days long", (1, 1, 3.0, None, 2),
     (math.log(2), math.log(2), 1, 1, 3, 1, 1, 0.1, 1, 0)),
])
def test_features_of_hand_worked_rows(spark, columns, row, want):
    found = with_features(spark.createDataFrame([row], columns)).select(*FEATURE_NAMES).first()
    assert tuple(found) == pytest.approx(want)


def test_an_export_of_clicks_and_impressions_is_scored(spark):
    rows = spark.createDataFrame([("c", "a", 99, 1000), ("c", "b", 9, 1000), ("c", "d", 9999, 99), ("c", "e", 9999, 1000)],
                                 "client_id string, content_id string, clicks long, impressions long")
    score = {r.content_id: r.heuristic_score for r in score_export(rows).collect()}
    assert score == {"a": pytest.approx(0.6 * 0.5 + 0.4), "b": None, "d": None, "e": pytest.approx(1)}
