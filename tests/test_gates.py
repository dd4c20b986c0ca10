"""The leakage gate by values, the rule ranker's signals and allowed address prefixes."""

import math

import pytest
from pyspark.sql import functions as F
from fadewatch.operators.leakage import LeakageError, assert_no_leakage, gate_matrix
from fadewatch.operators.rankers import heuristic_score
from fadewatch.params import RankParams

REGISTRY = "feature_name string, status string, is_future_dependent boolean, is_target_dependent boolean"


def test_a_copy_of_the_label_is_blocked_unless_the_registry_knows_it(spark):
    registry = spark.createDataFrame([("known", "SAFE", False, False), ("watched", "CAUTION", False, False)], REGISTRY)
    copy = (F.col("id") % 3 == 0).cast("double")
    rows = spark.range(200).select(
        copy.alias("declined"), (F.col("id") % 7).cast("double").alias("fresh"), F.when(F.col("id") != 5, copy * 4 + 1).alias("leaky"),
        copy.alias("known"), copy.alias("watched"))
    names = ["known", "watched", "fresh", "leaky", "absent"]
    gate = gate_matrix(rows, names, registry, "declined")
    assert {r.feature: (r.status, r.rule) for r in gate.collect()} == {
        "known": ("SAFE", "registry"), "watched": ("CAUTION", "registry"), "fresh": ("CAUTION", "unregistered"),
        "leaky": ("BLOCKED", "correlation"), "absent": ("CAUTION", "unregistered")}
    with pytest.raises(LeakageError, match=r"input: leaky \(correlation\)$"):
        assert_no_leakage(gate)
    assert_no_leakage(gate_matrix(rows, ["known", "watched", "fresh"], registry, "declined"))


@pytest.mark.parametrize(("columns", "rows", "parts"), [
    ("clicks double, position double", [(9.0, 50.0), (-3.0, None), (None, 100.0)],
     [(math.log(10), 0.5), (0, 0.5), (0, 1)]),
    ("clicks long, avg_position_lookback double, position double", [(1, 20.0, 90.0), (3, None, 90.0)],
     [(math.log(2), 0.2), (math.log(4), 0.5)]),
    ("log_clicks_lookback double, clicks double, position_momentum_ratio double", [(2.0, 99.0, 4.0), (None, 99.0, None)],
     [(2, 4), (0, 1)]),
    ("other long", [(1,), (2,)], [(0, 0.5), (0, 0.5)]),
])
def test_rule_score_uses_the_best_signals_present(spark, columns, rows, parts):
    p = RankParams()
    peaks = [max(x) or 1 for x in zip(*parts)]
    want = sorted(p.traffic_weight * t / peaks[0] + p.decay_weight * d / peaks[1] for t, d in parts)
    got = sorted(r.heuristic_score for r in heuristic_score(spark.createDataFrame(rows, columns), p).collect())
    assert got == pytest.approx(want)
