"""Ranking metrics, running totals, splits and cutoff runs against brute-force Python on built rows.

Scores are drawn from a few values so that ties are common; some scores are null.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fadewatch.operators import metrics as M
from fadewatch.operators import splits as S
from fadewatch.operators.ordering import running_totals
from fadewatch.operators.windows import cutoff_runs
from fadewatch.params import CutoffGrid, SplitParams

SCHEMA = "client_id string, content_id string, cutoff_date date, score double, is_declining_label int"


def built_population(seed, n=400, clients=9):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        score = None if rng.random() < 0.03 else float(rng.choice([0.0, 0.1, 0.25, 0.5, 0.5, 0.9, 1.0]))
        label = 1 if rng.random() < (0.2 + 0.5 * (score or 0)) else 0
        day = dt.date(2024, 1, 1) + dt.timedelta(days=7 * rng.randrange(12))
        rows.append((f"c{rng.randrange(clients)}", f"p{i:04d}", day, score, label))
    return rows


def order_key(r):
    # Score descending with nulls last, then the key ascending.
    return (r[3] is None, -(r[3] or 0.0), r[0], r[1], r[2])


def brute_precision_recall(rows, k):
    ranked = sorted(rows, key=order_key)[:k]
    hits = sum(r[4] for r in ranked)
    pos = sum(r[4] for r in rows)
    return (hits / len(ranked) if ranked else 0.0), (hits / pos if pos else 0.0)


def brute_ap_auc(rows):
    pos = [r for r in rows if r[4] == 1]
    neg = [r for r in rows if r[4] == 0]
    val = [(-math.inf if r[3] is None else r[3]) for r in rows]
    ap = 0.0
    for t in sorted(set(val), reverse=True):
        at = [r for r, v in zip(rows, val) if v == t]
        above = [r for r, v in zip(rows, val) if v >= t]
        ap += sum(r[4] for r in at) / len(pos) * (sum(r[4] for r in above) / len(above))
    def s(r):
        return -math.inf if r[3] is None else r[3]

    wins = sum(1.0 if s(p) > s(q) else 0.5 if s(p) == s(q) else 0.0 for p in pos for q in neg)
    return round(ap, 4), round(wins / (len(pos) * len(neg)), 4)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_precision_recall_at_k(spark, seed):
    rows = built_population(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["k"]: r for r in M.precision_recall_at_k(df, "score", [1, 10, 50, 1000]).collect()}
    for k in (1, 10, 50, 1000):
        p, rec = brute_precision_recall(rows, k)
        assert got[k]["precision_at_k"] == pytest.approx(p)
        assert got[k]["recall_at_k"] == pytest.approx(rec)
        assert got[k]["n"] == len(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_average_precision_and_auc_exact_with_ties(spark, seed):
    rows = built_population(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = M.score_curves(df, "score").first()
    ap, auc = brute_ap_auc(rows)
    assert got["average_precision"] == pytest.approx(ap, abs=1e-4)
    assert got["roc_auc"] == pytest.approx(auc, abs=1e-4)


def test_grouped_average_precision_matches_per_group(spark):
    rows = built_population(7, n=600)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {r["client_id"]: r["average_precision"] for r in
           M.grouped_average_precision(df, "client_id", "score").collect()}
    for client in {r[0] for r in rows}:
        part = [r for r in rows if r[0] == client]
        if any(r[4] for r in part):
            assert got[client] == pytest.approx(brute_ap_auc(part)[0], abs=1e-4)


def test_running_totals_are_global_and_ordered(spark):
    rows = built_population(11, n=900)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    order = [F.col("cutoff_date").asc(), F.col("client_id").asc(), F.col("content_id").asc()]
    out = running_totals(df, order, {"cum_pos": F.col("is_declining_label")}).collect()
    want = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    by_pos = sorted(out, key=lambda r: r["_pos"])
    assert [r["_pos"] for r in by_pos] == list(range(len(rows)))
    assert [r["content_id"] for r in by_pos] == [r[1] for r in want]
    run = 0
    for r, w in zip(by_pos, want):
        run += w[4]
        assert r["cum_pos"] == run


def test_lift_by_decile_counts(spark):
    rows = built_population(5, n=503)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(M.lift_by_decile(df, "score").collect(), key=lambda r: r["decile"])
    ranked = sorted(rows, key=order_key)
    n = len(rows)
    for r in got:
        members = [x for i, x in enumerate(ranked) if math.floor(i * 10 / n) + 1 == r["decile"]]
        assert r["rows"] == len(members)
        assert r["positives"] == sum(x[4] for x in members)
    assert sum(r["rows"] for r in got) == n
    assert got[-1]["cumulative_recall"] == pytest.approx(1.0)


def test_chronological_split_cut_points(spark):
    rows = built_population(13, n=777)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    p = SplitParams()
    got = {(r["client_id"], r["content_id"]): r["split"] for r in S.chronological_split(df, p).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    n_train = math.floor(p.train_ratio * len(rows))
    n_val = math.floor(p.validation_ratio * len(rows))
    for i, r in enumerate(ordered):
        want = "train" if i < n_train else "validation" if i < n_train + n_val else "test"
        assert got[(r[0], r[1])] == want


def test_client_grouped_split_has_no_overlap(spark):
    rows = built_population(17, n=300, clients=11)
    df = spark.createDataFrame(rows, SCHEMA)
    split = S.client_grouped_split(df, SplitParams())
    overlap = S.client_overlap(split).first()
    assert overlap["passes"] and overlap["overlap_clients"] == 0
    clients = {r[0] for r in rows}
    assert overlap["test_clients"] == math.ceil(SplitParams().grouped_test_ratio * len(clients))
    assert split.count() == len(rows)
    folds = S.grouped_kfold(df, SplitParams()).groupBy("client_id").agg(F.countDistinct("fold")).collect()
    assert all(r[1] == 1 for r in folds)


def test_client_grouped_split_needs_two_clients(spark):
    df = spark.createDataFrame([("c0", "p1", dt.date(2024, 1, 1), 1.0, 1)], SCHEMA)
    with pytest.raises(S.SplitError):
        S.client_grouped_split(df, SplitParams())


def test_calibration_by_decile_matches_python(spark):
    rows = built_population(23, n=611)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(M.calibration_by_decile(df, "score").collect(), key=lambda r: r["decile"])
    ranked = sorted(rows, key=order_key)
    n = len(rows)
    assert [r["decile"] for r in got] == list(range(1, 11))
    for r in got:
        members = [x for i, x in enumerate(ranked) if math.floor(i * 10 / n) + 1 == r["decile"]]
        scores = [x[3] for x in members if x[3] is not None]
        rate = sum(x[4] for x in members) / len(members)
        assert r["rows"] == len(members)
        assert r["observed_rate"] == pytest.approx(rate)
        if scores:
            assert r["mean_score"] == pytest.approx(sum(scores) / len(scores))
            assert r["calibration_gap"] == pytest.approx(sum(scores) / len(scores) - rate)


def test_precision_by_group_matches_python(spark):
    rows = built_population(29, n=700, clients=6)
    # A second ranker that disagrees with the first: the reversed score.
    rows2 = [r + (None if r[3] is None else 1.0 - r[3],) for r in rows]
    df = spark.createDataFrame(rows2, SCHEMA + ", rev double").repartition(4)
    ks = [5, 20, 500]
    got = {(r["client_id"], r["k"]): r for r in M.precision_by_group(df, "client_id", ["score", "rev"], ks).collect()}
    for client in {r[0] for r in rows2}:
        part = [r for r in rows2 if r[0] == client]
        for k in ks:
            r = got[(client, k)]
            assert r["rows"] == len(part) and r["top_size"] == min(k, len(part))
            for col, idx in (("score", 3), ("rev", 5)):
                top = sorted(part, key=lambda x: (x[idx] is None, -(x[idx] or 0.0), x[1], x[2]))[:k]
                assert r[f"{col}_precision"] == pytest.approx(sum(x[4] for x in top) / len(top)), (client, k, col)


def test_cutoff_runs_split_into_consecutive_steps():
    grid = CutoffGrid(start=dt.date(2025, 1, 6), step_days=7, count=6)
    days = grid.dates()
    runs = cutoff_runs(grid, [days[5], days[0], days[1], days[3], dt.date(2030, 1, 1)])
    assert [(r.start, r.count) for r in runs] == [(days[0], 2), (days[3], 1), (days[5], 1)]
    assert all(r.step_days == 7 for r in runs)
    assert cutoff_runs(grid, []) == []


def test_curves_of_an_empty_population(spark):
    df = spark.createDataFrame([], SCHEMA)
    got = M.score_curves(df, "score").first()
    assert (got["average_precision"], got["roc_auc"]) == (0.0, 0.5)


def test_top_k_agreement_matches_python(spark):
    rows = built_population(31, n=400)
    rows2 = [r + (None if r[3] is None else round(1.0 - r[3] if i % 3 == 0 else r[3], 2),)
             for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows2, SCHEMA + ", alt double").repartition(3)
    ks = [5, 40, 1000]
    got = {r["k"]: r for r in M.top_k_agreement(df, "score", df, "alt", ks).collect()}

    def top(idx, k):
        ranked = sorted(rows2, key=lambda x: (x[idx] is None, -(x[idx] or 0.0), x[0], x[1], x[2]))
        return {(x[0], x[1], x[2]) for x in ranked[:k]}

    for k in ks:
        a, b = top(3, k), top(5, k)
        assert got[k]["overlap"] == len(a & b)
        assert got[k]["jaccard"] == pytest.approx(len(a & b) / len(a | b))
    same = M.top_k_agreement(df, "score", df, "score", ks).collect()
    assert all(r["jaccard"] == 1.0 for r in same)
