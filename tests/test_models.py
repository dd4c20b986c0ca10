"""Exact quantiles and the stability index against numpy, and the classifiers on held-out built rows.

The built rows carry one informative feature (``signal``), one weak feature and one
noise feature, with some values missing; a fitted model must rank held-out rows
well above chance, and the forest must rank ``signal`` as its most important input.
"""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fadewatch.operators import metrics as M
from fadewatch.operators.models import ModelError, fit_model, training_medians
from fadewatch.operators.stats import exact_quantiles, stability_index
from fadewatch.plans import evaluation, modeling

FEATURES = ("signal", "weak", "noise")
SCHEMA = "client_id string, content_id string, cutoff_date date, signal double, weak double, noise double, " \
         "is_declining_label int"


def built_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        signal, weak, noise = rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)
        label = 1 if 2.5 * signal + 0.5 * weak + rng.gauss(0, 1) > 1.0 else 0
        if rng.random() < 0.05:
            weak = None
        if rng.random() < 0.02:
            noise = None
        rows.append((f"c{i % 7}", f"p{i}", dt.date(2025, 3, 1), signal, weak, noise, label))
    return rows


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.randrange(5)}", None if rng.random() < 0.1 else float(rng.randrange(40))) for _ in range(2000)]
    rows.append(("single", 7.0))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "g", "v", probs).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        for p in probs:
            if not vals:
                assert (g, p) not in got
            else:
                assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)))


def test_training_medians_fill_every_feature(spark):
    rows = built_rows(1, 301)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("empty", F.lit(None).cast("double"))
    med = training_medians(df, FEATURES + ("empty",))
    for i, f in enumerate(FEATURES):
        vals = [r[3 + i] for r in rows if r[3 + i] is not None]
        assert med[f] == pytest.approx(float(np.median(vals)))
    assert med["empty"] == 0.0


@pytest.mark.parametrize("kind", ["lr", "rf", "gbt"])
def test_models_rank_held_out_rows(spark, kind):
    train = spark.createDataFrame(built_rows(10, 1500), SCHEMA)
    held_out = spark.createDataFrame(built_rows(11, 600), SCHEMA)
    model = fit_model(train, FEATURES, kind=kind, seed=42)
    scored = model.score(held_out, "p")
    stats = scored.agg(F.count(F.when(F.col("p").isNull(), 1)).alias("nulls"),
                       F.min("p").alias("lo"), F.max("p").alias("hi")).first()
    assert stats["nulls"] == 0 and 0.0 <= stats["lo"] and stats["hi"] <= 1.0
    curves = M.score_curves(scored, "p").first()
    assert curves["roc_auc"] > 0.85, curves
    if kind in ("rf", "gbt"):
        imp = dict(model.importances())
        assert max(imp, key=imp.get) == "signal"


def test_single_class_training_rows_fail(spark):
    rows = [r[:-1] + (0,) for r in built_rows(2, 50)]
    with pytest.raises(ModelError):
        fit_model(spark.createDataFrame(rows, SCHEMA), FEATURES, kind="rf")


def test_stability_index_matches_numpy(spark):
    rng = random.Random(5)
    ref = [(rng.gauss(0, 1), None if rng.random() < 0.05 else float(rng.randrange(3))) for _ in range(800)]
    cur = [(rng.gauss(0.8, 1), None if rng.random() < 0.2 else float(rng.randrange(3))) for _ in range(500)]
    schema = "a double, b double"
    got = {r["feature"]: r for r in stability_index(spark.createDataFrame(ref, schema),
                                                    spark.createDataFrame(cur, schema), ["a", "b"]).collect()}
    for i, f in enumerate(("a", "b")):
        rv = [r[i] for r in ref]
        cv = [r[i] for r in cur]
        edges = sorted(set(np.quantile([v for v in rv if v is not None], [j / 10 for j in range(1, 10)])))

        def shares(vals):
            bins = [-1 if v is None else sum(v > e for e in edges) for v in vals]
            return {b: bins.count(b) / len(vals) for b in set(bins)}

        p, q = shares(rv), shares(cv)
        psi = sum((max(q.get(b, 0), 1e-4) - max(p.get(b, 0), 1e-4))
                  * np.log(max(q.get(b, 0), 1e-4) / max(p.get(b, 0), 1e-4)) for b in set(p) | set(q))
        assert got[f]["psi"] == pytest.approx(psi, rel=1e-9)
        assert (got[f]["reference_rows"], got[f]["current_rows"]) == (len(ref), len(cur))
    assert got["a"]["level"] == "shift"


def test_comparison_of_both_regimes_agrees_with_the_rule_reports(spark, small_dir):
    rows = {(r.evaluation, r.k): r for r in modeling.evaluation_two_regimes_job(spark, small_dir).collect()}
    rule = evaluation.ranker_metrics_job(spark, small_dir).collect()
    curves = {r.evaluation: r for r in evaluation.ranker_curves_job(spark, small_dir).collect()}
    assert set(rows) == {(r.evaluation, r.k) for r in rule}
    for r in rule:
        both = rows[r.evaluation, r.k]
        assert (both.baseline_precision, both.baseline_recall) == (r.precision_at_k, r.recall_at_k)
        assert both.baseline_average_precision == curves[r.evaluation].average_precision
        assert both.lift == pytest.approx(both.model_precision / both.baseline_precision, abs=0.0051)


def test_shuffling_a_constant_feature_has_no_importance(spark, small_dir):
    rows = {r.feature: r for r in modeling.permutation_importance_job(spark, small_dir, repeats=2).collect()}
    assert len(rows) == 10 and sorted(r["rank"] for r in rows.values()) == list(range(1, 11))
    # Every eligible page of these tables has a position.
    assert rows["position_available"].importance_mean == pytest.approx(0, abs=1e-12)


def test_boosting_learns_from_missing_values(spark):
    """Made-up rows: a missing value of ``gap`` marks positives; its three known values, the median among them, say nothing."""
    rng, rows = random.Random(8), []
    for i in range(3000):
        label = int(rng.random() < 0.4)
        gap = None if rng.random() < (0.7 if label else 0.1) else rng.choice((-1.0, 0.0, 1.0))
        rows.append((f"c{i % 7}", f"p{i}", dt.date(2025, 3, 1), None if i % 50 == 0 else rng.gauss(0, 1), gap, rng.gauss(0, 1), label))
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("at", F.col("content_id").substr(2, 9).cast("int"))
    train, test = frame.where("at < 2000"), frame.where("at >= 2000")
    auc = {}
    for missing in ("median", "learn"):
        model = fit_model(train, FEATURES, kind="gbt", missing=missing)
        scored = model.score(test, "s")
        assert scored.columns == [*test.columns, "s"] and scored.where("s between 0 and 1").count() == 1000
        auc[missing] = M.score_curves(scored, "s").first()["roc_auc"]
        assert [name for name, _ in model.importances()] == list(FEATURES)
    assert auc["learn"] > 0.75 and auc["learn"] > auc["median"] + 0.02
    with pytest.raises(ModelError):
        fit_model(train, FEATURES, kind="lr", missing="learn")
