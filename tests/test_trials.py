"""The choices of features and forest settings on the warehouse tables, with few trees."""

from fadewatch.operators.forest import fit_forest
from fadewatch.operators.leakage import assert_no_leakage, gate_matrix
from fadewatch.operators.models import LABEL
from fadewatch.plans import trials
from fadewatch.plans.modeling import KEY


def _one_best(rows, order):
    assert [r for r in rows if r.selected] == [min((r for r in rows if r.validation_average_precision is not None), key=order)]


def test_the_best_forest_on_validation_rows_is_saved_and_tested(spark, small_dir, tmp_path):
    rows = trials.forest_tuning_run(spark, small_dir, out_path=str(tmp_path / "forest"), trees=8).collect()
    assert {(r.max_depth, r.class_balance) for r in rows} == {(d, b) for d in (4, 8, 12) for b in ("none", "all_rows", "per_tree")}
    _one_best(rows, lambda r: (-r.validation_average_precision, r.max_depth, r.class_balance))
    assert all((r.test_average_precision is not None) == r.selected and 0 < r.positives < r.n for r in rows)
    best = next(r for r in rows if r.selected)
    saved = spark.read.parquet(str(tmp_path / "forest"))
    assert saved.select("tree").distinct().count() == 8 and saved.agg({"node": "max"}).first()[0] < 2 << best.max_depth


def test_blocked_candidates_are_never_fitted(spark, small_dir, monkeypatch):
    fitted = []

    def fit(matrix, features, registry, kind, seed, missing):
        assert (kind, missing) == ("gbt", "learn")
        assert_no_leakage(gate_matrix(matrix, features, registry, LABEL))
        fitted.append(features)
        return fit_forest(matrix, features, KEY, trees=4, max_depth=3)

    monkeypatch.setattr(trials, "fit_on_matrix", fit)  # boosting takes a minute and a half here
    rows = trials.candidate_feature_trial(spark, small_dir).collect()
    blocked = {r.trial for r in rows if r.blocked}
    assert blocked == {"ai_referral_share"} and not blocked & {f for features in fitted for f in features}
    assert {r.trial: r.features for r in rows} == {"none": 10, "engagement_rate_lookback": 11, "content_age_days": 11, "clicks_per_word": 11,
                                                   "all": 13, "ai_referral_share": None}
    _one_best(rows, lambda r: (-r.validation_average_precision, r.features, r.trial))
    none = next(r for r in rows if r.trial == "none")
    assert all(r.gain == r.validation_average_precision - none.validation_average_precision for r in rows if not r.blocked)
    assert {r.trial for r in rows if r.test_average_precision is not None} == {"none", *(r.trial for r in rows if r.selected)}
