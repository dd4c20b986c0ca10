"""The forest on built rows: equal under any partitioning, nested by depth, balanced by each draw, and better than chance."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fadewatch.operators import metrics as M
from fadewatch.operators.forest import _draws, fit_forest
from fadewatch.operators.models import ModelError

from .test_models import FEATURES, SCHEMA, built_rows

KEY = ("client_id", "content_id")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(built_rows(5, 1500), SCHEMA)


def test_forest_is_equal_under_any_partitioning_and_nested_by_depth(spark, rows, tmp_path):
    one, other = (fit_forest(df, FEATURES, KEY, trees=12, max_depth=5) for df in (rows.coalesce(1), rows.orderBy(F.rand(4)).repartition(7)))
    for a, b in ((one.split_on, other.split_on), (one.split_at, other.split_at), (one.share, other.share)):
        assert np.array_equal(a, b, equal_nan=True)
    test = spark.createDataFrame(built_rows(6, 800), SCHEMA)
    scored = one.score(test, "s")
    assert M.score_curves(scored, "s").first()["roc_auc"] > 0.85
    assert scored.columns == [*test.columns, "s"] and scored.where("s between 0 and 1").count() == 800
    low, cut = fit_forest(rows, FEATURES, KEY, trees=12, max_depth=2), one.cut_at(2)
    assert np.array_equal(low.split_on, cut.split_on) and np.array_equal(low.share, cut.share, equal_nan=True)
    assert sorted(low.score(test, "s").collect(), key=str) == sorted(cut.score(test, "s").collect(), key=str)
    one.save(rows, str(tmp_path / "forest"))
    saved = spark.read.parquet(str(tmp_path / "forest"))
    assert saved.where("node = 1").count() == 12 and saved.where("feature is not null").count() == int((one.split_on >= 0).sum())


def test_every_tree_balances_its_own_draw(rows):
    keys = rows.select(F.xxhash64(*KEY), "is_declining_label").collect()
    draws = _draws(np.array([k for k, _ in keys]), 20, 42)
    assert abs(draws.mean() - 1) < 0.02 and abs(draws.var() - 1) < 0.05
    label = np.array([y for _, y in keys])
    drawn = np.stack([draws[label == c].sum(0) for c in (0, 1)], 1)
    shares = {b: fit_forest(rows, FEATURES, KEY, balance=b, trees=20, max_depth=1).share[:, 1] for b in ("none", "all_rows", "per_tree")}
    assert np.allclose(shares["none"], drawn[:, 1] / drawn.sum(1))
    weighed = drawn / [(label == 0).sum(), (label == 1).sum()]
    assert np.allclose(shares["all_rows"], weighed[:, 1] / weighed.sum(1)) and np.allclose(shares["per_tree"], 0.5)


def test_odd_training_rows(spark, rows):
    rng = random.Random(1)
    odd = [(None, None, None, float("nan") if i % 3 else None, rng.random(), None, i % 2) for i in range(60)]  # equal keys, missing values
    fit_forest(spark.createDataFrame(odd, SCHEMA), FEATURES, KEY, trees=3, max_depth=2).score(rows, "s").count()
    for bad in (rows.limit(0), rows.where("is_declining_label = 1")):
        with pytest.raises(ModelError):
            fit_forest(bad, FEATURES, KEY)
