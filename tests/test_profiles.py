"""Column profiles and approximate statistics against exact counts computed with pyarrow.

Approximate answers must stay inside their stated bounds: distinct estimates within
5% of the exact count plus one, quantile values at a rank within 1% of the count plus one.
"""

import bisect
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fadewatch.plans import inspection as ins

TABLES = ("content_daily_performance", "dim_content", "content_query_90d", "dim_client_accounts",
          "feature_registry")


def hashable(v):
    if isinstance(v, list):
        return tuple(hashable(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, hashable(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def exact_columns(root):
    out = {}
    for table in TABLES:
        t = pq.read_table(f"{root}/{table}.parquet")
        for name in t.column_names:
            values = t.column(name).to_pylist()
            non_null = [hashable(v) for v in values if v is not None]
            out[(table, name)] = (len(values), len(values) - len(non_null), len(set(non_null)))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_schema_profile_counts_are_exact(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = exact_columns(root)
    got = {(r["source"], r["column_name"]): r for r in ins.schema_profile_job(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (rows, nulls, distinct) in exact.items():
        r = got[key]
        assert r["null_count"] == nulls, key
        assert r["distinct_count"] == distinct, key
        assert r["null_pct"] == pytest.approx(round(100 * nulls / max(rows, 1) + 1e-9, 2)), key
        name = key[1].lower()
        assert r["masked"] == any(m in name for m in ("hash", "id", "token", "key"))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_schema_profile_within_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = exact_columns(root)
    got = {(r["table_name"], r["column_name"]): r for r in ins.approx_schema_profile_job(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (rows, nulls, distinct) in exact.items():
        r = got[key]
        assert (r["rows"], r["null_count"]) == (rows, nulls), key
        assert abs(r["approx_distinct"] - distinct) <= 0.05 * distinct + 1, (key, r["approx_distinct"], distinct)
        if nulls == rows:
            assert r["approx_distinct"] == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_metric_quantiles_rank_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = pq.read_table(f"{root}/content_daily_performance.parquet")
    got = ins.approx_metric_quantiles_job(spark, root).collect()
    assert len(got) == len(ins.QUANTILE_METRICS) * len(ins.QUANTILE_PROBS)
    for r in got:
        values = sorted(float(v) for v in t.column(r["metric"]).to_pylist()
                        if v is not None and not (isinstance(v, float) and math.isnan(v)))
        assert r["count"] == len(values)
        if not values:
            assert r["value"] is None
            continue
        # 1-based ranks held by the value: lo..hi.
        lo = bisect.bisect_left(values, r["value"]) + 1
        hi = bisect.bisect_right(values, r["value"])
        assert hi >= lo, (r["metric"], r["value"])
        target = r["p"] * len(values)
        slack = 0.01 * len(values) + 1
        assert lo - slack <= target <= hi + slack, (r["metric"], r["p"], r["value"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_distinct_pages_within_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = pq.read_table(f"{root}/content_daily_performance.parquet",
                         columns=["client_hash_id", "month", "content_hash_id"]).to_pylist()
    counts = defaultdict(int)
    pages = defaultdict(set)
    for r in rows:
        key = (r["client_hash_id"], r["month"])
        counts[key] += 1
        if r["content_hash_id"] is not None:
            pages[key].add(r["content_hash_id"])
    got = {(r["client_hash_id"], r["month"]): r for r in ins.approx_distinct_pages_job(spark, root).collect()}
    assert set(got) == set(counts)
    for key, n in counts.items():
        assert got[key]["rows"] == n
        exact = len(pages[key])
        assert abs(got[key]["approx_pages"] - exact) <= 0.05 * exact + 1, key
