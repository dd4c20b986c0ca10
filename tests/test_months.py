"""Monthly profiles: exact counts, bounded estimates, and no second look at an old month's rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from fadewatch.plans.months import month_load_check
from fadewatch.sources.warehouse import DAILY_FACT, read_daily_fact


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_months_one_by_one_equal_all_at_once(spark, request, tmp_path, folder):
    root, out = request.getfixturevalue(folder), str(tmp_path / "profiles")
    fact = read_daily_fact(spark, root)
    months = sorted(r[0] for r in fact.select("month").distinct().collect())
    for k, own in enumerate((months[:5], months[5:6], months[6:])):  # each folder holds the new months only
        fact.where(F.col("month").isin(own)).write.parquet(f"{tmp_path}/{k}/{DAILY_FACT}.parquet")
        before = set(map(tuple, month_load_check(spark, f"{tmp_path}/{k}", out_dir=out).collect()))
        assert before == set(map(tuple, month_load_check(spark, f"{tmp_path}/{k}", out_dir=out).collect()))
        assert k == 0 or last <= before
        last = before
    assert last == set(map(tuple, month_load_check(spark, root).collect()))
    assert len(last) == len(months) * len(fact.columns)

    path = f"{root}/{DAILY_FACT}.parquet"
    for column in ("content_hash_id", "gsc_clicks", "ga4_data_available", "loaded_at"):
        want, changes = {}, None
        for month in months:
            rows, nulls, distinct = duckdb.execute(
                f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM '{path}' WHERE month = ?", [month]).fetchone()
            to_date = duckdb.execute(f"SELECT count(DISTINCT {column}) FROM '{path}' WHERE month <= ?", [month]).fetchone()[0]
            share = 100 * nulls / rows
            want[month] = (rows, share, None if changes is None else share - changes, distinct, to_date)
            changes = share
        for month, name, rows, null_pct, change, distinct, to_date, p90 in last:
            if name == column:
                n, share, moved, d, t = want[month]
                assert rows == n and null_pct == pytest.approx(share, abs=0.0051) and (change is None) == (moved is None)
                assert change is None or change == pytest.approx(moved, abs=0.011)
                assert abs(distinct - d) <= 0.05 * d + 1 and abs(to_date - t) <= 0.05 * t + 1
                assert (p90 is not None) == (column == "gsc_clicks")
