"""Queue reports against plain-Python versions built from the per-cutoff queues."""

from fadewatch.params import DEFAULT
from fadewatch.plans import reports as rp


def test_cutoff_queue_churn_matches_python(spark, small_dir):
    queues = rp.queues_at_all_cutoffs(spark, small_dir).collect()
    by_cutoff = {}
    for r in queues:
        by_cutoff.setdefault(r["cutoff_date"], {})[(r["source_client_id"], r["source_content_id"])] = \
            r["queue_priority_rank"]
    assert all(len(q) <= DEFAULT.rank.queue_size for q in by_cutoff.values())
    got = {r["cutoff_date"]: r for r in rp.cutoff_queue_churn_job(spark, small_dir).collect()}
    dates = DEFAULT.grid.dates()
    assert sorted(got) == dates[1:]
    for prev, cur in zip(dates, dates[1:]):
        a, b = by_cutoff.get(prev, {}), by_cutoff.get(cur, {})
        r = got[cur]
        assert r["previous_cutoff"] == prev
        assert r["kept"] == len(a.keys() & b.keys())
        assert r["entered"] == len(b.keys() - a.keys())
        assert r["left_queue"] == len(a.keys() - b.keys())
        assert r["kept_top20"] == sum(1 for k in a.keys() & b.keys() if a[k] <= 20 and b[k] <= 20)
