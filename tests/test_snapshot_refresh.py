"""The scheduled snapshot refresh ends equal to a full computation, whatever the gap between runs."""

from pyspark.sql import functions as F

from fadewatch.operators.windows import window_snapshots
from fadewatch.params import DEFAULT
from fadewatch.plans import ingest
from fadewatch.sources.warehouse import DAILY_FACT, read_daily_fact


def test_runs_months_apart_lose_no_rows(spark, tiny_dir, tmp_path, monkeypatch):
    fact = read_daily_fact(spark, tiny_dir)
    out = str(tmp_path / "out")

    def run(until: str, expected_rows=None):
        root = tmp_path / until
        fact.where(F.col("loaded_at") < until).write.parquet(f"{root}/{DAILY_FACT}.parquet")
        return {tuple(r) for r in ingest.incremental_snapshot_refresh_job(spark, str(root), out).collect()}, root

    for until in ("2025-06-01", "2025-06-02", "2025-11-15"):
        run(until)
    # a run that stops after the new partitions were written, before it records its watermark
    with monkeypatch.context() as m:
        m.setattr(ingest.SnapshotStore, "_record", lambda self, watermark: 1 / 0)
        try:
            run("2026-03-01")
        except ZeroDivisionError:
            pass
    got, root = run("2026-06-20")
    full = {tuple(r) for r in window_snapshots(read_daily_fact(spark, str(root)), DEFAULT.grid, DEFAULT.windows).collect()}
    assert got == full and len(full) > 100
