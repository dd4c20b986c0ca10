"""Daily rows are gathered by page in as many tasks as the session asks for, and arrivals are counted right."""

import datetime as dt

from pyspark.sql import functions as F
from fadewatch.plans.ingest import DailyFactTable, upsert_batches
from fadewatch.session import work_path
from fadewatch.sources.warehouse import DAILY_FACT_SCHEMA


def built_fact(spark, arrivals):
    """Made-up daily rows: (page, day of March 2025, day of March on which the row arrived)."""
    rows = [("c", page, dt.date(2025, 3, day), "2025-03", dt.datetime(2025, 3, loaded, 12, tzinfo=dt.timezone.utc))
            for page, day, loaded in arrivals]
    fact = spark.createDataFrame(rows, "client_hash_id string, content_hash_id string, report_date date, month string, loaded_at timestamp")
    return fact.select(*[F.col(f.name) if f.name in fact.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in DAILY_FACT_SCHEMA.fields])


def test_a_merge_is_staged_by_day(spark):
    # made-up rows: each staged file holds days of its own, so the day partitions need no further shuffle
    fact = built_fact(spark, [(f"page {i}", day, loaded) for i in range(5) for day in range(1, 29) for loaded in (29, 30)])
    table = DailyFactTable(spark, work_path(spark, "staged_by_day"))
    merged = upsert_batches(fact, table)
    assert merged.count() == 5 * 28 and {r[0].day for r in merged.select("loaded_at").distinct().collect()} == {30}
    staged = spark.read.parquet(f"{table.stage_root}/2025-03-30").groupBy(F.input_file_name()).agg(F.min("report_date"), F.max("report_date"))
    spans = sorted((first, last) for _, first, last in staged.collect())
    assert len(spans) > 1 and all(last <= first for (_, last), (first, _) in zip(spans, spans[1:]))
