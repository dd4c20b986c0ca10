"""Batch ingestion of the daily fact: validation, quarantine, merge batches, incremental refresh.

Tables are plain Parquet folders. Every write is either a whole-table overwrite
or a dynamic overwrite of whole partitions computed from a materialised input,
so a rerun with the same input writes the same table and a stopped run can
simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import utc_day_of_timestamp
from ..operators.current import daily_current_view
from ..operators.validation import accepted_rows, quarantined_rows
from ..operators.windows import SNAPSHOT_COLUMNS, assign_cutoffs, window_snapshots, window_snapshots_at
from ..params import DEFAULT, RunParams
from ..session import work_path
from ..sources.warehouse import DAILY_FACT_COLUMNS, DAILY_FACT_SCHEMA, read_daily_fact


def _dynamic_overwrite(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``.

    ``df`` should be range-partitioned on the partition column and then on key
    columns, so each task writes a contiguous run of partition values: small
    partitions share a task, and a large one is split across several tasks
    instead of landing in one.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


# --- validated ingest ----------------------------------------------------------------------

def ingest_daily_facts(raw: DataFrame, accepted_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write distinct valid rows partitioned by month, and rejected rows with reasons.

    Both tables are overwritten whole, so rerunning over the same input is idempotent.
    """
    accepted_rows(raw).write.mode("overwrite").partitionBy("month").parquet(accepted_path)
    quarantined_rows(raw).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return (spark.read.parquet(accepted_path).select(*DAILY_FACT_COLUMNS),
            spark.read.parquet(quarantine_path))


def daily_fact_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_path(spark, "daily_fact_ingest")
    accepted, _ = ingest_daily_facts(read_daily_fact(spark, root), f"{out}/accepted", f"{out}/quarantine")
    return accepted


def daily_fact_quarantine_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_path(spark, "daily_fact_quarantine")
    raw = read_daily_fact(spark, root)
    quarantined_rows(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# --- merging arrival batches ---------------------------------------------------------------

def load_day(c: str = "loaded_at"):
    return utc_day_of_timestamp(c)


class DailyFactTable:
    """A current table keyed on client × page × day, merged from arrival batches.

    Layout under ``path``: ``current/`` (Parquet partitioned by the report day) and
    ``progress/`` (the last applied batch). Day partitions keep a merge small: a daily
    batch mostly holds the last few report days plus rare restatements, and only
    the partitions of the days it holds are read and rewritten. A batch replaces a stored row when its
    ``loaded_at`` is greater or equal; taking the latest version per key is
    associative, so several pending batches can be merged in one step with the
    same result as merging them one by one.
    """

    PART = "_report_day"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.current_path = f"{self.path}/current"
        self.progress_path = f"{self.path}/progress"
        self.stage_root = f"{self.path}/staging"
        self.staged_path = f"{self.path}/staged"

    def last_applied(self) -> dt.date | None:
        if not _path_exists(self.spark, self.progress_path):
            return None
        row = self.spark.read.parquet(self.progress_path).agg(F.max("batch_day")).first()
        return row[0] if row else None

    def current(self) -> DataFrame:
        if not _path_exists(self.spark, self.current_path):
            return self.spark.createDataFrame([], read_schema_with_part(self.PART))
        # The declared schema keeps the day partition a string (no date inference).
        return self.spark.read.schema(read_schema_with_part(self.PART)).parquet(self.current_path)

    def table(self) -> DataFrame:
        return self.current().select(*DAILY_FACT_COLUMNS)

    def merge(self, batch: DataFrame, batch_last_day: dt.date) -> None:
        """Merge rows of one or more consecutive batches ending with ``batch_last_day``."""
        incoming = batch.select(*DAILY_FACT_COLUMNS).withColumn(
            self.PART, F.date_format(F.col("report_date"), "yyyy-MM-dd"))
        days = [r[0] for r in incoming.select(self.PART).distinct().collect()]
        stored = self.current().where(F.col(self.PART).isin(days))
        # One shuffle by day and page serves both the merge and the day partitions, and no task has to sort
        # more than its share. Without a number, tasks would be merged by their compressed size.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = stored.unionByName(incoming).repartitionByRange(tasks, "report_date", "client_hash_id", "content_hash_id")
        merged = daily_current_view(rows, list(DAILY_FACT_COLUMNS) + [self.PART])
        # Materialise before overwriting the partitions it was read from.
        stage = f"{self.stage_root}/{batch_last_day.isoformat()}"
        merged.write.mode("overwrite").parquet(stage)
        self._note(batch_last_day, self.staged_path)
        self._publish(batch_last_day)

    def _note(self, day: dt.date, path: str) -> None:
        self.spark.createDataFrame([(day,)], "batch_day date").write.mode("append").parquet(path)

    def _publish(self, day: dt.date) -> None:
        """Replace the partitions of a staged merge and record its last batch."""
        staged = self.spark.read.schema(read_schema_with_part(self.PART)).parquet(f"{self.stage_root}/{day.isoformat()}")
        _dynamic_overwrite(staged, self.current_path, self.PART)
        self._note(day, self.progress_path)

    def recover(self) -> None:
        """Publish a merge again that was staged as a whole but stopped while partitions were replaced."""
        if _path_exists(self.spark, self.staged_path):
            day, done = self.spark.read.parquet(self.staged_path).agg(F.max("batch_day")).first()[0], self.last_applied()
            if day is not None and (done is None or day > done):
                self._publish(day)


def read_schema_with_part(part: str) -> T.StructType:
    return T.StructType([*DAILY_FACT_SCHEMA.fields, T.StructField(part, T.StringType())])


def upsert_batches(raw: DataFrame, table: DailyFactTable, batches_per_merge: int | None = None,
                   stop_after: int | None = None) -> DataFrame:
    """Apply the input's arrival batches (calendar day of loaded_at, UTC) in order.

    Batches up to the last applied one are skipped, so a stopped run resumes where
    it left off; replaying an applied batch would leave the table unchanged anyway.
    ``batches_per_merge`` groups consecutive pending batches into one merge (all
    pending ones by default); ``stop_after`` ends after that many merges.
    """
    table.recover()
    days = sorted(r[0] for r in raw.select(load_day().alias("d")).distinct().collect())
    done = table.last_applied()
    pending = [d for d in days if done is None or d > done]
    step = batches_per_merge or max(len(pending), 1)
    merges = 0
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        rows = raw.where(load_day().between(F.lit(chunk[0]), F.lit(chunk[-1])))
        table.merge(rows, chunk[-1])
        merges += 1
        if stop_after is not None and merges >= stop_after:
            break
    return table.table()


def daily_fact_upsert_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table = DailyFactTable(spark, out_dir or work_path(spark, "daily_fact_upsert"))
    return upsert_batches(read_daily_fact(spark, root), table)


# --- incremental snapshot refresh ----------------------------------------------------------

def default_watermark(fact: DataFrame, days_back: int = 7) -> dt.datetime:
    """Start (00:00 UTC) of the day of the greatest loaded_at, minus ``days_back`` days."""
    last_day = fact.select(F.max(load_day())).first()[0]
    start = last_day - dt.timedelta(days=days_back)
    return dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)


class SnapshotStore:
    """Stored window snapshots partitioned by cutoff date, with the refresh watermark."""

    def __init__(self, spark: SparkSession, path: str, params: RunParams = DEFAULT):
        self.spark, self.path, self.params = spark, path.rstrip("/"), params
        self.table_path = f"{self.path}/snapshots"
        self.watermark_path = f"{self.path}/watermark"
        self.stage_root = f"{self.path}/staging"

    def build(self, fact: DataFrame, watermark: dt.datetime) -> None:
        """Store the snapshots of the rows loaded before ``watermark``."""
        snaps = window_snapshots(fact.where(F.col("loaded_at") < F.lit(watermark)), self.params.grid, self.params.windows)
        snaps.write.mode("overwrite").partitionBy("cutoff_date").parquet(self.table_path)
        self._record(watermark)

    def _record(self, watermark: dt.datetime) -> None:
        self.spark.createDataFrame([(watermark,)], "watermark timestamp").write.mode("append").parquet(self.watermark_path)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path).select(*SNAPSHOT_COLUMNS)

    def recorded_watermark(self) -> dt.datetime | None:
        """The watermark of the last build or refresh that ended: rows loaded before it are in the table."""
        if not _path_exists(self.spark, f"{self.watermark_path}/_SUCCESS"):
            return None
        micros = self.spark.read.parquet(self.watermark_path).agg(F.unix_micros(F.max("watermark"))).first()[0]
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)

    def affected_cutoffs(self, new_rows: DataFrame) -> list[dt.date]:
        days = new_rows.select("report_date").distinct()
        touched = assign_cutoffs(days, self.params.grid, self.params.windows).select("cutoff_date").distinct()
        return sorted(r[0] for r in touched.collect())

    def refresh(self, fact: DataFrame, watermark: dt.datetime) -> list[dt.date]:
        """Rebuild whole cutoff partitions touched by rows loaded at or after ``watermark``."""
        new_rows = fact.where(F.col("loaded_at") >= F.lit(watermark))
        cutoffs = self.affected_cutoffs(new_rows)
        if cutoffs:
            snaps = window_snapshots_at(fact, self.params.grid, cutoffs, self.params.windows)
            stage = f"{self.stage_root}/{int(watermark.timestamp())}"
            snaps.write.mode("overwrite").parquet(stage)
            staged = self.spark.read.parquet(stage).repartitionByRange("cutoff_date", "client_id", "content_id")
            _dynamic_overwrite(staged, self.table_path, "cutoff_date")
        self._record(watermark)
        return cutoffs


def incremental_snapshot_refresh_job(spark: SparkSession, root: str, out_dir: str | None = None,
                                     params: RunParams = DEFAULT) -> DataFrame:
    """Build snapshots from rows loaded before the watermark, then fold in the rest.

    A later run on the same ``out_dir`` starts from the recorded watermark, however long ago that was, or from
    seven days before the newest row if that is earlier.
    """
    fact = read_daily_fact(spark, root)
    watermark = default_watermark(fact)
    store = SnapshotStore(spark, out_dir or work_path(spark, "incremental_snapshot_refresh"), params)
    recorded = store.recorded_watermark()
    if recorded is None:  # also after a build that was stopped
        store.build(fact, watermark)
    store.refresh(fact, min(watermark, recorded or watermark))
    return store.table()


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

_REASONS_SQL = """concat_ws(';',
       CASE WHEN gsc_clicks < 0 THEN 'negative_clicks' END,
       CASE WHEN gsc_impressions < 0 THEN 'negative_impressions' END,
       CASE WHEN gsc_clicks > gsc_impressions THEN 'clicks_over_impressions' END,
       CASE WHEN month IS NULL OR month <> strftime(report_date, '%Y-%m') THEN 'month_mismatch' END)"""

DAILY_FACT_QUARANTINE_SQL = f"""
SELECT *, {_REASONS_SQL} AS reasons FROM (SELECT DISTINCT * FROM content_daily_performance)
WHERE {_REASONS_SQL} <> ''
"""

DAILY_FACT_INGEST_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM content_daily_performance) WHERE {_REASONS_SQL} = ''
"""
