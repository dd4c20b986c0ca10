"""Discovery, profiling and data-quality jobs over the warehouse tables."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..operators import dimensions as D
from ..operators import quality as Q
from ..operators.current import daily_current_view
from ..sources.warehouse import (
    DAILY_FACT, DIM_CLIENT, DIM_CONTENT, FEATURE_REGISTRY, QUERY_90D, WAREHOUSE_TABLES, read_daily_fact,
    read_table,
)


def warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in WAREHOUSE_TABLES}


INVENTORY_SCHEMA = ("source string, status string, error_text string, column_count int, row_count long, date_column string, "
                    "date_min date, date_max date")


def _footer_session(spark: SparkSession) -> SparkSession:
    """A session of its own that answers counts, minima and maxima from the statistics in Parquet footers."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def source_totals(df: DataFrame) -> DataFrame:
    """One row: number of rows, and the first and last value of the first date column."""
    date_col = Q.first_date_column(df)
    ends = [F.min(date_col), F.max(date_col)] if date_col else [F.lit(None), F.lit(None)]
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), *(end.alias(name) for end, name in zip(ends, ("first", "last"))))
    return totals.select("row_count", F.col("first").cast("date").alias("date_min"), F.col("last").cast("date").alias("date_max"))


def source_inventory(spark: SparkSession, root: str, names=WAREHOUSE_TABLES) -> DataFrame:
    """Probe each source: readable or not, columns, rows and the date range of its first date column.

    Rows and dates come from the files' footers, so no data page is read; only a range of timestamps, which
    footers lack, reads that one column.
    """
    rows, session = [], _footer_session(spark)
    for name in names:
        try:
            df = read_table(session, root, name)
            totals = source_totals(df).first()
            rows.append((name, "REACHABLE", None, len(df.columns), totals["row_count"], Q.first_date_column(df),
                         totals["date_min"], totals["date_max"]))
        except PySparkException as exc:
            rows.append((name, "UNREACHABLE", f"{type(exc).__name__}: {exc}", None, None, None, None, None))
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def grain_check_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.grain_check(read_daily_fact(spark, root))


def grain_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.grain_duplicates(read_daily_fact(spark, root))


def schema_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.schema_profile(warehouse(spark, root)).select(
        "source", "column_name", "data_type", "null_count", "null_pct", "distinct_count", "column_class", "masked")


def missingness_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.missingness_audit(warehouse(spark, root))


def approx_schema_profile_job(spark: SparkSession, root: str) -> DataFrame:
    prof = Q.schema_profile(warehouse(spark, root), approx=True)
    return prof.select(
        F.col("source").alias("table_name"), "column_name", "data_type",
        "rows", "null_count", "null_pct", F.col("distinct_count").alias("approx_distinct"))


def zero_inflation_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.zero_inflation(read_daily_fact(spark, root))


def metric_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.metric_summary(read_daily_fact(spark, root))


QUANTILE_METRICS = ("gsc_clicks", "gsc_impressions", "gsc_avg_position", "ga4_pageviews", "ga4_total_engagement_sec")
QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_metric_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_metric_quantiles(read_daily_fact(spark, root), QUANTILE_METRICS, QUANTILE_PROBS)


def approx_distinct_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_distinct_pages(read_daily_fact(spark, root))


def identifier_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """Client, content and date columns of the fact, page and query tables, found by the keys they hold."""
    tables = {n: read_table(spark, root, n) for n in (DAILY_FACT, DIM_CONTENT, QUERY_90D)}
    keys = {"client_id": read_table(spark, root, DIM_CLIENT).select("client_hash_id"),
            "content_id": read_table(spark, root, DIM_CONTENT).select("content_hash_id")}
    return Q.identifier_candidates(spark, tables, keys)


def identifier_diagnostics_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.identifier_diagnostics(read_daily_fact(spark, root))


def performance_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.performance_fields(spark, read_table(spark, root, DAILY_FACT).schema)


def canonical_roles_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.canonical_roles(read_daily_fact(spark, root))


def date_continuity_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.date_continuity_gaps(read_daily_fact(spark, root))


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_arrival_report(read_daily_fact(spark, root))


def bounded_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.bounded_sample(read_daily_fact(spark, root))


def daily_current_view_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_current_view(read_daily_fact(spark, root))


def content_current_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return D.content_current_dimension(read_table(spark, root, DIM_CONTENT))


def query_current_window_job(spark: SparkSession, root: str) -> DataFrame:
    return D.query_current_window(read_table(spark, root, QUERY_90D))


def query_fact_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return D.query_fact_validation(read_table(spark, root, QUERY_90D))


def page_query_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return D.page_query_summary(D.query_current_window(read_table(spark, root, QUERY_90D)))


def top_queries_per_page_job(spark: SparkSession, root: str) -> DataFrame:
    return D.top_queries_per_page(D.query_current_window(read_table(spark, root, QUERY_90D)))


def referential_integrity_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Ids that are missing from their dimension or filed under another client; a strict run fails on any."""
    report = D.referential_integrity(read_daily_fact(spark, root), read_table(spark, root, QUERY_90D),
                                     read_table(spark, root, DIM_CONTENT), read_table(spark, root, DIM_CLIENT))
    if strict:
        assert_referential_integrity(report)
    return report


class IntegrityError(ValueError):
    """The warehouse has ids missing from their dimensions."""


def assert_referential_integrity(report: DataFrame) -> None:
    bad = report.limit(1).collect()
    if bad:
        raise IntegrityError(f"referential integrity fails, first finding: {bad[0]['source']} / {bad[0]['rule']}")


def client_access_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return D.client_access_consistency(read_daily_fact(spark, root), read_table(spark, root, DIM_CLIENT))


def leakage_audit_job(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.leakage import leakage_audit

    return leakage_audit(read_table(spark, root, FEATURE_REGISTRY))


def null_pct(count_col: str, rows_col: str):
    return round_half_up(F.lit(100.0) * F.col(count_col) / F.greatest(F.col(rows_col), F.lit(1)), 2)


# --- reference SQL (DuckDB dialect) over the warehouse tables -----------------------------

GRAIN_CHECK_SQL = """
SELECT sum(n) AS total_rows, count(*) AS distinct_grain, sum(n) - count(*) AS duplicate_rows,
       sum(n) = count(*) AS grain_holds, min(dmin) AS min_date, max(dmax) AS max_date
FROM (SELECT count(*) AS n, min(report_date) AS dmin, max(report_date) AS dmax
      FROM content_daily_performance GROUP BY client_hash_id, content_hash_id, report_date)
"""

GRAIN_DUPLICATES_SQL = """
SELECT client_hash_id, content_hash_id, report_date, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM content_daily_performance d
                              WHERE d.client_hash_id IS NOT DISTINCT FROM f.client_hash_id
                                AND d.content_hash_id IS NOT DISTINCT FROM f.content_hash_id
                                AND d.report_date IS NOT DISTINCT FROM f.report_date)) AS distinct_rows,
       count(DISTINCT loaded_at) AS distinct_loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM content_daily_performance f GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

ZERO_INFLATION_SQL = """
SELECT 'gsc_clicks' AS metric, count(*) FILTER (WHERE gsc_clicks = 0) AS zero_rows, count(*) AS rows,
       round(100.0 * count(*) FILTER (WHERE gsc_clicks = 0) / count(*), 2) AS zero_pct
FROM content_daily_performance
UNION ALL
SELECT 'gsc_impressions', count(*) FILTER (WHERE gsc_impressions = 0), count(*),
       round(100.0 * count(*) FILTER (WHERE gsc_impressions = 0) / count(*), 2)
FROM content_daily_performance
"""

DAILY_CURRENT_VIEW_SQL = """
SELECT * FROM content_daily_performance
QUALIFY row_number() OVER (PARTITION BY client_hash_id, content_hash_id, report_date ORDER BY loaded_at DESC) = 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT *, epoch_us(loaded_at) >= (epoch(report_date) + 5 * 86400) * 1000000 AS late,
                  CAST(timezone('UTC', loaded_at) AS DATE) - report_date AS lag
           FROM content_daily_performance),
m AS (SELECT month, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows, max(lag) AS max_lag_days
      FROM f GROUP BY month),
d AS (SELECT month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM content_daily_performance) GROUP BY month),
r AS (SELECT month, count(*) AS restated_keys FROM (
          SELECT month, client_hash_id, content_hash_id, report_date FROM content_daily_performance
          GROUP BY ALL HAVING count(DISTINCT loaded_at) >= 2) GROUP BY month)
SELECT m.month, m.rows, m.late_rows, m.rows - d.distinct_rows AS exact_duplicate_rows,
       coalesce(r.restated_keys, 0) AS restated_keys, m.max_lag_days
FROM m JOIN d USING (month) LEFT JOIN r USING (month)
"""

QUERY_CURRENT_WINDOW_SQL = """
SELECT * EXCLUDE (_latest) FROM (
    SELECT *, max(window_end) OVER (PARTITION BY content_hash_id) AS _latest FROM content_query_90d)
WHERE window_end = _latest
"""

QUERY_FACT_VALIDATION_SQL = """
WITH q AS (SELECT *, max(window_end) OVER (PARTITION BY content_hash_id) AS _latest FROM content_query_90d),
f AS (
    SELECT 'clicks_over_impressions' AS rule, content_hash_id FROM q
    WHERE clicks_90d > impressions_90d OR clicks_last30 > impressions_last30 OR clicks_prev30 > impressions_prev30
    UNION ALL SELECT 'parts_over_total', content_hash_id FROM q
    WHERE impressions_last30 + impressions_prev30 > impressions_90d
    UNION ALL SELECT 'window_length', content_hash_id FROM q WHERE window_end - window_start <> 89
    UNION ALL SELECT 'stale_window', content_hash_id FROM q WHERE window_end < _latest
    UNION ALL SELECT 'anonymous_query', content_hash_id FROM q WHERE query_hash_id IS NULL),
rules AS (SELECT * FROM (VALUES ('clicks_over_impressions'), ('parts_over_total'), ('window_length'),
                                ('stale_window'), ('anonymous_query')) v(rule))
SELECT rules.rule, count(f.rule) AS rows, count(DISTINCT f.content_hash_id) AS pages
FROM rules LEFT JOIN f USING (rule) GROUP BY rules.rule
"""

PAGE_QUERY_SUMMARY_SQL = f"""
SELECT client_hash_id, content_hash_id, max(window_end) AS window_end, count(*) AS query_rows,
       count(*) FILTER (WHERE query_hash_id IS NULL) AS anonymous_rows,
       count(DISTINCT query_hash_id) AS distinct_queries,
       sum(coalesce(impressions_90d, 0)) AS impressions_90d, sum(coalesce(clicks_90d, 0)) AS clicks_90d,
       sum(coalesce(clicks_last30, 0)) AS clicks_last30, sum(coalesce(clicks_prev30, 0)) AS clicks_prev30,
       (sum(coalesce(clicks_last30, 0)) - sum(coalesce(clicks_prev30, 0)))
           / greatest(sum(coalesce(clicks_prev30, 0)), 1) AS click_change,
       coalesce(max(coalesce(impressions_90d, 0)), 0) / greatest(sum(coalesce(impressions_90d, 0)), 1)
           AS top_query_share
FROM ({QUERY_CURRENT_WINDOW_SQL}) GROUP BY 1, 2
"""

TOP_QUERIES_PER_PAGE_SQL = f"""
SELECT client_hash_id, content_hash_id, query_rank, query_hash_id, impressions_90d, clicks_90d FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY content_hash_id
                                      ORDER BY impressions_90d DESC, clicks_90d DESC, query_hash_id)
                   AS INTEGER) AS query_rank
    FROM (SELECT min(client_hash_id) AS client_hash_id, content_hash_id, query_hash_id,
                 sum(coalesce(impressions_90d, 0)) AS impressions_90d, sum(coalesce(clicks_90d, 0)) AS clicks_90d
          FROM ({QUERY_CURRENT_WINDOW_SQL}) WHERE query_hash_id IS NOT NULL GROUP BY 2, 3))
WHERE query_rank <= 5
"""

CLIENT_ACCESS_CONSISTENCY_SQL = """
WITH f AS (SELECT client_hash_id, count(*) AS fact_rows, bool_or(coalesce(client_has_gsc, false)) AS fact_has_gsc,
                  bool_or(coalesce(client_has_ga4, false)) AS fact_has_ga4,
                  count(gsc_impressions) AS gsc_metric_rows, count(ga4_pageviews) AS ga4_metric_rows
           FROM content_daily_performance GROUP BY 1)
SELECT c.client_hash_id, coalesce(f.fact_rows, 0) AS fact_rows, c.has_gsc_access, c.has_ga4_access,
       f.fact_has_gsc, f.fact_has_ga4, coalesce(f.gsc_metric_rows, 0) AS gsc_metric_rows,
       coalesce(f.ga4_metric_rows, 0) AS ga4_metric_rows,
       coalesce(f.fact_rows, 0) > 0 AND coalesce(
           c.has_gsc_access IS DISTINCT FROM f.fact_has_gsc OR c.has_ga4_access IS DISTINCT FROM f.fact_has_ga4
           OR (NOT c.has_gsc_access AND f.gsc_metric_rows > 0) OR (NOT c.has_ga4_access AND f.ga4_metric_rows > 0),
           false) AS mismatch
FROM dim_client_accounts c LEFT JOIN f USING (client_hash_id)
"""

_INTEGRITY_PART = """
SELECT '{src}' AS source, 'unknown_client' AS rule, client_hash_id AS id_value, count(*) AS rows FROM {src} s
WHERE client_hash_id IS NOT NULL AND client_hash_id NOT IN (SELECT client_hash_id FROM dim_client_accounts)
GROUP BY 3"""
_INTEGRITY_PAGE = """
SELECT '{src}', 'unknown_page', content_hash_id, count(*) FROM {src}
WHERE content_hash_id IS NOT NULL
  AND content_hash_id NOT IN (SELECT content_hash_id FROM dim_content WHERE content_hash_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT '{src}', 'page_client_mismatch', content_hash_id, count(*) FROM {src} s
WHERE content_hash_id IS NOT NULL AND client_hash_id IS NOT NULL
  AND content_hash_id IN (SELECT content_hash_id FROM dim_content)
  AND NOT EXISTS (SELECT 1 FROM dim_content d WHERE d.content_hash_id = s.content_hash_id
                                             AND d.client_hash_id = s.client_hash_id)
GROUP BY 3"""

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join([
    _INTEGRITY_PART.format(src="content_daily_performance"), _INTEGRITY_PAGE.format(src="content_daily_performance"),
    _INTEGRITY_PART.format(src="content_query_90d"), _INTEGRITY_PAGE.format(src="content_query_90d"),
    _INTEGRITY_PART.format(src="dim_content"),
])

LEAKAGE_AUDIT_SQL = """
WITH r AS (SELECT *, lower(trim(feature_name)) AS n FROM feature_registry),
f AS (SELECT *,
        (contains(n, 'trend_direction') OR contains(n, 'trend_pct') OR contains(n, 'health_score')
         OR contains(n, 'recommended_action') OR contains(n, 'future_clicks') OR contains(n, 'future_impressions')
         OR contains(n, 'future_position') OR contains(n, 'is_declining_label') OR contains(n, 'target')
         OR contains(n, 'label')) AS term_hit,
        list_bool_or(list_transform(['client_id', 'client_hash_id', 'client_hash', 'tenant_id', 'account_id',
                                     'page_id', 'content_id', 'content_hash_id', 'content_hash', 'url_id', 'doc_id',
                                     'url', 'domain'], lambda t: n = t OR suffix(n, '_' || t))) AS id_hit
      FROM r)
SELECT feature_name, n AS normalized_name,
       CASE WHEN term_hit OR id_hit THEN 'BLOCKED'
            WHEN coalesce(is_future_dependent, false) OR coalesce(is_target_dependent, false) THEN 'BLOCKED'
            ELSE coalesce(upper(trim(status)), 'BLOCKED') END AS status,
       CASE WHEN term_hit THEN 'blocked_term' WHEN id_hit THEN 'identifier' ELSE 'registry' END AS rule,
       CASE WHEN term_hit THEN true ELSE coalesce(is_future_dependent, false) END AS is_future_dependent,
       CASE WHEN term_hit THEN true ELSE coalesce(is_target_dependent, false) END AS is_target_dependent
FROM f
"""

DATE_CONTINUITY_GAPS_SQL = """
SELECT client_hash_id, content_hash_id, prev + 1 AS gap_start, report_date - 1 AS gap_end,
       CAST(report_date - prev - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lag(report_date) OVER (PARTITION BY client_hash_id, content_hash_id ORDER BY report_date) AS prev
      FROM (SELECT DISTINCT client_hash_id, content_hash_id, report_date FROM content_daily_performance
            WHERE report_date IS NOT NULL))
WHERE report_date - prev > 1
"""

_SUMMARY_METRIC = """
SELECT '{name}' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM content_daily_performance)"""

METRIC_SUMMARY_SQL = " UNION ALL ".join([
    _SUMMARY_METRIC.format(name="gsc_clicks", expr="gsc_clicks"),
    _SUMMARY_METRIC.format(name="gsc_impressions", expr="gsc_impressions"),
    _SUMMARY_METRIC.format(name="gsc_avg_position", expr="gsc_avg_position"),
    _SUMMARY_METRIC.format(
        name="ctr", expr="CASE WHEN gsc_clicks IS NOT NULL AND gsc_impressions > 0 "
                         "THEN gsc_clicks / gsc_impressions END"),
])

BOUNDED_SAMPLE_SQL = """
SELECT * FROM content_daily_performance
WHERE month = (SELECT max(month) FROM content_daily_performance)
ORDER BY md5(client_hash_id || '|' || content_hash_id || '|' || strftime(report_date, '%Y-%m-%d')), loaded_at
LIMIT 50000
"""
