"""Warehouse sources: table catalogue, declared schemas and readers.

Every table is one Parquet dataset under a root folder, named after the table.
Readers return lazy DataFrames so that column pruning and predicate pushdown
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_FACT = "content_daily_performance"
DIM_CONTENT = "dim_content"
QUERY_90D = "content_query_90d"
DIM_CLIENT = "dim_client_accounts"
FEATURE_REGISTRY = "feature_registry"

# The five warehouse tables, in the order reports list them.
WAREHOUSE_TABLES = (DAILY_FACT, DIM_CONTENT, QUERY_90D, DIM_CLIENT, FEATURE_REGISTRY)

_COUNT_METRICS = (
    "ga4_pageviews", "ga4_sessions", "ga4_users", "ga4_engaged_sessions", "ga4_total_engagement_sec",
    "sessions_organic", "sessions_direct", "sessions_referral", "sessions_social", "sessions_paid",
    "sessions_ai", "ai_chatgpt", "ai_perplexity", "ai_gemini", "ai_copilot", "ai_claude", "ai_meta",
    "ai_other", "scroll_events",
)

DAILY_FACT_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("client_hash_id", T.StringType()),
        T.StructField("content_hash_id", T.StringType()),
        T.StructField("client_has_gsc", T.BooleanType()),
        T.StructField("client_has_ga4", T.BooleanType()),
        T.StructField("gsc_data_available", T.BooleanType()),
        T.StructField("ga4_data_available", T.BooleanType()),
        T.StructField("gsc_impressions", T.LongType()),
        T.StructField("gsc_clicks", T.LongType()),
        T.StructField("gsc_sum_position", T.LongType()),
        T.StructField("gsc_avg_position", T.DoubleType()),
        *[T.StructField(name, T.LongType()) for name in _COUNT_METRICS],
        T.StructField("month", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DAILY_FACT_COLUMNS = tuple(f.name for f in DAILY_FACT_SCHEMA.fields)
GRAIN = ("client_hash_id", "content_hash_id", "report_date")

CONVERSATIONS_SCHEMA = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the warehouse root folder."""
    return spark.read.parquet(table_path(root, name))


def read_daily_fact(spark: SparkSession, root: str) -> DataFrame:
    """Read the daily fact with its declared schema (no inference)."""
    return spark.read.schema(DAILY_FACT_SCHEMA).parquet(table_path(root, DAILY_FACT))


def load_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a dataset by its path: CSV files (with a header row) by suffix, Parquet otherwise.

    A Parquet folder may be partitioned (for example by ``month``); partition
    discovery adds the folder columns. With ``schema`` the columns are read with the
    declared types; without it, CSV types are inferred, which scans the data once.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith((".csv", ".csv.gz", ".tsv")):
        reader = spark.read.option("header", True)
        if lower.endswith(".tsv"):
            reader = reader.option("sep", "\t")
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
