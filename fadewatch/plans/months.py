"""Profiles of monthly exports: each month is profiled once, from its own rows, and compared with the months before.

A stored profile holds exact counts and, for each column, a sketch of its distinct values. Sketches of
several months merge into one, so the distinct values to date need no earlier rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..params import DEFAULT, RunParams
from ..session import work_path
from ..sources.warehouse import read_daily_fact

LG_K = 14  # sketch size; the error is about 0.8%
PROFILE_SCHEMA = "month string, column_name string, rows long, nulls long, sketch binary, p90 double"


def profile_months(fact: DataFrame) -> DataFrame:
    """Per month and column: rows, nulls, a sketch of the distinct values, and the 90th percentile of numbers."""
    def profile(name: str, kind: str):
        value = F.col(f"`{name}`")
        numeric = kind in ("bigint", "double")
        p90 = F.percentile_approx(value.cast("double"), 0.9, 10000) if numeric else F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), LG_K).alias("sketch"), p90.alias("p90"))

    columns = F.array(*(profile(name, kind) for name, kind in fact.dtypes))
    return fact.groupBy(F.col("month").alias("_month")).agg(columns.alias("_columns")).select(
        F.col("_month").alias("month"), F.inline("_columns"))


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(PROFILE_SCHEMA).parquet(path)
    except AnalysisException:  # nothing is stored yet
        return spark.createDataFrame([], PROFILE_SCHEMA)


def compare_months(profiles: DataFrame) -> DataFrame:
    """Each month's profile beside the months before it."""
    before = Window.partitionBy("column_name").orderBy("month")  # a row for each month
    null_pct = round_half_up(F.lit(100.0) * F.col("nulls") / F.col("rows"), 2)
    merged = F.hll_union_agg("sketch").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return profiles.withColumn("null_pct", null_pct).select(
        "month", "column_name", "rows", "null_pct", (F.col("null_pct") - F.lag("null_pct").over(before)).alias("null_pct_change"),
        F.hll_sketch_estimate("sketch").alias("distinct_values"), F.hll_sketch_estimate(merged).alias("distinct_to_date"), "p90")


def month_load_check(spark: SparkSession, root: str, params: RunParams = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Profile the months of the daily fact that ``out_dir`` has no profile of, and compare all months.

    Only the new months' rows are read. They are stored together or, after a stop, not at all.
    """
    path, fact = out_dir or work_path(spark, "month_profiles"), read_daily_fact(spark, root)
    known = [r[0] for r in stored_profiles(spark, path).select("month").distinct().collect()]
    new = [r[0] for r in fact.where(~F.col("month").isin(known)).select("month").distinct().collect()]
    if new:
        profile_months(fact.where(F.col("month").isin(new))).write.mode("append").parquet(path)
    return compare_months(stored_profiles(spark, path))
