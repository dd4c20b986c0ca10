"""Dataset loading by suffix: CSV and partitioned Parquet round trips of the daily fact."""

from pyspark.sql import functions as F

from fadewatch.session import work_path
from fadewatch.sources.warehouse import DAILY_FACT_COLUMNS, DAILY_FACT_SCHEMA, load_dataset, read_daily_fact


def bag(df):
    return sorted((tuple(r) for r in df.select(*DAILY_FACT_COLUMNS).collect()), key=repr)


def test_csv_round_trip_with_declared_schema(spark, odd_dir):
    fact = read_daily_fact(spark, odd_dir)
    path = work_path(spark, "fact_csv") + "/fact.csv"
    fact.write.option("header", True).csv(path)
    back = load_dataset(spark, path, DAILY_FACT_SCHEMA)
    assert back.schema == DAILY_FACT_SCHEMA
    assert bag(back) == bag(fact)


def test_month_partitioned_parquet_folder(spark, odd_dir):
    fact = read_daily_fact(spark, odd_dir)
    path = work_path(spark, "fact_by_month")
    fact.write.partitionBy("month").parquet(path)
    back = load_dataset(spark, path)
    assert set(back.columns) == set(DAILY_FACT_COLUMNS)
    assert bag(back.withColumn("month", F.col("month").cast("string"))) == bag(fact)
