"""The daily fact as a catalogue table bucketed by page.

Rows of one page lie in one bucket, so grain checks and window snapshots of this table need no shuffle of
daily rows. It pays off where the same history is read by many runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE = ("client_hash_id", "content_hash_id")


def store_by_page(fact: DataFrame, table: str, buckets: int) -> DataFrame:
    """Write ``fact`` as the table of that name, one file per bucket, and return it.

    A bucket should fit an executor's memory when sorted: about 200 MB of files each.
    """
    placed = fact.repartition(buckets, *PAGE)
    placed.write.mode("overwrite").format("parquet").bucketBy(buckets, *PAGE).sortBy(*PAGE).saveAsTable(table)
    return fact_by_page(fact.sparkSession, table)


def fact_by_page(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
