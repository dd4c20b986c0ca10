"""Helpers shared by the text operators: stored intermediate tables and Arrow maps over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared work folder and read it back, so that lost executors never repeat its making."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run change on every non-empty Arrow batch of df."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := change(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join of rows with groups, an aggregate of them by the whole number key.

    The join is on the key's complement. Joined on the key itself, the aggregate would keep its
    partitions and Spark could not split a key that many rows share.
    """
    groups = groups.withColumn("complement", F.bitwise_not(key)).drop(key)
    return rows.join(groups, F.bitwise_not(F.col(key)) == F.col("complement")).drop("complement")
