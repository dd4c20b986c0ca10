"""Sums of numpy vectors over all tasks of a Spark job, added up as a tree.

Tasks give their vectors in parts, so that no task of the sum holds more than one part of many
vectors, and the parts of many tasks first meet in branches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, BRANCHES = 32, 64


def _added(rows: pa.Table) -> pa.Table:
    total = 0
    for values in rows["values"]:
        total = total + np.frombuffer(values.as_buffer(), np.float64)
    return pa.table({"part": rows["part"].slice(0, 1), "values": pa.array([total.tobytes()], pa.binary())})


def sum_over_tasks(df: DataFrame, size: int, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum over all Arrow batches of df of measure(batch), a vector of the given size.

    Sums of whole numbers are exact up to 2**53, in whatever order they are added. Without rows the
    sum is zero. Only size numbers reach Spark's driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = measure(batch) + (0 if total is None else total)
        if total is not None:
            parts = [part.astype(np.float64).tobytes() for part in np.array_split(total, PARTS)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "values": pa.array(parts, pa.binary())})

    schema = "part int, values binary"
    partial = df.mapInArrow(run, schema).withColumn("branch", F.spark_partition_id() % BRANCHES)
    branches = partial.groupBy("part", "branch").applyInArrow(lambda rows: _added(rows.drop_columns("branch")), schema)
    found = {r.part: np.frombuffer(r["values"]) for r in branches.groupBy("part").applyInArrow(_added, schema).collect()}
    return np.concatenate([found[k] for k in range(PARTS)]) if found else np.zeros(size)
