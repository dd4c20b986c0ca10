"""Current views: the latest-arrived version of each row of a keyed table.

The daily fact is exported month by month and restated later, so the same
client × page × day can appear several times. The current view keeps, per key,
the row with the greatest ``loaded_at``; rows tied on key and ``loaded_at`` are
copies, so any of them is the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.warehouse import GRAIN

_FIXED_WIDTH = (T.LongType, T.IntegerType, T.DoubleType, T.BooleanType, T.DateType, T.TimestampType,
                T.FloatType, T.ShortType, T.ByteType)


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal keys in one task, in as many tasks as ``spark.sql.shuffle.partitions`` says.

    Without a number, adaptive execution merges tasks by their compressed size. The ids of daily rows repeat and
    compress to a tenth, so a merged task would need gigabytes for the aggregates that follow.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per key, the row with the greatest ``order_col``, as one hash aggregate.

    ``max_by`` over a struct is a declarative aggregate: it runs map-side partial
    aggregation, needs no sort, and keeps only the projected columns in the shuffle.
    """
    keep = [c for c in (columns or df.columns) if c not in keys]
    if order_col not in keep:
        keep.append(order_col)
    order = list(columns or df.columns)
    if order_col not in order:
        order.append(order_col)
    fixed_width = all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in keep)
    if fixed_width:
        # One max_by per column keeps primitive aggregation buffers, so Spark plans a
        # HashAggregate instead of a sort-based one. Rows tied on the order column are
        # copies, so the per-column picks come from equal rows.
        aggs = [F.max_by(F.col(c), F.col(order_col)).alias(c) for c in keep if c != order_col]
        aggs.append(F.max(F.col(order_col)).alias(order_col))
        return df.groupBy(*keys).agg(*aggs).select(*order)
    latest = F.max_by(F.struct(*[F.col(c) for c in keep]), F.col(order_col)).alias("_row")
    out = df.groupBy(*keys).agg(latest)
    return out.select(*[F.col(k) if k in keys else F.col(f"_row.{k}").alias(k) for k in order])


def daily_current_view(fact: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest-arrived version of each client × page × day of the daily fact."""
    return latest_by_key(fact, GRAIN, "loaded_at", columns)
