"""Exact global positions and running totals without a single-partition window.

An unpartitioned ``Window.orderBy`` moves every row into one task. Here the rows
are range-partitioned and sorted by Spark, cut from their lineage with a reliable
checkpoint (so a retried task sees the same partitions), and each partition then
adds the totals of all partitions before it. The only data brought to the driver
is one total row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    position_col: str = "_pos",
) -> DataFrame:
    """Append the 0-based global position and inclusive running sums in ``order``.

    ``sums`` maps output names to integer-valued expressions; each output column
    holds the sum of that expression over all rows up to and including the row.
    ``order`` must be a total order (add key columns as tie-breakers).
    """
    sums = dict(sums or {})
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    value_cols = {name: f"_v_{name}" for name in sums}
    base = df.select("*", *[F.coalesce(expr.cast("long"), F.lit(0)).alias(value_cols[name])
                            for name, expr in sums.items()])
    ordered = base.repartitionByRange(*order).sortWithinPartitions(*order)
    frozen = ordered.checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())

    totals = frozen.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(v) for v in value_cols.values()]
    ).collect()
    offsets: dict[int, tuple[int, dict[str, int]]] = {}
    run_n, run = 0, {v: 0 for v in value_cols.values()}
    for row in sorted(totals, key=lambda r: r["_pid"]):
        offsets[int(row["_pid"])] = (run_n, dict(run))
        run_n += int(row["_n"])
        for v in value_cols.values():
            run[v] += int(row[v] or 0)

    out_fields = [f for f in frozen.schema.fields]
    out_fields.append(T.StructField(position_col, T.LongType(), False))
    for name in sums:
        out_fields.append(T.StructField(name, T.LongType(), False))
    out_schema = T.StructType(out_fields)
    value_names = list(value_cols.items())

    def per_partition(batches):
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            if state is None:
                start_n, start_sums = offsets[int(pdf["_pid"].iloc[0])]
                state = [start_n, dict(start_sums)]
            n = len(pdf)
            pdf[position_col] = range(state[0], state[0] + n)
            state[0] += n
            for name, v in value_names:
                values = pdf[v].astype("int64")
                pdf[name] = values.cumsum() + state[1][v]
                state[1][v] += int(values.sum())
            yield pdf

    result = frozen.mapInPandas(per_partition, out_schema)
    return result.drop("_pid", *value_cols.values())


def with_position(df: DataFrame, order: Sequence[Column], position_col: str = "_pos") -> DataFrame:
    """Append the exact 0-based position of each row in ``order``, without leaving the JVM.

    A row's id holds its partition above bit 33 and its place in the partition below; the rows of all
    partitions before it are added.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = ordered.withColumn("_row", F.monotonically_increasing_id())
    partition, place = F.shiftright("_row", 33).cast("int"), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r["p"]: r["count"] for r in numbered.groupBy(partition.alias("p")).count().collect()}
    starts = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0))
    start = F.element_at(F.array(*[F.lit(n).cast("long") for n in starts]), partition + 1)
    return numbered.withColumn(position_col, start + place).drop("_row")


def shuffled_position(position: Column, size: int, *key: Column, steps: int = 24) -> Column:
    """A one-to-one mapping of the positions 0 to size - 1, chosen by the key; no row is sorted or moved.

    In every step each position may swap with its mirror image around a keyed point. Both hash the
    larger of the two to decide, so they decide alike.
    """

    def step(at: Column, number: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(number, *key), F.lit(size)) - at, F.lit(size))
        return F.when(F.xxhash64(F.greatest(at, mirror), number, *key) % 2 == 0, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), position.cast("long"), step)
