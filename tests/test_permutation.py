"""The keyed mapping that shuffles row numbers."""

import pytest
from pyspark.sql import functions as F

from fadewatch.operators.ordering import shuffled_position


@pytest.mark.parametrize("size", [1, 2, 7, 2000])
def test_positions_are_shuffled_one_to_one(spark, size):
    ids = spark.range(size, numPartitions=3)
    for key in (1, 2):
        rows = ids.select("id", shuffled_position(F.col("id"), size, F.lit(key)).alias("to")).collect()
        assert sorted(r.to for r in rows) == list(range(size))
        if size == 2000:
            own = [r.to for r in sorted(rows, key=lambda r: r.id)]
            assert sum(i == t for i, t in enumerate(own)) < 12  # one is expected
            assert sum(b - a == 1 for a, b in zip(own, own[1:])) < 12
            assert abs(sum((i - 999.5) * (t - 999.5) for i, t in enumerate(own)) / (size**3 / 12)) < 0.12  # correlation
    if size == 2000:
        two = ids.select(*(shuffled_position(F.col("id"), size, F.lit(k)).alias(f"k{k}") for k in (1, 2)))
        assert two.where("k1 = k2").count() < 12
