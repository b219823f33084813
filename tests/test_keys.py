"""Dense surrogate keys: exactly 1..n in order, at any partitioning, with hot values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesstar.operators import assign_dense_key


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_keys_are_dense_and_ordered(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        # a third of the rows share one value, and NULLs are present
        df = spark.range(3000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 101 == 1, F.lit(None))
            .otherwise(F.col("id")).alias("v"),
            F.col("id").alias("payload"),
        )
        keyed = assign_dense_key(df, "k", [F.col("v").asc_nulls_first()])
        rows = keyed.collect()
        assert sorted(r.k for r in rows) == list(range(1, 3001))
        by_key = sorted(rows, key=lambda r: r.k)
        values = [(-1 if r.v is None else r.v) for r in by_key]
        assert values == sorted(values)
        assert keyed.columns == ["k", "v", "payload"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_keys_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("v"))
    assert assign_dense_key(df, "k", [F.col("v")]).count() == 0


def test_plan_has_no_single_partition_numbering(spark):
    df = spark.range(100).select(F.col("id").alias("v"))
    plan = assign_dense_key(df, "k", [F.col("v")])._jdf.queryExecution().executedPlan().toString()
    # the only unpartitioned window runs over one row per partition (the offsets)
    assert "row_number" not in plan.lower()
