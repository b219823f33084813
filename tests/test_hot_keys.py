"""One key that holds most rows gives the same results and is spread over many tasks."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from conftest import rows_of
from salesstar.operators import with_next_start
from salesstar.operators.joins import lookup_join


def test_next_start_of_a_dominant_key(spark, scratch):
    chance = random.Random(4)
    rows = [("hot" if chance.random() < 0.8 else f"k{chance.randrange(40)}", chance.choice([None, *range(30)]), chance.choice([None, *range(9)]))
            for _ in range(3000)]
    spark.createDataFrame(rows, "k string, s int, t int").repartition(6).write.parquet(f"{scratch}/versions")
    got = with_next_start(spark.read.parquet(f"{scratch}/versions"), "k", "s", "t", "next").collect()
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or 0)
    want = []
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=order)
        want += [(*r, after[1] if after else None) for r, after in zip(own, [*own[1:], None])]
    assert rows_of(got) == rows_of(want)
    plan = with_next_start(spark.read.parquet(f"{scratch}/versions"), "k", "s", "t", "next")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate")  # only distinct starts reach the window


def test_lookups_of_a_dominant_key(spark):
    rows = [(i, "hot" if i % 3 else None if i % 5 == 0 else f"k{i % 50}") for i in range(2000)]
    first = [("hot", "a"), ("hot", "b"), ("k3", "c"), (None, "d")]
    second = [("hot", 1), ("k3", 2), ("k3", 3), ("k9", 4)]
    frames = spark.createDataFrame(rows, "i int, k string"), spark.createDataFrame(first, "k string, x string"), spark.createDataFrame(second, "k string, y int")
    joined = lookup_join(frames[0], list(frames[1:]), "k", rows_per_task=100)
    want = [(i, k, x, y) for i, k in rows
            for x in [v for n, v in first if n == k and k] or [None] for y in [v for n, v in second if n == k and k] or [None]]
    assert rows_of(joined.select("i", "k", "x", "y").collect()) == rows_of(want)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = Counter(r.p for r in lookup_join(frames[0], list(frames[1:]), "k", rows_per_task=100).where("k = 'hot'").select(
            F.spark_partition_id().alias("p")).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old[0])
        spark.conf.set("spark.sql.adaptive.enabled", old[1])
    assert len(tasks) >= 5


def test_lookups_that_grow_are_not_broadcast(spark):
    rows = spark.range(50).selectExpr("id", "string(id) AS k", "string(id % 7) AS s")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan(with_next_start(rows, "k", "s", "id", "next"))
    joined = lookup_join(rows, [rows.selectExpr("k", "s AS x"), rows.selectExpr("k", "s AS y")], "k")
    assert re.findall(r"(\w+) \[k#\d+, _part", plan(joined)).count("SortMergeJoin") == 2
