"""Recency ranks agree with a plain-Python ranking, also with one very large group."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salesstar.operators import rank_by_recency
from salesstar.sources import read_raw


def check_ranks(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.cst_id].append(r)
    for members in groups.values():
        assert sorted(m.flag_last for m in members) == list(range(1, len(members) + 1))
        ordered = sorted(members, key=lambda m: m.flag_last)
        dates = [m.cst_create_date for m in ordered]
        dated = [d for d in dates if d is not None]
        assert dated == sorted(dated, reverse=True)
        assert dates[:len(dated)] == dated  # NULL dates rank last


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranks_on_deliveries(spark, scale):
    raw = read_raw(spark, data_dir(scale), "crm_cust_info")
    out = rank_by_recency(raw, ["cst_id"], "cst_create_date")
    rows = out.collect()
    assert len(rows) == raw.count()
    check_ranks(rows)


def test_ranks_with_a_hot_group(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        base = dt.date(2020, 1, 1)
        df = spark.range(6000).select(
            F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 50).cast("long").alias("cst_id"),
            F.when(F.col("id") % 7 == 0, F.lit(None))
            .otherwise(F.date_add(F.lit(base), (F.col("id") % 400).cast("int"))).alias("cst_create_date"),
        )
        out = rank_by_recency(df, ["cst_id"], "cst_create_date").collect()
        assert len(out) == 6000
        check_ranks(out)
        assert max(r.flag_last for r in out if r.cst_id is None) == 2000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
