"""Streaming jobs: several batches and a restart give exactly the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from salesstar.plans.silver import silver_sales
from salesstar.sources import read_raw
from salesstar.streaming import (
    monthly_totals,
    read_monthly_sales,
    read_sales_stream,
    stream_monthly_sales,
    stream_silver_sales,
)


def _split_into_files(spark, scratch, name, parts):
    """The order lines of sf0.01 written as ``parts`` files; also returns the raw table."""
    raw = read_raw(spark, data_dir("sf0.01"), "crm_sales_details")
    folder = os.path.join(scratch, name, "landing")
    chunks = raw.withColumn("_part", F.pmod(F.xxhash64(*raw.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:02d}")
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return raw, folder, paths


def _stage(paths, upto, live):
    """Expose the first ``upto`` files to the stream by renaming them into the live folder."""
    os.makedirs(live, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(live, f"{i:02d}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_silver_stream_restart_neither_loses_nor_repeats(spark, scratch):
    raw, folder, paths = _split_into_files(spark, scratch, "silver_stream", 4)
    live, out, ckpt = os.path.join(folder, "live"), os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    _stage(paths, 2, live)
    stream_silver_sales(read_sales_stream(spark, live, max_files_per_trigger=1), out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    _stage(paths, 4, live)
    stream_silver_sales(read_sales_stream(spark, live, max_files_per_trigger=1), out, ckpt).awaitTermination()
    # a third start with nothing new must not add anything
    stream_silver_sales(read_sales_stream(spark, live), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert 0 < first < got.count()
    assert rows_of(got.collect()) == rows_of(silver_sales(raw).collect())


def test_monthly_stream_counts_every_line_once(spark, scratch):
    raw, folder, paths = _split_into_files(spark, scratch, "monthly_stream", 3)
    live, out, ckpt = os.path.join(folder, "live"), os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    _stage(paths, 1, live)
    stream_monthly_sales(read_sales_stream(spark, live), out, ckpt).awaitTermination()
    _stage(paths, 3, live)
    stream_monthly_sales(read_sales_stream(spark, live, max_files_per_trigger=1), out, ckpt).awaitTermination()
    stream_monthly_sales(read_sales_stream(spark, live), out, ckpt).awaitTermination()
    expected = monthly_totals(silver_sales(raw))
    result = read_monthly_sales(spark, out)
    assert result.columns == ["order_month", "total_sales", "total_quantity", "order_lines"]
    assert rows_of(result.collect()) == rows_of(expected.collect())
    # back-dated lines from years before the others are included
    assert result.agg(F.min("order_month")).first()[0].year < 2019


def test_stream_queries_accept_a_table_folder(spark, scratch):
    """A delivery whose sales table is a folder of part files streams the same lines."""
    from salesstar.plans import queries
    raw = read_raw(spark, data_dir("sf0.001"), "crm_sales_details")
    delivery = os.path.join(scratch, "folder_delivery")
    raw.repartition(3).write.parquet(os.path.join(delivery, "crm_sales_details.parquet"))
    got = queries.silver_sales_stream(spark, delivery, root=os.path.join(scratch, "folder_stream"))
    assert rows_of(got.collect()) == rows_of(silver_sales(raw).collect())


def test_monthly_totals_before_any_batch(spark, scratch):
    result = read_monthly_sales(spark, os.path.join(scratch, "never-written"))
    assert result.count() == 0
    assert result.columns == ["order_month", "total_sales", "total_quantity", "order_lines"]
