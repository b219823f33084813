"""Continuous cleansing and monthly totals of order lines as they arrive.

Order-line files landing in a folder are read as a stream.  Each line is
cleansed by itself with the silver sales rules, so a micro-batch is a pure
projection:

* ``stream_silver_sales`` appends the cleansed lines to a Parquet table.  The
  file sink records every committed batch in the table's metadata log, so a
  restart from the checkpoint neither loses nor repeats a line.
* ``stream_monthly_sales`` keeps per-month totals in the streaming state store
  and, after every batch, writes the totals of all months (one row per month)
  as a new version of the result table: ``<table>/batch=<id>/attempt=<uuid>``.
  ``read_monthly_sales`` returns the newest committed version.  Lines are
  counted however late they arrive (even back-dated ones), so no watermark
  drops them; the state holds one row per calendar month, a bound set by the
  calendar rather than by the data.  A batch replayed after a restart writes
  the same totals again under a new attempt, so nothing is double counted and
  nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesstar.plans.silver import silver_sales
from salesstar.schemas import CRM_SALES_DETAILS

# Columns of the monthly totals table.
MONTHLY_SCHEMA = "order_month date, total_sales bigint, total_quantity bigint, order_lines bigint"


def read_sales_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line Parquet files of ``folder`` matching ``file_glob``, as a stream."""
    reader = spark.readStream.format("parquet").schema(CRM_SALES_DETAILS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def cleansed_lines(stream: DataFrame) -> DataFrame:
    """The silver sales rules applied line by line to a raw order-line stream."""
    return silver_sales(stream)


def monthly_totals(cleansed: DataFrame) -> DataFrame:
    """Per order month: repaired sales, quantity and line count of dated lines."""
    return (
        cleansed.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            F.sum("sls_sales").alias("total_sales"),
            F.sum(F.col("sls_quantity").cast("long")).alias("total_quantity"),
            F.count(F.lit(1)).alias("order_lines"),
        )
    )


def stream_silver_sales(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append cleansed order lines to the Parquet table at ``table_path``."""
    writer = (
        cleansed_lines(stream).writeStream.format("parquet")
        .option("path", table_path).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_monthly_sales(stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the Parquet table at ``table_path`` holding current totals of every month."""

    def write_version(batch: DataFrame, batch_id: int) -> None:
        # the complete result is one row per month, written as a new version
        batch.write.parquet(f"{table_path}/batch={batch_id:012d}/attempt=a{uuid.uuid4().hex}")

    writer = (
        monthly_totals(cleansed_lines(stream)).writeStream
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_version)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest committed monthly totals written by ``stream_monthly_sales``.

    Versions are folders per batch and attempt.  An attempt counts once its write
    has left the success marker, so a write that was cut short is never read.
    Two attempts of one batch hold the same totals, so either is the answer.
    """
    files = spark._jvm.org.apache.hadoop.fs
    place = files.Path(table_path)
    fs = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    markers = fs.globStatus(files.Path(place, "batch=*/attempt=*/_SUCCESS")) or []
    complete = sorted(m.getPath().getParent().toString() for m in markers)
    if not complete:  # no batch has been written yet: no lines, no months
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return spark.read.parquet(complete[-1])
