"""Validity intervals of versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_start(df: DataFrame, key: str, start: str, tiebreak: str, name: str) -> DataFrame:
    """``df`` with ``name``: the start of the next version of the same key, NULL for the last.

    Versions are ordered by ``start``, then ``tiebreak``, NULL first in both; a version
    that starts with its successor gets its own start.  Only the distinct starts
    of a key are sorted, so a key that holds a large share of the rows never
    reaches one task whole: its rows are merged with those starts, and Spark splits
    a skewed join.  The starts grow with the rows and are never broadcast.  ``df`` is read twice and must come from stored
    tables, whose rows keep their order.
    """
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    last = F.max(F.struct(F.col(tiebreak).isNotNull().alias("known"), F.col(tiebreak).alias("by"), "_row"))["_row"]
    starts = rows.groupBy(F.col(key).alias("_key"), F.col(start).alias("_start")).agg(last.alias("_last"))
    later = Window.partitionBy("_key").orderBy(F.col("_start").asc_nulls_first())
    starts = starts.withColumn("_next", F.lead("_start").over(later))
    return rows.join(starts.hint("merge"), F.col(key).eqNullSafe(F.col("_key")) & F.col(start).eqNullSafe(F.col("_start"))).select(
        *df.columns, F.when(F.col("_row") == F.col("_last"), F.col("_next")).otherwise(F.col(start)).alias(name))
