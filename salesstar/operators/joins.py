"""Joins whose hot or NULL keys do not pile up in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_null_key(key: Column, salt_columns: list[str]) -> tuple[Column, Column]:
    """Join columns for a probe-side key that may be NULL: (is_null, value).

    A NULL key never matches, yet in a hash-partitioned join every NULL lands in
    one partition.  Pairing the key with an ``is_null`` flag and replacing NULL
    by a hash of other columns spreads those rows evenly; the
    build side uses ``(False, key)`` so they still match nothing.
    """
    salt = F.xxhash64(*[F.col(c) for c in salt_columns])
    return key.isNull(), F.coalesce(key.cast("long"), salt)


def broadcast_up_to(lookup: DataFrame, rows: int) -> DataFrame:
    """``lookup``, marked for broadcast if it has at most ``rows`` rows; it should be narrow and come from a stored table.

    Spark's own limit is in bytes and low, so that a long table is shuffled whole to
    meet a short one.
    """
    return F.broadcast(lookup) if lookup.count() <= rows else lookup


def lookup_join(rows: DataFrame, lookups: list[DataFrame], key: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """``rows`` left-joined with each of ``lookups`` on the text column ``key``, whatever share of the rows one key holds.

    Spark splits a skewed key in a single join, but not in several joins in a row
    that share one shuffle.  So a key of more than ``rows_per_task`` rows is dealt
    over several parts here, and the few lookup rows it matches are repeated once
    for each part.  At most one row in ``rows_per_task`` describes a hot key.
    Lookups grow with the rows, so they are merged with them and never broadcast.
    """
    hot = rows.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n")).where(
        (F.col("_n") > rows_per_task) & F.col("_hot").isNotNull()).select("_hot", F.ceil(F.col("_n") / rows_per_task).alias("_parts"))
    spread = F.xxhash64(*rows.columns)
    out = rows.join(hot, F.col(key) == F.col("_hot"), "left").withColumn(
        "_part", F.when(F.col(key).isNull(), spread).otherwise(F.pmod(spread, F.coalesce("_parts", F.lit(1))))).drop("_hot", "_parts")
    for lookup in lookups:
        values = [c for c in lookup.columns if c != key]
        parts = lookup.join(hot, F.col(key) == F.col("_hot"), "left").select(
            F.col(key).alias("_key"), F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)).alias("_of"), *values)
        out = out.join(parts.hint("merge"), (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_of")), "left").drop("_key", "_of")
    return out.drop("_part")
