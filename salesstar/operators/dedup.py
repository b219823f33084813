"""Keep the newest row per key, and rank rows within a key by recency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import require_checkpoint_dir, stage

# monotonically_increasing_id() keeps the partition index above bit 33.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def keep_latest(df: DataFrame, key: str, newest_by: str) -> DataFrame:
    """One row per non-NULL ``key``: the one with the greatest ``newest_by``.

    NULL ``newest_by`` values lose to any value; among ties one row is kept.
    Written as an aggregation with ``max_by`` rather than a ranking window, so
    Spark reduces each key inside every map task before the shuffle and a key
    holding a large share of the rows never reaches one task whole.
    """
    others = [c for c in df.columns if c != key]
    order = F.struct(
        F.col(newest_by).isNotNull().alias("_has"),
        F.col(newest_by).alias("_at"),
        F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie"),
    )
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def rank_by_recency(df: DataFrame, keys: Sequence[str], newest_by: str, name: str = "flag_last",
                    ties: Sequence[str] = ()) -> DataFrame:
    """Every row with its 1-based rank among rows sharing ``keys``, newest first.

    NULL keys form one group; NULL dates rank after all dates; rows
    tied on the date are ordered by the columns of ``ties``, NULL first, and rows
    tied on those too take consecutive ranks in an unspecified order.

    A ranking window would sort each group in one task, so a group holding a
    large share of the rows (the NULL key, say) would stall.  Instead the rows
    are range-partitioned on (keys, newest first, row hash), which may split a
    group over several partitions; each row's position in its partition is
    fixed by writing the partitioned rows to the shared checkpoint folder, and
    its rank is the number of the group's rows in earlier partitions plus its
    position within the group's run in its own.
    The per-(partition, group) counts have at most one row per partition for
    any group.
    """
    require_checkpoint_dir(df.sparkSession)
    columns = df.columns
    ordering = [*[F.col(k).asc_nulls_first() for k in keys], F.col(newest_by).desc_nulls_last(),
                *[F.col(t).asc_nulls_first() for t in ties],
                F.col("_tie").asc()]
    staged = (
        df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in columns]))
        .repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_pos"), _ROW_BITS))
        .withColumn("_local", F.col("_pos").bitwiseAND(F.lit(_ROW_MASK)))
        .drop("_tie", "_pos")
    )
    staged = stage(staged)
    runs = staged.groupBy("_part", *keys).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_part").alias("_rpart"), *[F.col(k).alias(f"_r_{k}") for k in keys], "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = staged["_part"] == runs["_rpart"]
    for k in keys:
        cond = cond & staged[k].eqNullSafe(runs[f"_r_{k}"])
    rank = (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("int").alias(name)
    return staged.join(runs, cond).select(*[staged[c] for c in columns], rank)
