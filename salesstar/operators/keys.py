"""Dense, ordered surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition runs in one task, which
does not survive a large dimension.  Here the rows are range-partitioned and
sorted on the key order, each row records its position inside its partition,
the partitioned rows are written to the shared checkpoint folder so those
positions are fixed even if an executor is lost, and the key is the row's
position plus the number of rows in all earlier partitions.  Only one row per partition (the partition sizes)
is ever collected in one place, and it is broadcast back: its size is bounded
by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import require_checkpoint_dir, stage

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row's index inside the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def assign_dense_key(df: DataFrame, name: str, order_by: Sequence[Column]) -> DataFrame:
    """Add ``name`` numbering the rows 1..n in ``order_by`` order, as the first column.

    Rows equal on every ``order_by`` expression are numbered in an unspecified
    but consistent order.  A hash of the whole row extends the ordering, so a
    value shared by many rows is split across partitions instead of landing
    in one task.
    """
    require_checkpoint_dir(df.sparkSession)
    columns = df.columns
    tiebreak = F.xxhash64(*[F.col(c) for c in columns]).alias("_tiebreak")
    ordering = [*order_by, F.col("_tiebreak").asc()]
    staged = (
        df.withColumn("_tiebreak", tiebreak)
        .repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_pos", F.monotonically_increasing_id())
        .drop("_tiebreak")
    )
    staged = stage(staged)
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    sizes = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    key = (F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_ROW_MASK)) + 1).alias(name)
    return (
        staged.join(F.broadcast(offsets), part == F.col("_part"))
        .select(key, *[F.col(c) for c in columns])
    )
