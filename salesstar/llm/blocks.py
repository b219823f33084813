"""Compare all rows within groups, block by block.

Each group is dealt by hash into blocks of about ``size`` rows, and every pair
of blocks becomes one unit of work.  A group of any size is thus split over
many tasks, each with bounded memory, and no pair of rows is ever written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, group: list[str], key: str, size: int) -> DataFrame:
    """``rows`` with ``_left``, ``_right`` and ``_block``, once for every unit of work a row belongs to.

    A unit is all rows of a group with equal ``_left`` and ``_right``; it compares
    the rows of block ``_left`` with those of block ``_right``.  Groups of one row
    have nothing to compare and are left out.
    """
    names = [f"_g{i}" for i in range(len(group))]
    counts = rows.groupBy(*[F.col(g).alias(n) for g, n in zip(group, names)]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    on = [F.col(g) == F.col(n) for g, n in zip(group, names)]
    blocks = F.ceil(F.col("_n") / size).cast("int")
    return (
        rows.join(counts, on)
        .withColumn("_blocks", blocks)
        .withColumn("_block", F.pmod(F.xxhash64(F.lit(7), key), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns({"_left": F.least("_block", "_other"), "_right": F.greatest("_block", "_other")})
        .drop("_other", "_blocks", "_n", *names)
    )
