"""A bounded sample by hash, without sorting rows or sending them to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the distinct values of ``key``, a 64-bit hash, with their rows; all rows where there are fewer.

    The same rows are taken whatever their order and partitions.
    """
    total = rows.agg(F.approx_count_distinct(key, 0.01)).first()[0]
    if total <= size:
        return rows
    return rows.where(F.col(key) < int(2**64 * size / total) - 2**63)
