"""Totals per key together with exact distinct counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_and_distinct(rows: DataFrame, key: str, totals: dict[str, Column], distinct: dict[str, str]) -> DataFrame:
    """Per ``key``, NULL being one group, the aggregates ``totals`` and the number of distinct values of each column in ``distinct``.

    In one aggregation, every row would be sent once for each distinct count, along
    with the state of all totals.  Here the totals shrink in the map tasks, and each
    distinct count sends nothing but its key and value.  ``rows`` is read once for
    each of them and should come from stored tables.
    """
    parts = [rows.groupBy(key).agg(*[value.alias(name) for name, value in totals.items()])]
    for name, column in distinct.items():
        values = rows.where(F.col(column).isNotNull()).select(key, F.col(column).alias("_value")).distinct()
        parts.append(values.groupBy(key).agg(F.count(F.lit(1)).alias(name)))
    one_row = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(key)
    return one_row.agg(*[F.max(name).alias(name) for name in totals],
                       *[F.coalesce(F.max(name), F.lit(0).cast("long")).alias(name) for name in distinct])
