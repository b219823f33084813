"""Top-k and bottom-k over grouped measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, measure: str, n: int, tiebreak: Sequence[str] = (), highest: bool = True) -> DataFrame:
    """The ``n`` rows with the highest (or lowest) ``measure``; NULL ranks lowest.

    Ties at the cut are broken by ``tiebreak`` so the result is repeatable.
    Spark plans this as a per-partition top-k merged once (TakeOrderedAndProject).
    """
    m = F.col(measure)
    first = m.desc_nulls_last() if highest else m.asc_nulls_first()
    return df.orderBy(first, *[F.col(c).asc_nulls_first() for c in tiebreak]).limit(n)
