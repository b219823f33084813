"""Comparisons over periods and shares of a total, on already aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions import int_div, percent_text


def compare_periods(df: DataFrame, entity: str, period: str, value: str = "current_sales") -> DataFrame:
    """Each (entity, period) value against the entity's mean and its previous period with rows.

    Adds ``avg_sales`` (truncated mean over the entity's periods), ``diff_avg``
    and ``avg_change`` (``above avg``, ``below avg`` or ``avgPrice``), then
    ``previous_year_sales``, ``diff_py_year_sales`` and ``year_sale_change``
    (``increasing``, ``decreasing`` or ``No change``, also for the first period).
    The windows are partitioned by entity and see one row per period.
    """
    by_entity = Window.partitionBy(entity)
    avg = int_div(F.sum(value).over(by_entity), F.count(value).over(by_entity))
    previous = F.lag(value).over(by_entity.orderBy(period))
    out = df.select(period, entity, value, avg.alias("avg_sales"), previous.alias("previous_year_sales"))
    diff_avg = F.col(value) - F.col("avg_sales")
    diff_py = F.col(value) - F.col("previous_year_sales")
    return out.select(
        period, entity, value, "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "above avg").when(diff_avg < 0, "below avg").otherwise("avgPrice").alias("avg_change"),
        "previous_year_sales",
        diff_py.alias("diff_py_year_sales"),
        F.when(diff_py > 0, "increasing").when(diff_py < 0, "decreasing").otherwise("No change")
        .alias("year_sale_change"),
    )


def share_of_total(df: DataFrame, group: str, value: str, share: str) -> DataFrame:
    """Each group's ``value`` and its share of the total as text such as ``12.34%``.

    ``df`` holds one row per group; the grand total is a window over those rows.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.select(group, value, percent_text(value, total).alias(share))
