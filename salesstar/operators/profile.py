"""Table profiles: row counts per table and NULL counts per column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type, null_count) for every column of ``df``.

    All NULL counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    stacked = F.stack(
        F.lit(len(fields)),
        *[x for i, f in enumerate(fields)
          for x in (F.lit(f.name), F.lit(i + 1), F.lit(f.dataType.simpleString().lower()), F.col(f"c{i}"))],
    ).alias("column_name", "position", "data_type", "null_count")
    return counts.select(stacked).select(
        "column_name", F.col("position").cast("int"), "data_type", F.col("null_count").cast("long"))


def row_counts(tables: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """(layer, table_name, row_count) for each (layer, name, DataFrame)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
        for layer, name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
