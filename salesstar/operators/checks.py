"""Generic data-quality checks: each returns the offending rows as a DataFrame.

An empty result means the check passes.  Checks stay lazy and distributed, so
a suite of them runs as one Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str, count_name: str = "row_count", null_is_violation: bool = True) -> DataFrame:
    """(key, count) for key values on more than one row, plus the NULL key if present."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    bad = F.col(count_name) > 1
    if null_is_violation:
        bad = bad | F.col(key).isNull()
    else:
        bad = bad & F.col(key).isNotNull()
    return counts.where(bad)


def is_padded(c: str):
    """True when the text starts or ends with a space character (U+0020)."""
    return F.startswith(F.col(c), F.lit(" ")) | F.endswith(F.col(c), F.lit(" "))


def value_counts(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], count_name: str = "rows",
                 where=None) -> DataFrame:
    """(source_table, column_name, value, count) per distinct value of each listed column.

    ``where`` optionally maps a column name to a Column predicate that keeps
    only some values.  NULL is a value of its own.
    """
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        for c in cols:
            sel = df.select(F.lit(table).alias("source_table"), F.lit(c).alias("column_name"),
                            F.col(c).cast("string").alias("value"))
            if where is not None:
                sel = sel.where(where(F.col("value")))
            parts.append(sel)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("source_table", "column_name", "value").agg(F.count(F.lit(1)).alias(count_name))


def count_matching(df: DataFrame, conditions: Mapping[str, object], unique: Mapping[str, str] | None = None) -> DataFrame:
    """(check_name, violations) rows for several row-level checks of one table, in one pass.

    ``unique`` may name one more check and its key column.  It counts the key
    values on several rows, and the NULL key if present.
    """
    names = list(conditions)
    counts = [F.count_if(conditions[n]).alias(f"c{i}") for i, n in enumerate(names)]
    if unique:
        (name, key), = unique.items()
        per_key = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"), *counts)
        repeated = F.count_if((F.col("n") > 1) | F.col("key").isNull()).alias(f"c{len(names)}")
        counted = per_key.agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0)).alias(f"c{i}") for i in range(len(names))], repeated)
        names.append(name)
    else:
        counted = df.agg(*counts)
    return counted.select(F.stack(F.lit(len(names)), *[x for i, n in enumerate(names)
                                                       for x in (F.lit(n), F.col(f"c{i}").cast("long"))])
                          .alias("check_name", "violations"))


def count_violations(checks: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: (check_name, violations), every check present even at zero.

    Each check is reduced to one row inside its own branch, so the union is a
    handful of rows however large the inputs are.
    """
    rows = []
    for name, df in checks.items():
        rows.append(df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), F.col("violations").cast("long")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
