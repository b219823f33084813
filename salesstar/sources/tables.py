"""Reading raw extract tables and writing warehouse tables."""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesstar.schemas import BRONZE, conform


def table_path(root: str, name: str) -> str:
    """Location of a raw extract table in a delivery folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw extract table stored as ``<root>/<name>.parquet``, in its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), BRONZE[name])


def read_table(spark: SparkSession, name: str, cols: list[str] | None = None) -> DataFrame:
    """A catalog table (such as ``gold.fact_sales``), whole or projected to ``cols``."""
    df = spark.table(name)
    return df.select(*cols) if cols else df


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six raw extract tables of a delivery folder."""
    return {name: read_raw(spark, root, name) for name in BRONZE}


def new_run_id() -> str:
    """Sortable, unique id of a warehouse run."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class AuditRow:
    """What one table write did: rows, rejected rows, seconds, status and error."""

    layer: str
    table_name: str
    rows: int | None = None
    rejected_rows: int | None = None
    seconds: float | None = None
    status: str = "pending"
    error: str | None = None


@dataclass
class Audit:
    """What a load run wrote: rows, rejected rows, duration and status per table."""

    run_id: str
    rows: list[AuditRow] = field(default_factory=list)

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The audit as a DataFrame, one row per table write in order, all with the run's id."""
        data = [(self.run_id, i + 1, r.layer, r.table_name, r.rows, r.rejected_rows, r.seconds, r.status, r.error)
                for i, r in enumerate(self.rows)]
        return spark.createDataFrame(
            data,
            "run_id string, step int, layer string, table_name string, rows bigint, rejected_rows bigint, "
            "seconds double, status string, error string",
        )


def write_table(df: DataFrame, path: str, audit: Audit, layer: str, name: str,
                rejected: int | None = None) -> AuditRow:
    """Write ``df`` as a new table at ``path`` and record the write in ``audit``.

    Tables go to fresh run folders, so nothing existing is replaced; a path
    that already holds data is an error.  The row count is observed during the
    write itself, so no extra pass over the data is made.  A failure is
    recorded, then raised.
    """
    row = AuditRow(layer, name, rejected_rows=rejected)
    audit.rows.append(row)
    return _write(df, path, row)


def write_tables(tables: dict[str, tuple[DataFrame, str]], audit: Audit, layer: str,
                 rejected: dict[str, int] | None = None, parallel: int = 8) -> list[AuditRow]:
    """Write independent tables of one layer as concurrent Spark jobs.

    ``tables`` maps a table name to ``(DataFrame, path)``.  Each write is its
    own job, so small tables no longer wait for large ones and the cluster
    stays busy; audit rows keep the order of ``tables``.  Every write is
    attempted; if any failed, all outcomes are recorded and the first error
    is raised.
    """
    rejected = rejected or {}
    rows = [AuditRow(layer, name, rejected_rows=rejected.get(name)) for name in tables]
    audit.rows.extend(rows)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(rows)))) as pool:
        futures = [pool.submit(_write, df, path, row) for row, (df, path) in zip(rows, tables.values())]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return rows


def _write(df: DataFrame, path: str, row: AuditRow) -> AuditRow:
    obs = Observation(f"{row.layer}_{row.table_name}_{uuid.uuid4().hex[:6]}")
    started = time.monotonic()
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(path)
        row.rows = int(obs.get["rows"])
        row.status = "ok"
    except Exception as exc:
        row.status = "failed"
        row.error = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        row.seconds = round(time.monotonic() - started, 3)
    return row
