"""Publish the star schema and both reports of a run as one unit, and open them in any later session.

A publication is a manifest that names the files of every table.  It is written
last and appears under its name in one step, so readers see either the tables of
the previous run or those of the new one, and a run that stops midway changes
nothing for them.  Opening a publication builds nothing.
"""

from __future__ import annotations

import json
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.plans.gold import Gold
from salesstar.plans.reports import report_customers, report_products
from salesstar.session import file_system
from salesstar.sources import write_tables

if TYPE_CHECKING:
    from salesstar.plans.pipeline import Run

MANIFESTS = "_publications"
# Column that adds up to a table's total sales; dimensions have none.
SALES_COLUMN = {"fact_sales": "sales_amount", "report_customers": "total_sales", "report_products": "total_sales"}


def publish(run: Run, tables: dict[str, str]) -> None:
    """Make the files of ``tables`` (name to path below the run's root) what readers of that root see."""
    folder = f"{run.root}/{MANIFESTS}"
    fs, draft = file_system(run.spark, f"{folder}/.{run.run_id}")
    out = fs.create(draft)
    out.write(json.dumps({"run_id": run.run_id, "as_of": run.as_of.isoformat(), "tables": tables}).encode())
    out.close()
    _, final = file_system(run.spark, f"{folder}/{run.run_id}.json")
    if not fs.rename(draft, final):
        raise RuntimeError(f"could not publish run {run.run_id} in {folder}")


def current_manifest(spark: SparkSession, root: str) -> dict:
    """The manifest of the last complete publication below ``root``."""
    fs, folder = file_system(spark, f"{root.rstrip('/')}/{MANIFESTS}")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    complete = [n for n in names if n.endswith(".json") and not n.startswith(".")]
    if not complete:
        raise LookupError(f"nothing has been published below {root}")
    return json.loads(spark.read.text(f"{root.rstrip('/')}/{MANIFESTS}/{max(complete)}", wholetext=True).first()[0])


def open_publication(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the last complete publication below ``root``, all from one run."""
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{path}") for name, path in current_manifest(spark, root)["tables"].items()}


def publish_gold(run: Run, gold: dict[str, DataFrame]) -> None:
    """Write the two reports over the run's gold tables and publish all five together."""
    star = Gold(customers=gold["dim_customers"], products=gold["dim_products"], sales=gold["fact_sales"])
    reports = {"report_customers": report_customers(star, run.as_of), "report_products": report_products(star, run.as_of)}
    write_tables({name: (df, run.path("reports", name)) for name, df in reports.items()}, run.audit, "reports")
    publish(run, {name: f"{run.run_id}/gold/{name}" for name in gold} | {name: f"{run.run_id}/reports/{name}" for name in reports})


def published_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per published table its number of rows and its total sales, NULL for dimensions."""
    total = None
    for name, df in tables.items():
        sales = F.sum(SALES_COLUMN[name]) if name in SALES_COLUMN else F.lit(None)
        row = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), sales.cast("long").alias("total_sales"))
        total = row if total is None else total.unionByName(row)
    return total
