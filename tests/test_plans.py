"""Physical plans: no Python in any query, no single-task step over unaggregated rows,
filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import inspect

import pytest

from conftest import AS_OF, data_dir
from salesstar.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SINGLE_TASK_OK = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "LocalLimit",
                  "GlobalLimit", "LocalTableScan")

READ_ONLY_QUERIES = [
    name for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_")
    and name not in (
                     "silver_sales_stream", "monthly_sales_stream")
]


def plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def run(spark, name):
    fn = getattr(queries, name)
    kwargs = {"as_of": AS_OF} if "as_of" in inspect.signature(fn).parameters else {}
    return fn(spark, data_dir("sf0.001"), **kwargs)


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_python_and_no_single_task_over_raw_rows(spark, name):
    df = run(spark, name)
    text = final_plan(df)
    for node in PYTHON_NODES:
        assert node not in text, f"{name} runs Python: {node}"
    lines = [ln for ln in text.splitlines() if ln.strip()]
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            child = next((c for c in lines[i + 1:] if c.strip()), "")
            # AQE wraps reused or materialised stages; look through them
            for c in lines[i + 1:i + 4]:
                if any(ok in c for ok in SINGLE_TASK_OK):
                    child = c
                    break
            assert any(ok in child for ok in SINGLE_TASK_OK), f"{name}: single-task exchange over {child.strip()}"


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(run(spark, "sales_by_year"))
    scan = next(ln for ln in text.splitlines() if "FileScan parquet" in ln and "order_date" in ln)
    assert "IsNotNull(order_date)" in scan
    assert "ReadSchema: struct<customer_key:bigint,order_date:date,sales_amount:bigint,quantity:int>" in scan
