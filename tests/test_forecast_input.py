"""The forecast reads the order lines once, however much it learns from them."""

from __future__ import annotations

import datetime as _dt

from salesstar.plans.planning import demand_forecast


def test_order_lines_are_read_once(spark, tmp_path):
    lines = [("A", _dt.date(2024, month, 3), month) for month in range(1, 13)]
    path = str(tmp_path / "lines")
    spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_quantity int").write.parquet(path)
    forecast = demand_forecast(spark.read.parquet(path), "2025-01-01")
    assert not [f for f in forecast.inputFiles() if path in f], "only the staged monthly totals are left to read"
    past = {r.order_month.month: r.actual_quantity for r in forecast.where("order_month < '2025-01-01'").collect()}
    assert past == {month: month for month in range(1, 13)}
