"""Cross-query invariants that must hold on any delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import AS_OF, data_dir
from salesstar.plans import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_dated_sales_agree_everywhere(spark, folder):
    fact = queries.fact_sales(spark, folder, as_of=AS_OF)
    dated = total(fact.where(F.col("order_date").isNotNull()), "sales_amount")
    running = queries.monthly_running_sales(spark, folder, as_of=AS_OF)
    assert running.orderBy(F.desc("order_date")).first().running_total_sale == dated
    assert total(queries.report_customers(spark, folder, as_of=AS_OF), "total_sales") == dated
    assert total(queries.report_products(spark, folder, as_of=AS_OF), "total_sales") == dated
    assert total(queries.sales_by_year(spark, folder, as_of=AS_OF), "total_sales") == dated
    yearly = queries.yearly_running_sales(spark, folder, as_of=AS_OF)
    assert yearly.orderBy(F.desc("order_date")).first().running_total_sale == dated


def test_all_sales_agree_across_breakdowns(spark, folder):
    all_sales = total(queries.fact_sales(spark, folder, as_of=AS_OF), "sales_amount")
    assert total(queries.revenue_by_category(spark, folder, as_of=AS_OF), "total_revenue") == all_sales
    assert total(queries.revenue_by_customer(spark, folder, as_of=AS_OF), "total_revenue") == all_sales
    assert total(queries.category_share(spark, folder, as_of=AS_OF), "total_sales") == all_sales
    assert total(queries.country_sales_share(spark, folder, as_of=AS_OF), "total_sales") == all_sales
    kpi = {r.measure_name: r.measure_value for r in queries.kpi_summary(spark, folder, as_of=AS_OF).collect()}
    assert kpi["total_sales"] == all_sales


def test_fact_rows_are_silver_rows_plus_fanout(spark, folder):
    silver = queries.silver_sales(spark, folder).count()
    fact = queries.fact_sales(spark, folder, as_of=AS_OF)
    dims = queries.dim_products(spark, folder, as_of=AS_OF)
    if queries.join_fanout(spark, folder, as_of=AS_OF).count() == 0:
        assert fact.count() == silver
    else:
        assert fact.count() >= silver
    assert dims.agg(F.min("product_key"), F.max("product_key"), F.count_distinct("product_key")).first() == (
        1, dims.count(), dims.count())


def test_segments_cover_every_ordering_customer(spark, folder):
    seg = total(queries.customer_segments(spark, folder, as_of=AS_OF), "total_customer")
    head = queries.headline_measures(spark, folder, as_of=AS_OF).first()
    assert seg == head.ordering_customers
