"""Order lines meet products without being shuffled, whatever Spark's own broadcast limit."""

from __future__ import annotations

import pytest

from salesstar.plans.baskets import products_bought_together, sales_margin
from salesstar.plans.gold import Gold, fact_sales


@pytest.fixture
def no_own_broadcasts(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    yield
    spark.conf.set(limit, before)


def test_fact_shuffles_lines_for_the_customer_only(spark, no_own_broadcasts):
    sales = spark.createDataFrame([("o1", "p1", 5), ("o2", "p9", None)], "sls_ord_num string, sls_prd_key string, sls_cust_id long").selectExpr(
        "*", "date'2024-05-01' AS sls_order_dt", "date'2024-05-02' AS sls_ship_dt", "date'2024-05-03' AS sls_due_dt",
        "4 AS sls_sales", "2 AS sls_quantity", "2 AS sls_price")
    products = spark.createDataFrame([(1, "P1")], "product_key long, product_number string")
    customers = spark.createDataFrame([(3, 5)], "customer_key long, customer_id long")
    fact = fact_sales(sales, products, customers)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[:3] for r in fact.collect()} == {("o1", 1, 3), ("o2", None, None)}
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1


def test_margin_costs_lines_without_sorting_them(spark, no_own_broadcasts):
    sales = spark.createDataFrame([("p1", 10, 2), ("p1", 7, 1), ("p9", 5, 1)], "sls_prd_key string, sls_sales int, sls_quantity int").selectExpr(
        "*", "date'2024-05-01' AS sls_order_dt")
    products = spark.createDataFrame([("P1", "c", 3, "2023-01-01"), ("P1", "c", 4, "2024-01-01"), ("P1", "c", 9, "2024-06-01")],
                                     "prd_key string, cat_id string, prd_cost int, day string").selectExpr("*", "date(day) AS prd_start_dt")
    categories = spark.createDataFrame([("c", "Cookware")], "id string, cat string")
    margin = sales_margin(sales, products, categories)
    plan = margin._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in margin.collect()} == {(2024, "Cookware", 17, 12, 5, 0), (2024, None, 0, 0, 0, 1)}
    assert plan.count("BroadcastHashJoin") == 1


def test_pairs_are_counted_by_short_keys(spark, no_own_broadcasts):
    products = spark.createDataFrame([(1, "B"), (2, "A"), (3, "B"), (4, None), (5, "C")], "product_key long, product_number string")
    sales = spark.createDataFrame([("o1", 1), ("o1", 3), ("o1", 2), ("o2", 3), ("o2", 2), ("o2", 4), ("o3", 5), ("o4", None)],
                                  "order_number string, product_key long")
    pairs = products_bought_together(Gold(customers=None, products=products, sales=sales))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("A", "B", 2, 2, 2, 1.5)]
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "order_number" in line]
    assert dealt and not any("product_number" in line for line in dealt)
