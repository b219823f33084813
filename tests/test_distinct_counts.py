"""Totals with distinct counts: right values for NULL and repeated keys, and no row multiplied on the way."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesstar.operators.distinct import totals_and_distinct


def test_totals_and_distinct_counts(spark):
    rows = [(1, "a", 10, 5), (1, "a", 10, 6), (1, "b", None, 7), (None, "a", 11, 1), (None, "c", 10, 2), (2, None, None, None)]
    df = spark.createDataFrame(rows, "k long, x string, y long, v long")
    out = totals_and_distinct(df, "k", {"total": F.sum("v"), "mean": F.avg("v")}, {"xs": "x", "ys": "y"})
    assert {tuple(r) for r in out.collect()} == {(1, 18, 6.0, 2, 1), (None, 3, 1.5, 2, 2), (2, None, None, 0, 0)}


def test_product_report_sends_no_row_once_for_each_distinct_count(spark):
    from salesstar.plans.gold import Gold
    from salesstar.plans.reports import report_products

    sales = spark.createDataFrame([("o1", 1, 7, 2, 1), ("o1", 1, 7, 4, 0), ("o2", None, 8, 6, 3)],
                                  "order_number string, product_key long, customer_key long, sales_amount int, quantity int").withColumn(
        "order_date", F.lit("2024-05-01").cast("date"))
    products = spark.createDataFrame([(1, "p", "c", "s", 3)], "product_key long, product_name string, category string, subcategory string, cost int")
    report = report_products(Gold(customers=None, products=products, sales=sales), "2025-01-01")
    assert {(r.product_name, r.total_orders, r.total_customers, r.total_sales, r.avg_selling_price) for r in report.collect()} == {
        ("p", 1, 1, 6, 2.0), (None, 1, 1, 6, 2.0)}
    assert "Expand" not in report._jdf.queryExecution().toString()


def test_customer_report_sends_no_row_once_for_each_distinct_count(spark):
    from salesstar.plans.gold import Gold
    from salesstar.plans.reports import report_customers

    sales = spark.createDataFrame([("o1", 1, 7, 2, 1), ("o1", 2, 7, 4, 1), ("o2", None, 7, 6, 3), ("o3", None, None, 5, 1)],
                                  "order_number string, product_key long, customer_key long, sales_amount int, quantity int").withColumn(
        "order_date", F.lit("2024-05-01").cast("date"))
    customers = spark.createDataFrame([(7, "c7", "A", "B")], "customer_key long, customer_number string, first_name string, last_name string").withColumn(
        "birth_date", F.lit("1990-01-01").cast("date"))
    report = report_customers(Gold(customers=customers, products=None, sales=sales), "2025-01-01")
    assert {(r.customer_number, r.total_orders, r.total_products, r.total_sales, r.total_quantity) for r in report.collect()} == {
        ("c7", 2, 2, 12, 5), (None, 1, 0, 5, 1)}
    assert "Expand" not in report._jdf.queryExecution().toString()
