"""Hand-computed cases of the silver, gold and report rules on tiny made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesstar.plans import analytics, quality, reports
from salesstar.plans.gold import Gold
from salesstar.plans.silver import silver_customers, silver_products
from salesstar.schemas import CRM_CUST_INFO, CRM_PRD_INFO, DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES

D = dt.date
T = dt.datetime


def test_newest_customer_record_wins(spark):
    rows = [(1, "CU1", "a", "x", "S", "F", D(2020, 1, 1)),
            (1, "CU1", " b ", "x", "M", "M", D(2020, 2, 1)),
            (1, "CU1", "c", "x", "S", "F", None),
            (None, "CU9", "n", "x", "S", "F", D(2021, 1, 1))]
    out = silver_customers(spark.createDataFrame(rows, CRM_CUST_INFO)).collect()
    assert len(out) == 1
    assert (out[0].cst_firstname, out[0].cst_marital_status, out[0].cst_gndr) == ("b", "Married", "Male")


def test_version_end_dates(spark):
    rows = [(1, "AA-BB-X1", "p", 5, "M", T(2019, 3, 1), None),
            (2, "AA-BB-X1", "p", 6, "M", T(2020, 3, 1, 10, 0), T(2000, 1, 1)),
            (3, "CC-DD-X2", "q", None, "r", T(2021, 5, 1), None),
            (4, "CC-DD-X2", "q", 1, "r", T(2021, 5, 1), None)]
    out = {r.prd_id: r for r in silver_products(spark.createDataFrame(rows, CRM_PRD_INFO)).collect()}
    assert out[1].prd_end_dt == D(2020, 2, 29) and out[2].prd_end_dt is None
    assert out[1].cat_id == "AA_BB" and out[1].prd_key == "X1"
    assert out[3].prd_cost == 0 and out[3].prd_line == "Road"
    # equal starts: one of the pair ends the day before it starts
    assert sorted([out[3].prd_end_dt, out[4].prd_end_dt], key=str) == [D(2021, 4, 30), None]


def _gold(spark, customers, products, sales):
    return Gold(
        customers=spark.createDataFrame(customers, DIM_CUSTOMERS),
        products=spark.createDataFrame(products, DIM_PRODUCTS),
        sales=spark.createDataFrame(sales, FACT_SALES),
    )


def _sale(pk, ck, day, amount, qty=1, order="SO1"):
    return (order, pk, ck, day, day, day, amount, qty, amount // max(qty, 1) if amount is not None else None)


def test_year_over_year_labels(spark):
    products = [(1, 1, "X1", "Widget", "C", "Cat", "Sub", "No", 5, "Road", D(2010, 1, 1))]
    g = _gold(spark, [], products, [_sale(1, None, D(2018, 5, 1), 10), _sale(1, None, D(2020, 5, 1), 11)])
    out = {r.order_year: r for r in analytics.product_year_over_year(g).collect()}
    assert out[2018].avg_sales == 10 and out[2018].avg_change == "avgPrice"
    assert out[2018].year_sale_change == "No change" and out[2018].previous_year_sales is None
    assert out[2020].avg_change == "above avg" and out[2020].previous_year_sales == 10
    assert out[2020].year_sale_change == "increasing"


def test_cost_bands(spark):
    products = [(i, i, f"P{i}", f"N{i}", "C", "Cat", "Sub", "No", cost, "Road", D(2010, 1, 1))
                for i, cost in enumerate([99, 100, 500, 501, 1000, 1001, None, -5])]
    g = _gold(spark, [], products, [])
    out = {r.cost_range: r.total_products for r in analytics.product_cost_segments(g).collect()}
    assert out == {"Below 100": 2, "100-500": 2, "500-1000": 2, "above 1000": 2}


def test_customer_segments_and_orphan_report_row(spark):
    customers = [(k, k, f"CU{k}", "F", "L", "DE", "Single", "Male", D(1990, 6, 1), D(2015, 1, 1)) for k in (1, 2, 3)]
    sales = [
        _sale(None, 1, D(2020, 1, 1), 2500, order="A"), _sale(None, 1, D(2021, 1, 1), 2500, order="B"),
        _sale(None, 2, D(2020, 1, 1), 2500, order="C"), _sale(None, 2, D(2021, 1, 1), 2501, order="D"),
        _sale(None, 3, D(2020, 1, 1), 4500, order="E"), _sale(None, 3, D(2020, 12, 1), 4500, order="F"),
        _sale(None, None, D(2020, 3, 1), 70, order="G"),
    ]
    g = _gold(spark, customers, [], sales)
    seg = {r.customer_segment: r.total_customer for r in analytics.customer_segments(g).collect()}
    assert seg == {"Regular_customer": 1, "VIP_customer": 1, "new_customer": 1}
    rep = {r.customer_number: r for r in reports.report_customers(g, "2025-01-01").collect()}
    orphan = rep[None]
    assert orphan.customer_name == " " and orphan.age is None and orphan.age_group == "50 and above"
    assert orphan.avg_monthly_spend == 0 and orphan.recency == 58
    assert rep["CU1"].age == 35 and rep["CU1"].age_group == "30-39"


def test_product_report_thresholds_and_zero_lifespan(spark):
    products = [(k, k, f"P{k}", f"N{k}", "C", "Cat", "Sub", "No", 5, "Road", D(2010, 1, 1)) for k in (1, 2, 3, 4, 5)]
    sales = [_sale(1, None, D(2020, 1, 1), 9999), _sale(2, None, D(2020, 1, 1), 10000),
             _sale(3, None, D(2020, 1, 1), 50000), _sale(4, None, D(2020, 1, 1), 50001),
             _sale(5, None, D(2020, 1, 1), 70)]
    g = _gold(spark, [], products, sales)
    rep = {r.product_key: r for r in reports.report_products(g, "2025-01-01").collect()}
    assert [rep[k].product_segment for k in (1, 2, 3, 4)] == [
        "Low-Performer", "Mid-Range", "Mid-Range", "High-Performer"]
    assert rep[5].avg_monthly_revenue == 70 and rep[5].avg_selling_price == 70.0


def test_padding_and_null_lookup_ids(spark):
    cust = spark.createDataFrame([(1, "CU1", " a", "b ", "S", "F", None)], CRM_CUST_INFO)
    tables = {"crm_cust_info": cust,
              "crm_prd_info": spark.createDataFrame([], CRM_PRD_INFO),
              "erp_px_cat_g1v2": spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")}
    padded = {(r.column_name, r.value) for r in quality.padded_values(tables).collect()}
    assert padded == {("cst_firstname", " a"), ("cst_lastname", "b ")}
    prods = spark.createDataFrame([(1, "ZZ-ZZ-X1", "p", 1, "M", None, None)], CRM_PRD_INFO)
    cats = spark.createDataFrame([(None, "c", "s", "No"), ("AA_BB", "c", "s", "No")],
                                 "id string, cat string, subcat string, maintenance string")
    assert [r.cat_id for r in quality.unknown_categories(prods, cats).collect()] == ["ZZ_ZZ"]


def test_running_totals_end_at_dated_total(spark):
    products = [(1, 1, "X1", "Widget", "C", "Cat", "Sub", "No", 5, "Road", D(2010, 1, 1))]
    sales = [_sale(1, None, D(2020, m, 3), 10 * m) for m in range(1, 13)] + [_sale(1, None, None, 999)]
    g = _gold(spark, [], products, sales)
    last = analytics.monthly_running_sales(g).orderBy(F.desc("order_date")).first()
    assert last.running_total_sale == sum(10 * m for m in range(1, 13))
