"""Hand-worked cases of the star schema, margins, retention and baskets; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import AS_OF, data_dir
from salesstar.plans import baskets, queries
from salesstar.plans.gold import Gold
from salesstar.schemas import BRONZE

D = dt.date


@pytest.fixture()
def delivery(spark, tmp_path):
    """A folder of six raw tables that tests can add files to."""
    rows = {
        "crm_cust_info": [(7, "CU7", "Ann", "Ash", "S", "F", D(2020, 1, 1)), (3, "CU3 ", "Bob", "Bay", "M", None, D(2020, 1, 2))],
        "crm_prd_info": [(1, "AA-BB-P1", "old", 4, "M", dt.datetime(2019, 1, 1), None), (2, "AA-BB-P1", "new", 6, "M", dt.datetime(2020, 1, 1), None),
                         (3, "AA-CC-P2", "other", 1, "R", dt.datetime(2019, 6, 1), None)],
        "crm_sales_details": [("SO1", "p1", 7, 20190501, 20190502, 20190503, 10, 1, 10), ("SO1", "P2", 7, 20200501, 20200502, 20200503, 20, 2, 10),
                              ("SO2", "P1", None, 20200601, 20200602, 20200603, 30, 3, 10)],
        "erp_cust_az12": [("NASCU3", D(1980, 1, 1), "M"), ("cu7", D(1990, 1, 1), "F")],
        "erp_loc_a101": [("CU-3", "DE"), ("CU-7", "US"), ("CU-7", "France")],
        "erp_px_cat_g1v2": [("AA_BB", "Tools", "Saws", "Yes")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, BRONZE[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_dimensions_and_fact(spark, delivery):
    customers = queries.dim_customers(spark, delivery, as_of=AS_OF).orderBy("customer_key").collect()
    # two locations repeat customer 7; keys follow the customer id; CRM gender wins, else ERP
    assert [(r.customer_id, r.country, r.gender) for r in customers][0] == (3, "Germany", "Male")
    assert sorted(r.country for r in customers[1:]) == ["France", "United States"]
    assert [r.customer_key for r in customers] == [1, 2, 3]
    products = queries.dim_products(spark, delivery, as_of=AS_OF).orderBy("product_key").collect()
    assert [(r.product_number, r.product_name, r.category) for r in products] == [("P2", "other", None), ("P1", "new", "Tools")]
    fact = queries.fact_sales(spark, delivery, as_of=AS_OF).collect()
    assert len(fact) == 5  # both lines of customer 7 twice, the line without customer once
    assert {(r.order_number, r.product_key) for r in fact} == {("SO1", 2), ("SO1", 1), ("SO2", 2)}
    assert [r.customer_key for r in fact if r.order_number == "SO2"] == [None]


def test_only_the_needed_gold_table_is_written(spark, delivery, tmp_path_factory):
    from salesstar.plans.warehouse import Warehouse
    root = str(tmp_path_factory.mktemp("gold"))
    assert Warehouse(spark, delivery, AS_OF, root).gold.customers.count() == 3
    written = [t for run in os.listdir(root) for t in os.listdir(f"{root}/{run}/gold")]
    assert written == ["dim_customers"]


def test_margin_uses_the_version_of_the_order_date(spark, delivery):
    rows = {(r.order_year, r.category): (r.total_sales, r.total_cost, r.margin, r.uncosted_lines)
            for r in queries.sales_margin(spark, delivery).collect()}
    assert rows == {(2019, "Tools"): (10, 4, 6, 0), (2020, None): (20, 2, 18, 0), (2020, "Tools"): (30, 18, 12, 0)}


def test_retention_and_baskets(spark):
    customers = spark.createDataFrame([(1, 10), (2, 10), (3, 30)], "customer_key int, customer_id long")
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "product_key int, product_number string")
    sales = spark.createDataFrame(
        [("o1", 1, 1, D(2020, 1, 5)), ("o1", 2, 1, D(2020, 1, 5)), ("o1", 2, 1, D(2020, 1, 5)), ("o2", 1, 2, D(2020, 3, 1)),
         ("o3", 3, 3, D(2020, 1, 9)), ("o4", None, None, None)],
        "order_number string, product_key int, customer_key int, order_date date")
    model = Gold(customers, products, sales)
    kept = {(r.cohort_month, r.months_since): (r.active_customers, r.retention) for r in baskets.customer_retention(model).collect()}
    assert kept == {(D(2020, 1, 1), 0): (2, 1.0), (D(2020, 1, 1), 2): (1, 0.5)}
    assert [tuple(r) for r in baskets.products_bought_together(model).collect()] == [("A", "B", 1, 2, 1, 1.5)]
