"""Optional behaviours of the checks, and loading landed CSV files from storage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from salesstar.plans import quality
from salesstar.schemas import CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_PX_CAT_G1V2


def test_null_aware_anti_joins(spark):
    prods = spark.createDataFrame([(1, "ZZ-ZZ-X1", "p", 1, "M", None, None),
                                   (2, "AA-BB-X2", "q", 1, "M", None, None)], CRM_PRD_INFO)
    cats = spark.createDataFrame([(None, "c", "s", "No"), ("AA_BB", "c", "s", "No")], ERP_PX_CAT_G1V2)
    assert quality.unknown_categories(prods, cats).count() == 1
    assert quality.unknown_categories(prods, cats, null_aware=True).count() == 0
    sales = spark.createDataFrame([("SO1", "x2 ", 1, 1, 1, 1, 1, 1, 1)], CRM_SALES_DETAILS)
    assert [r.prd_id for r in quality.unsold_products(prods, sales).collect()] == [1]
    assert [r.prd_id for r in quality.unsold_products(prods, sales, null_aware=True).collect()] == [1]


def test_padding_sides(spark):
    cust = spark.createDataFrame([(1, "CU1", " a", "b ", "S", "F", None)], CRM_CUST_INFO)
    tables = {"crm_cust_info": cust, "crm_prd_info": spark.createDataFrame([], CRM_PRD_INFO),
              "erp_px_cat_g1v2": spark.createDataFrame([], ERP_PX_CAT_G1V2)}
    assert {r.value for r in quality.padded_values(tables, side="leading").collect()} == {" a"}


def test_strict_dates_and_date_pairs(spark):
    sales = spark.createDataFrame([("SO1", "P", 1, 20200140, 20200102, 20200103, 1, 1, 1),
                                   ("SO2", "P", 1, 20200101, 20200102, 20200103, 1, 1, 1)], CRM_SALES_DETAILS)
    assert quality.bad_int_dates(sales).count() == 0
    assert quality.bad_int_dates(sales, strict=True).count() == 1
    silver = spark.createDataFrame(
        [("SO1", "P", "2020-01-01", "2020-01-05", "2020-01-03")],
        "sls_ord_num string, sls_prd_key string, sls_order_dt string, sls_ship_dt string, sls_due_dt string",
    ).select("sls_ord_num", "sls_prd_key", *[F.to_date(c).alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")])
    assert quality.date_order_violations(silver).count() == 0
    pairs = quality.DATE_ORDER_PAIRS + (("sls_ship_dt", "sls_due_dt"),)
    assert quality.date_order_violations(silver, pairs).count() == 1


def test_non_distinct_amounts_and_product_orphans(spark):
    sales = spark.createDataFrame([("SO1", "P", 1, 1, 1, 1, 5, 2, 2), ("SO2", "P", 1, 1, 1, 1, 5, 2, 2)],
                                  CRM_SALES_DETAILS)
    assert quality.amount_violations(sales).count() == 1
    assert quality.amount_violations(sales, distinct=False).count() == 2
