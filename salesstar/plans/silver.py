"""Silver layer: cleansed copies of the six bronze tables.

Each table is one ``select`` over its bronze table, so every output column is
computed from the raw input row (the price repair reads the raw amount, the
version end reads the raw product key).  Only customers and products shuffle:
customers to keep the newest record per id, products to find the next version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions import (
    COUNTRY_CODES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    category_id,
    fill_default,
    map_codes,
    null_if_after,
    parse_int_date,
    product_number,
    remove_chars,
    repair_amount,
    repair_price,
    standardize,
    strip_prefix,
    trim_spaces,
)
from salesstar.operators import keep_latest, with_next_start

# silver table -> the bronze table it cleanses (silver keeps the bronze names).
SILVER_OF_BRONZE = {
    "silver_customers": "crm_cust_info",
    "silver_products": "crm_prd_info",
    "silver_sales": "crm_sales_details",
    "silver_demographics": "erp_cust_az12",
    "silver_locations": "erp_loc_a101",
    "silver_categories": "erp_px_cat_g1v2",
}


def silver_customers(raw: DataFrame) -> DataFrame:
    """Newest record per customer id, names trimmed, status and gender spelled out."""
    latest = keep_latest(raw, "cst_id", "cst_create_date")
    return latest.select(
        F.col("cst_id"),
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        map_codes("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        map_codes("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
        F.col("cst_create_date"),
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Key split into category id and product number, cost filled, line spelled out, end derived.

    The exported end date is discarded: a version ends the day before the next
    version of the same raw key starts, and the last version stays open.
    """
    return with_next_start(raw, "prd_key", "prd_start_dt", tiebreak="prd_id", name="_next").select(
        F.col("prd_id"),
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        fill_default("prd_cost", 0).alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        F.date_sub(F.to_date("_next"), 1).alias("prd_end_dt"),
    )


def silver_sales(raw: DataFrame) -> DataFrame:
    """Dates parsed and amount and price repaired; no line is dropped. A map-only step."""
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_demographics(raw: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Key prefix stripped, birth dates after ``as_of`` nulled, gender spelled out."""
    return raw.select(
        strip_prefix("cid").alias("cid"),
        null_if_after("bdate", as_of).alias("bdate"),
        map_codes("gen", ERP_GENDER_CODES).alias("gen"),
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Dashes removed from keys, country codes and blanks standardised."""
    return raw.select(
        remove_chars("cid", "-").alias("cid"),
        standardize("cntry", COUNTRY_CODES).alias("cntry"),
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """Categories are clean at the source and copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")


def build_silver(bronze: dict[str, DataFrame], as_of: _dt.date | str | None = None) -> dict[str, DataFrame]:
    """All six silver tables (lazy), keyed by silver table name."""
    return {
        "silver_customers": silver_customers(bronze["crm_cust_info"]),
        "silver_products": silver_products(bronze["crm_prd_info"]),
        "silver_sales": silver_sales(bronze["crm_sales_details"]),
        "silver_demographics": silver_demographics(bronze["erp_cust_az12"], as_of),
        "silver_locations": silver_locations(bronze["erp_loc_a101"]),
        "silver_categories": silver_categories(bronze["erp_px_cat_g1v2"]),
    }
