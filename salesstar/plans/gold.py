"""Gold layer: the sales star schema built from silver.

* ``dim_customers``: cleansed CRM customers enriched with ERP demographics and
  location, gender reconciled, numbered 1..n by customer id.
* ``dim_products``: current product versions with their category, numbered
  1..n by start date then product id.
* ``fact_sales``: every cleansed order line with the surrogate keys of its
  current product and its customer.

Join plan: the two customer lookups are joined on one precomputed match key so
the customers are shuffled once for both, a key shared by very many of them in parts.  The category lookup is broadcast
after its size is checked.  The fact keeps order lines on the probe side of
left joins.  Keys and numbers of up to ``BROADCAST_PRODUCTS`` products are broadcast,
so the lines are shuffled for their customer only; AQE broadcasts a dimension that
turns out small and splits a hot product or customer key, and NULL customer ids are
spread over many tasks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions import match_key, prefer_source
from salesstar.operators import assign_dense_key
from salesstar.operators.joins import broadcast_up_to, lookup_join, spread_null_key

BROADCAST_PRODUCTS = 2_000_000  # about 100 bytes each in the memory of an executor


@dataclass(frozen=True)
class Gold:
    """The three gold tables."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def customer_lookups(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers with their ERP demographics and location, matched on the customer key.

    Keys match ignoring letter case and trailing spaces.  An unmatched customer
    keeps NULL lookup values; a key with several lookup rows repeats the
    customer once per combination.
    """
    d = demographics.select(match_key("cid").alias("_k"), "bdate", "gen")
    lo = locations.select(match_key("cid").alias("_k"), "cntry")
    return lookup_join(customers.withColumn("_k", match_key("cst_key")), [d, lo], "_k").drop("_k")


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with a dense ``customer_key`` ordered by customer id."""
    rows = customer_lookups(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    return assign_dense_key(rows, "customer_key", [F.col("customer_id").asc_nulls_first()])


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions with category, keyed by (start date, id)."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select("id", "cat", "subcat", "maintenance")
    rows = current.join(cats, current["cat_id"] == cats["id"], "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return assign_dense_key(
        rows, "product_key",
        [F.col("start_date").asc_nulls_first(), F.col("product_id").asc_nulls_first()],
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every silver order line with its product and customer surrogate keys.

    A line links to the current product version whatever its order date; no
    match leaves the key NULL, several matches repeat the line.
    """
    cust_null, cust_val = spread_null_key(F.col("sls_cust_id"), ["sls_ord_num", "sls_prd_key"])
    s = sales.select(
        "*",
        match_key("sls_prd_key").alias("_pk"),
        cust_null.alias("_cn"),
        cust_val.alias("_cv"),
    )
    p = broadcast_up_to(products.select(F.col("product_key"), match_key("product_number").alias("_ppk")), BROADCAST_PRODUCTS)
    c = customers.select(
        F.col("customer_key"), F.lit(False).alias("_ccn"), F.col("customer_id").alias("_ccv"))
    joined = (
        s.join(p, s["_pk"] == p["_ppk"], "left")
        .join(c, (s["_cn"] == c["_ccn"]) & (s["_cv"] == c["_ccv"]), "left")
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def build_dimensions(silver: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Customer and product dimensions, keyed concurrently (each key assignment runs Spark jobs)."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(dim_customers, silver["silver_customers"], silver["silver_demographics"],
                                silver["silver_locations"])
        products = pool.submit(dim_products, silver["silver_products"], silver["silver_categories"])
        return customers.result(), products.result()


def build_gold(silver: dict[str, DataFrame]) -> Gold:
    """The three gold tables (dimensions are keyed eagerly; the fact is lazy)."""
    customers, products = build_dimensions(silver)
    sales = fact_sales(silver["silver_sales"], products, customers)
    return Gold(customers=customers, products=products, sales=sales)
