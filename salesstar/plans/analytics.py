"""Exploration and analysis queries over the gold star schema.

Every function takes the three gold tables (``Gold``) and returns a lazy
DataFrame.  Queries that need dimension attributes aggregate the fact by its
surrogate key first and join the (unique-keyed) dimension afterwards, so the
join sees one row per key instead of one per order line and a hot product or
customer is reduced inside the map tasks.  Windows only ever run over
aggregated rows (one per month, year, category or product-year).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions import as_of_date, bucketize, int_avg, int_div, month_diff, year_diff
from salesstar.operators import compare_periods, share_of_total, top_n
from salesstar.plans.gold import Gold


def _sum_long(c: str):
    return F.sum(F.col(c).cast("long"))


# ---- dimensions -------------------------------------------------------------

def countries(gold: Gold) -> DataFrame:
    """Distinct customer countries, NULL included."""
    return gold.customers.select("country").distinct()


def product_hierarchy(gold: Gold) -> DataFrame:
    """Distinct (category, subcategory, product_name) of current products."""
    return gold.products.select("category", "subcategory", "product_name").distinct()


def customers_by_country(gold: Gold) -> DataFrame:
    """Customers per country, NULL being one group."""
    return gold.customers.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))


def customers_by_gender(gold: Gold) -> DataFrame:
    """Customers per resolved gender."""
    return gold.customers.groupBy("gender").agg(F.count(F.lit(1)).alias("total_customers"))


def products_by_category(gold: Gold) -> DataFrame:
    """Current products per category, NULL being one group."""
    return gold.products.groupBy("category").agg(F.count(F.lit(1)).alias("total_products"))


def avg_cost_by_category(gold: Gold) -> DataFrame:
    """Truncated integer mean cost per category; negative costs count."""
    return gold.products.groupBy("category").agg(int_avg("cost").alias("avg_cost"))


# Cost bands of current products: label and inclusive bounds.
COST_BANDS = (("Below 100", None, 99), ("100-500", 100, 500), ("500-1000", 501, 1000))
COST_BAND_OTHER = "above 1000"


def product_cost_segments(gold: Gold) -> DataFrame:
    """Current products per cost band; NULL cost falls in the last band."""
    cost = F.col("cost")
    rules = []
    for label, low, high in COST_BANDS:
        rules.append((cost <= high if low is None else cost.between(low, high), label))
    return (
        gold.products.select(bucketize(cost, rules, COST_BAND_OTHER).alias("cost_range"))
        .groupBy("cost_range").agg(F.count(F.lit(1)).alias("total_products"))
    )


# ---- one-row measures -------------------------------------------------------

def order_date_range(gold: Gold) -> DataFrame:
    """First and last order dates and the calendar years between them."""
    return gold.sales.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select("*", year_diff("first_order_date", "last_order_date").alias("year_sales_available"))


def customer_age_range(gold: Gold, as_of: _dt.date | str | None = None) -> DataFrame:
    """Oldest and youngest birth dates and their ages (year difference) at ``as_of``."""
    ref = as_of_date(as_of)
    return gold.customers.agg(
        F.min("birth_date").alias("oldest_birth_date"),
        F.max("birth_date").alias("youngest_birth_date"),
    ).select(
        "oldest_birth_date",
        year_diff("oldest_birth_date", ref).alias("oldest_age"),
        "youngest_birth_date",
        year_diff("youngest_birth_date", ref).alias("youngest_age"),
    )


def _fact_measures(gold: Gold) -> DataFrame:
    return gold.sales.agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        int_avg("price").alias("avg_price"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("ordering_customers"),
    )


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Merge one-row (name, value) frames into a single row with one column per name."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names])


def _stack(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n).cast("long"))])
                     .alias("name", "value"))


def headline_measures(gold: Gold) -> DataFrame:
    """One row of business totals over the fact and both dimensions."""
    fact = _stack(_fact_measures(gold), ["total_sales", "total_quantity", "avg_price", "total_orders",
                                         "ordering_customers"])
    products = gold.products.agg(F.count(F.lit(1)).alias("total_products"))
    customers = gold.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    names = ["total_sales", "total_quantity", "avg_price", "total_orders", "total_products",
             "total_customers", "ordering_customers"]
    return _one_row([fact, _stack(products, ["total_products"]), _stack(customers, ["total_customers"])], names)


def kpi_summary(gold: Gold) -> DataFrame:
    """Key measures stacked as (measure_name, measure_value) rows."""
    fact = gold.sales.agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        int_avg("price").alias("avg_price"),
        F.count_distinct("order_number").alias("total_order"),
    )
    products = gold.products.agg(F.count("product_name").alias("total_number_of_product"))
    customers = gold.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    parts = [
        _stack(fact, ["total_sales", "total_quantity", "avg_price", "total_order"]),
        _stack(products, ["total_number_of_product"]),
        _stack(customers, ["total_customers"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("name").alias("measure_name"), F.col("value").alias("measure_value"))


# ---- fact by dimension ------------------------------------------------------

def _sales_by_product_key(gold: Gold, dated_only: bool = False) -> DataFrame:
    fact = gold.sales.where(F.col("order_date").isNotNull()) if dated_only else gold.sales
    return fact.groupBy("product_key").agg(
        _sum_long("sales_amount").alias("_sales"), _sum_long("quantity").alias("_qty"))


def _sales_by_customer_key(gold: Gold) -> DataFrame:
    return gold.sales.groupBy("customer_key").agg(
        _sum_long("sales_amount").alias("_sales"), _sum_long("quantity").alias("_qty"))


def revenue_by_category(gold: Gold) -> DataFrame:
    """Sales per product category; lines without a product form the NULL category."""
    per_key = _sales_by_product_key(gold)
    return (
        per_key.join(gold.products.select("product_key", "category"), "product_key", "left")
        .groupBy("category").agg(F.sum("_sales").alias("total_revenue"))
    )


def revenue_by_customer(gold: Gold) -> DataFrame:
    """Sales per customer key with the customer's names; unmatched lines form the NULL key."""
    per_key = _sales_by_customer_key(gold)
    return per_key.join(
        gold.customers.select("customer_key", "first_name", "last_name"), "customer_key", "left"
    ).select("customer_key", "first_name", "last_name", F.col("_sales").alias("total_revenue"))


def quantity_by_country(gold: Gold) -> DataFrame:
    """Units per customer country; unmatched lines join the NULL country."""
    per_key = _sales_by_customer_key(gold)
    return (
        per_key.join(gold.customers.select("customer_key", "country"), "customer_key", "left")
        .groupBy("country").agg(F.sum("_qty").alias("total_quantity"))
    )


def _revenue_by_product_name(gold: Gold) -> DataFrame:
    per_key = _sales_by_product_key(gold)
    return (
        per_key.join(gold.products.select("product_key", "product_name"), "product_key", "left")
        .groupBy("product_name").agg(F.sum("_sales").alias("total_revenue"))
    )


def top_products(gold: Gold, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue; a NULL total ranks lowest."""
    return top_n(_revenue_by_product_name(gold), "total_revenue", n, tiebreak=["product_name"])


def bottom_products(gold: Gold, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue; a NULL total ranks lowest of all."""
    return top_n(_revenue_by_product_name(gold), "total_revenue", n, tiebreak=["product_name"], highest=False)


def top_customers(gold: Gold, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue."""
    return top_n(revenue_by_customer(gold), "total_revenue", n, tiebreak=["customer_key"])


def least_active_customers(gold: Gold, n: int = 3) -> DataFrame:
    """The ``n`` ordering customers with the fewest distinct orders."""
    orders = gold.sales.groupBy("customer_key").agg(F.count_distinct("order_number").alias("total_order"))
    named = orders.join(
        gold.customers.select("customer_key", "first_name", "last_name"), "customer_key", "left"
    ).select("customer_key", "first_name", "last_name", "total_order")
    return top_n(named, "total_order", n, tiebreak=["customer_key"], highest=False)


# ---- over time --------------------------------------------------------------

def _dated(gold: Gold) -> DataFrame:
    return gold.sales.where(F.col("order_date").isNotNull())


def _period_measures(gold: Gold, period) -> DataFrame:
    return _dated(gold).groupBy(period).agg(
        _sum_long("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        _sum_long("quantity").alias("total_quantity"),
    )


def sales_by_year(gold: Gold) -> DataFrame:
    """Measures per order year over dated lines."""
    return _period_measures(gold, F.year("order_date").cast("int").alias("order_year"))


def sales_by_calendar_month(gold: Gold) -> DataFrame:
    """Measures per month number 1-12, all years pooled."""
    return _period_measures(gold, F.month("order_date").cast("int").alias("order_month"))


def sales_by_year_month(gold: Gold) -> DataFrame:
    """Measures per year and month, labelled like ``2020-Jan`` and ordered by date."""
    per_month = _period_measures(gold, F.trunc("order_date", "month").alias("_month"))
    return per_month.orderBy("_month").select(
        F.date_format("_month", "yyyy-MMM").alias("order_date"), "total_sales", "total_customers", "total_quantity")


def monthly_running_sales(gold: Gold) -> DataFrame:
    """Sales per month with a running total that never resets."""
    per_month = _dated(gold).groupBy(F.trunc("order_date", "month").alias("order_date")).agg(
        _sum_long("sales_amount").alias("total_sales"))
    # one row per month: the unpartitioned window sees only the calendar
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("order_date", "total_sales", F.sum("total_sales").over(w).alias("running_total_sale"))


def yearly_running_sales(gold: Gold) -> DataFrame:
    """Sales per year, running total, and the cumulative integer mean of yearly mean prices."""
    per_year = _dated(gold).groupBy(F.trunc("order_date", "year").alias("order_date")).agg(
        _sum_long("sales_amount").alias("total_sales"), int_avg("price").alias("avg_price"))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select(
        "order_date", "total_sales",
        F.sum("total_sales").over(w).alias("running_total_sale"),
        int_div(F.sum("avg_price").over(w), F.count("avg_price").over(w)).alias("moving_avg_price"),
    )


def product_year_over_year(gold: Gold) -> DataFrame:
    """Each product name's yearly sales against its own mean and its previous year with sales."""
    per_key_year = _dated(gold).groupBy("product_key", F.year("order_date").cast("int").alias("order_year")).agg(
        _sum_long("sales_amount").alias("_sales"))
    yearly = (
        per_key_year.join(gold.products.select("product_key", "product_name"), "product_key", "left")
        .groupBy("order_year", "product_name").agg(F.sum("_sales").alias("current_sales"))
    )
    return compare_periods(yearly, "product_name", "order_year")


def category_year_over_year(gold: Gold) -> DataFrame:
    """Each category's yearly sales against its own mean and its previous year with sales."""
    per_key_year = _dated(gold).groupBy("product_key", F.year("order_date").cast("int").alias("order_year")).agg(
        _sum_long("sales_amount").alias("_sales"))
    yearly = (
        per_key_year.join(gold.products.select("product_key", "category"), "product_key", "left")
        .groupBy("order_year", "category").agg(F.sum("_sales").alias("current_sales"))
    )
    return compare_periods(yearly, "category", "order_year")


def category_share(gold: Gold) -> DataFrame:
    """Each category's sales and its share of all sales as text such as ``12.34%``."""
    per_cat = revenue_by_category(gold).withColumnRenamed("total_revenue", "total_sales")
    return share_of_total(per_cat, "category", "total_sales", "percentage_of_total_sales")


def country_sales_share(gold: Gold) -> DataFrame:
    """Each customer country's sales and its share of all sales; unmatched lines form the NULL country."""
    per_key = _sales_by_customer_key(gold)
    per_country = (
        per_key.join(gold.customers.select("customer_key", "country"), "customer_key", "left")
        .groupBy("country").agg(F.sum("_sales").alias("total_sales"))
    )
    return share_of_total(per_country, "country", "total_sales", "percentage_of_total_sales")


# ---- customer segmentation --------------------------------------------------

VIP_SPEND = 5000
LOYAL_MONTHS = 12


def segment_of(spending, lifespan_months):
    """Customer segment from total spend and ordering lifespan in months."""
    loyal = lifespan_months >= LOYAL_MONTHS
    return (F.when(loyal & (spending > VIP_SPEND), "VIP_customer")
            .when(loyal, "Regular_customer")
            .otherwise("new_customer"))


def customer_segments(gold: Gold) -> DataFrame:
    """Ordering customers per segment; spending counts undated lines too."""
    per_customer = gold.sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        _sum_long("sales_amount").alias("spending"),
        month_diff(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    return (
        per_customer.select(segment_of(F.col("spending"), F.col("lifespan")).alias("customer_segment"))
        .groupBy("customer_segment").agg(F.count(F.lit(1)).alias("total_customer"))
    )
