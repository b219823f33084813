"""Per-customer and per-product reports over dated sales.

Both reports aggregate the dated fact rows by surrogate key first (one shuffle
of the fact, reduced map-side) and then attach the dimension attributes, so the
join carries one row per customer or product.  Sales without a matching
dimension row form one report row with a NULL key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions import as_of_date, bucketize, concat_text, int_div, month_diff, year_diff
from salesstar.operators.distinct import totals_and_distinct
from salesstar.plans.analytics import segment_of
from salesstar.plans.gold import Gold

# Age bands of the customer report, as (label, lowest age, highest age).
AGE_BANDS = (("under 20", None, 19), ("20-29", 20, 29), ("30-39", 30, 39), ("40-49", 40, 49))
AGE_BAND_OTHER = "50 and above"

# Revenue thresholds of the product report.
HIGH_PERFORMER_SALES = 50000
MID_RANGE_SALES = 10000


def _dated(gold: Gold) -> DataFrame:
    return gold.sales.where(F.col("order_date").isNotNull())


def report_customers(gold: Gold, as_of: _dt.date | str | None = None) -> DataFrame:
    """One row per customer with dated sales: identity, age band, segment, totals and averages."""
    ref = as_of_date(as_of)
    per_customer = totals_and_distinct(_dated(gold), "customer_key", {
        "total_sales": F.sum(F.col("sales_amount").cast("long")),
        "total_quantity": F.sum(F.col("quantity").cast("long")),
        "last_order": F.max("order_date"),
        "_first_order": F.min("order_date"),
    }, {"total_orders": "order_number", "total_products": "product_key"})
    joined = per_customer.join(
        gold.customers.select("customer_key", "customer_number", "first_name", "last_name", "birth_date"),
        "customer_key", "left",
    )
    age = year_diff("birth_date", ref)
    lifespan = month_diff("_first_order", "last_order")
    age_rules = [(age <= high if low is None else age.between(low, high), label) for label, low, high in AGE_BANDS]
    sales = F.col("total_sales")
    return joined.select(
        "customer_number",
        concat_text("first_name", F.lit(" "), "last_name").alias("customer_name"),
        age.alias("age"),
        bucketize(age, age_rules, AGE_BAND_OTHER).alias("age_group"),
        segment_of(sales, lifespan).alias("customer_segment"),
        "total_orders", "total_sales", "total_quantity", "total_products", "last_order",
        month_diff("last_order", ref).alias("recency"),
        lifespan.alias("life_span_month"),
        F.when(sales == 0, F.lit(0).cast("long")).otherwise(int_div(sales, "total_orders")).alias("avg_order_value"),
        F.when(lifespan == 0, F.lit(0).cast("long")).otherwise(int_div(sales, lifespan)).alias("avg_monthly_spend"),
    )


def report_products(gold: Gold, as_of: _dt.date | str | None = None) -> DataFrame:
    """One row per product with dated sales: attributes, segment, totals, recency and averages.

    ``avg_selling_price`` is the floating-point mean of the per-line ratio
    amount / quantity over lines with a non-zero quantity, rounded to one
    decimal.
    """
    ref = as_of_date(as_of)
    qty = F.col("quantity")
    ratio = F.col("sales_amount").cast("double") / F.when(qty != 0, qty).cast("double")
    per_product = totals_and_distinct(_dated(gold), "product_key", {
        "last_sale_date": F.max("order_date"),
        "_first_sale": F.min("order_date"),
        "total_sales": F.sum(F.col("sales_amount").cast("long")),
        "total_quantity": F.sum(qty.cast("long")),
        "_avg_ratio": F.avg(ratio),
    }, {"total_orders": "order_number", "total_customers": "customer_key"})
    joined = per_product.join(
        gold.products.select("product_key", "product_name", "category", "subcategory", "cost"),
        "product_key", "left",
    )
    lifespan = month_diff("_first_sale", "last_sale_date")
    sales = F.col("total_sales")
    segment = (F.when(sales > HIGH_PERFORMER_SALES, "High-Performer")
               .when(sales >= MID_RANGE_SALES, "Mid-Range")
               .otherwise("Low-Performer"))
    return joined.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        month_diff("last_sale_date", ref).alias("recency_in_months"),
        segment.alias("product_segment"),
        lifespan.alias("lifespan"),
        "total_orders", "total_sales", "total_quantity", "total_customers",
        F.round(F.col("_avg_ratio"), 1).alias("avg_selling_price"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("long"))
        .otherwise(int_div(sales, "total_orders")).alias("avg_order_revenue"),
        F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan)).alias("avg_monthly_revenue"),
    )
