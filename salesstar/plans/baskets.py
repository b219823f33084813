"""Margins at the cost of the day, retention of new customers, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.semantics import match_key
from salesstar.plans.gold import BROADCAST_PRODUCTS, Gold

BROADCAST_VERSIONS = 4_000_000  # about 100 bytes each in the memory of an executor


def sales_margin(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, cost and margin per order year and category, each line costed by the version in force on its order date.

    The versions of a product number become one row before the join, so a line
    meets exactly one row and is never repeated.  Up to ``BROADCAST_VERSIONS`` versions
    are broadcast, so no task sorts the lines.
    """
    started = products.where(F.col("prd_start_dt").isNotNull()).groupBy(match_key("prd_key").alias("_pk"), "prd_start_dt").agg(
        F.min(F.struct((-F.col("prd_cost").cast("long")).alias("minus_cost"), "cat_id")).alias("v"))
    versions = started.groupBy("_pk").agg(F.collect_list(F.struct("prd_start_dt", "v")).alias("_versions"))
    in_force = F.array_max(F.filter("_versions", lambda v: v.prd_start_dt <= F.col("sls_order_dt")))
    if started.count() <= BROADCAST_VERSIONS:
        versions = F.broadcast(versions)
    lines = sales.join(versions, match_key("sls_prd_key") == F.col("_pk"), "left").withColumn("_v", in_force)
    quantity = F.col("sls_quantity").cast("long")
    costed = F.col("_v").isNotNull() & F.col("sls_sales").isNotNull() & quantity.isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(F.col("_costed"), value)), F.lit(0)).cast("long")
    named = lines.withColumns({"_costed": costed, "_cat": F.col("_v.v.cat_id"), "order_year": F.year("sls_order_dt")})
    # totals per category id first, so the lookup joins a handful of rows
    sums = named.groupBy("order_year", "_cat").agg(
        total(F.col("sls_sales")).alias("total_sales"), total(-quantity * F.col("_v.v.minus_cost")).alias("total_cost"),
        F.count_if(~F.col("_costed")).alias("uncosted_lines"))
    names = categories.select(F.col("id").alias("_id"), F.col("cat").alias("category"))
    return sums.join(names, F.col("_cat") == F.col("_id"), "left").groupBy("order_year", "category").agg(
        F.sum("total_sales").alias("total_sales"), F.sum("total_cost").alias("total_cost"),
        (F.sum("total_sales") - F.sum("total_cost")).alias("margin"), F.sum("uncosted_lines").alias("uncosted_lines"))


def customer_retention(gold: Gold) -> DataFrame:
    """Per month of first orders and months since: how many of those customers ordered, and their share."""
    keys = gold.customers.select("customer_key", "customer_id")
    months = (
        gold.sales.where("order_date IS NOT NULL AND customer_key IS NOT NULL")
        .select("customer_key", F.trunc("order_date", "month").alias("month")).distinct()
        .join(keys, "customer_key").select("customer_id", "month").distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(first, "customer_id").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    return active.join(sizes, "cohort_month").withColumn("retention", F.col("active_customers") / F.col("cohort_customers")).select(
        "cohort_month", "months_since", "active_customers", "cohort_customers", "retention")


def products_bought_together(gold: Gold) -> DataFrame:
    """Pairs of products in one order, with how much more often they meet than by chance (``lift``).

    A product number is stood for by the smallest of its keys until the pairs are
    counted, so tasks sort and hash short numbers, not texts.
    """
    numbers = gold.products.where("product_number IS NOT NULL").select(
        "product_key", "product_number", F.min("product_key").over(Window.partitionBy("product_number")).alias("product"))
    small = gold.products.count() <= BROADCAST_PRODUCTS
    lookup = lambda df: F.broadcast(df) if small else df
    bought = (
        gold.sales.where("order_number IS NOT NULL AND product_key IS NOT NULL").select("order_number", "product_key")
        .join(lookup(numbers.select("product_key", "product")), "product_key").select("order_number", "product")
        .where("product IS NOT NULL").distinct()  # said here, so that Spark sees one table in all its uses below
    )
    single = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")).join(
        numbers.where("product_key = product").select("product", "product_number"), "product")
    orders = bought.groupBy("order_number").agg(F.array_sort(F.collect_list("product")).alias("products"))
    first = orders.select("products", F.posexplode("products").alias("at", "x"))
    pairs = first.select("x", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("y"))
    together = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("orders_together"))
    side = lambda name: lookup(single.select(F.col("product").alias(name), F.struct("product_number", "n").alias(f"_{name}")))
    total = bought.agg(F.count_distinct("order_number").alias("_orders"))
    named = together.join(side("x"), "x").join(side("y"), "y").select(
        "orders_together", F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"))  # by number, which differs
    lift = F.col("orders_together") * F.col("_orders") / (F.col("a.n").cast("double") * F.col("b.n"))
    return named.crossJoin(total).select(  # one row of totals
        F.col("a.product_number").alias("product_a"), F.col("b.product_number").alias("product_b"), "orders_together",
        F.col("a.n").alias("orders_a"), F.col("b.n").alias("orders_b"), lift.alias("lift"))
