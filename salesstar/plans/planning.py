"""Sales figures for dashboards, the trace of revenue through the warehouse, and a demand forecast."""

from __future__ import annotations

import datetime as _dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.functions import as_of_date, repair_amount
from salesstar.plans.gold import Gold
from salesstar.session import stage

CELL = ("order_year", "country", "category")
TOTALLED = ("all_years", "all_countries", "all_categories")

# Months of history behind a product's expected level, and behind the seasonal pattern of all products.
LEVEL_MONTHS = 24
SEASON_MONTHS = 36


def _levels(cell: Column) -> Column:
    """A cell at all eight levels of detail: every choice of columns that are totalled."""
    return F.array(*[
        F.struct(*[F.when(F.lit(not total), cell[c]).alias(c) for c, total in zip(CELL, totals)], *[F.lit(t).alias(n) for t, n in zip(totals, TOTALLED)])
        for totals in product((False, True), repeat=len(CELL))])


def dashboard_totals(gold: Gold) -> DataFrame:
    """Sales, quantity, orders and customers for every year, country and category, with all subtotals.

    Orders and customers are counted once per total: each first gathers the few
    cells it occurs in, so no fact row is repeated for the eight levels.
    """
    lines = (
        gold.sales.join(gold.customers.select("customer_key", "country"), "customer_key", "left")
        .join(gold.products.select("product_key", "category"), "product_key", "left")
        .select(F.struct(F.year("order_date").alias("order_year"), "country", "category").alias("cell"),
                "order_number", "customer_key", F.col("sales_amount").alias("sales"), F.col("quantity").cast("long").alias("quantity"))
    )
    sums = lines.groupBy("cell").agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")).select(
        F.explode(_levels(F.col("cell"))).alias("level"), "sales", "quantity")

    def occurrences(of: str, name: str) -> DataFrame:
        cells = lines.where(F.col(of).isNotNull()).groupBy(of).agg(F.collect_set("cell").alias("cells"))
        levels = F.array_distinct(F.flatten(F.transform("cells", _levels)))
        return cells.select(F.explode(levels).alias("level")).groupBy("level").agg(F.count(F.lit(1)).alias(name))

    parts = sums.unionByName(occurrences("order_number", "orders"), True).unionByName(occurrences("customer_key", "customers"), True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    return parts.groupBy("level").agg(
        F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
        count("orders").alias("total_orders"), count("customers").alias("total_customers"),
    ).select("level.*", "total_sales", "total_quantity", "total_orders", "total_customers")


def revenue_reconciliation(raw_sales: DataFrame, gold: Gold) -> DataFrame:
    """Lines and amount of each step from the source extract to the reports; every difference has a step of its own."""
    raw = F.coalesce(F.col("sls_sales").cast("long"), F.lit(0))
    clean = F.coalesce(repair_amount("sls_sales", "sls_quantity", "sls_price"), F.lit(0))
    missing = F.col("sls_sales").isNull()
    corrected = ~missing & ~repair_amount("sls_sales", "sls_quantity", "sls_price").eqNullSafe(F.col("sls_sales").cast("long"))
    amount = F.coalesce("sales_amount", F.lit(0))
    undated = F.col("order_date").isNull()
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    source = raw_sales.agg(
        F.count(F.lit(1)).alias("n"), number(F.sum(raw)).alias("raw"), number(F.sum(clean)).alias("clean"),
        F.count_if(missing).alias("n_missing"), number(F.sum(F.when(missing, clean))).alias("missing"),
        F.count_if(corrected).alias("n_corrected"), number(F.sum(F.when(corrected, clean - raw))).alias("corrected"))
    fact = gold.sales.agg(
        F.count(F.lit(1)).alias("n_fact"), number(F.sum(amount)).alias("fact"),
        F.count_if(undated).alias("n_undated"), number(F.sum(F.when(undated, amount))).alias("undated"))
    steps = [
        ("source", "n", "raw"), ("missing_amount", "n_missing", "missing"), ("corrected_amount", "n_corrected", "corrected"),
        ("repeated", "n_fact - n", "fact - clean"), ("fact_sales", "n_fact", "fact"), ("undated", "n_undated", "-undated"),
        ("reports", "n_fact - n_undated", "fact - undated"),
    ]
    rows = F.array(*[F.struct(F.lit(s).alias("step"), F.expr(n).alias("lines"), F.expr(a).alias("amount")) for s, n, a in steps])
    return source.crossJoin(fact).select(F.inline(rows))  # one row each


def _expected(monthly: DataFrame, origin: Column) -> DataFrame:
    """Per product and each of the twelve months from ``origin`` on, the quantity to expect from the months before it.

    A product's level is its mean month of the last two years; how a calendar
    month differs from the mean month is taken from all products together, as
    single products sell too little to show a season.
    """
    age = F.months_between(origin, "order_month").cast("int")
    past = monthly.where(age >= 1)
    levels = past.where(age <= LEVEL_MONTHS).groupBy("product_number").agg((F.sum("quantity") / LEVEL_MONTHS).alias("level"))
    season = past.where(age <= SEASON_MONTHS).groupBy(F.month("order_month").alias("month")).agg(F.sum("quantity").alias("sold"))
    mean = season.agg((F.sum("sold") / 12).alias("mean"))
    factors = season.crossJoin(F.broadcast(mean)).select("month", F.when(F.col("mean") > 0, F.col("sold") / F.col("mean")).otherwise(0.0).alias("factor"))  # twelve rows
    months = levels.select("product_number", "level", F.explode(F.sequence(origin, F.add_months(origin, 11), F.expr("interval 1 month"))).alias("order_month"))
    return months.join(F.broadcast(factors), F.month("order_month") == F.col("month"), "left").select(
        "product_number", "order_month", F.greatest(F.col("level") * F.coalesce("factor", F.lit(0.0)), F.lit(0.0)).alias("forecast_quantity"))


def demand_forecast(sales: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Units per product in each of the next twelve months, and what the same method would have forecast for the last twelve.

    The monthly totals are staged, so the order lines are read once for all that is learned from them.
    """
    cut = F.trunc(as_of_date(as_of), "month")
    lines = sales.where(F.col("sls_order_dt") < cut)
    monthly = stage(lines.groupBy(F.col("sls_prd_key").alias("product_number"), F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.sum(F.coalesce(F.col("sls_quantity").cast("long"), F.lit(0))).alias("quantity")))
    start = F.add_months(cut, -12)
    grid = monthly.select("product_number").distinct().select(
        "product_number", F.explode(F.sequence(start, F.add_months(cut, 11), F.expr("interval 1 month"))).alias("order_month"))
    expected = _expected(monthly, start).unionByName(_expected(monthly, cut))
    return grid.join(monthly, ["product_number", "order_month"], "left").join(expected, ["product_number", "order_month"], "left").select(
        "product_number", "order_month", F.when(F.col("order_month") < cut, F.coalesce("quantity", F.lit(0))).cast("long").alias("actual_quantity"),
        F.coalesce("forecast_quantity", F.lit(0.0)).alias("forecast_quantity"))
