"""Named warehouse queries, each a function of a session and a raw delivery folder.

The folder holds the raw extracts as ``<name>.parquet`` (``crm_cust_info``,
``crm_prd_info``, ``crm_sales_details``, ``erp_cust_az12``, ``erp_loc_a101``,
``erp_px_cat_g1v2``, and ``landing_lines`` for landed CSV text).  Queries over
the gold model share the gold tables built from the same input files and
reference date (see ``open_warehouse``); the others read the raw or silver
tables directly.  ``as_of`` is the run's reference date, today by default.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.operators import column_profile as _column_profile
from salesstar.plans import analytics, baskets, planning, quality, reports
from salesstar.plans.warehouse import open_warehouse
from salesstar.sources import  read_raw

AsOf = _dt.date | str | None


def _gold(spark, raw_dir, as_of=None):
    return open_warehouse(spark, raw_dir, as_of).gold


def _silver(spark, raw_dir, as_of=None):
    return open_warehouse(spark, raw_dir, as_of).silver


def _bronze(spark, raw_dir):
    return open_warehouse(spark, raw_dir).bronze


def _landing(spark, raw_dir):
    return open_warehouse(spark, raw_dir).landing


def _raw(spark, raw_dir, name):
    return open_warehouse(spark, raw_dir).bronze[name]


# ---- loads ------------------------------------------------------------------


def _layers(audit: DataFrame) -> DataFrame:
    """The tables of the three layers in an audit, without the reports published over them."""
    return audit.where(F.col("layer") != "reports")


def column_profile(spark: SparkSession, raw_dir: str, table: str = "dim_customers", as_of: AsOf = None) -> DataFrame:
    """Position, type and NULL count of each column of a raw, silver or gold table."""
    gold = {"dim_customers": "customers", "dim_products": "products", "fact_sales": "sales"}
    if table in gold:
        df = getattr(_gold(spark, raw_dir, as_of), gold[table])
    elif table.startswith("silver_"):
        df = _silver(spark, raw_dir, as_of)[table]
    else:
        df = read_raw(spark, raw_dir, table)
    return _column_profile(df)


# ---- silver -----------------------------------------------------------------

def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed customers: newest record per id, trimmed names, spelled-out status and gender."""
    return _silver(spark, raw_dir)["silver_customers"]


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed product versions: split key, filled cost, spelled-out line, derived end dates."""
    return _silver(spark, raw_dir)["silver_products"]


def silver_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed order lines: parsed dates, repaired amounts and prices; every line kept."""
    return _silver(spark, raw_dir)["silver_sales"]


def silver_demographics(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cleansed demographics: key prefix removed, future birth dates nulled, gender spelled out."""
    return _silver(spark, raw_dir, as_of)["silver_demographics"]


def silver_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed locations: dashes removed from keys, country codes and blanks standardised."""
    return _silver(spark, raw_dir)["silver_locations"]


def silver_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product categories, copied unchanged."""
    return _silver(spark, raw_dir)["silver_categories"]


# ---- gold tables ------------------------------------------------------------

def dim_customers(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customer dimension with enriched attributes, reconciled gender and a dense key."""
    return _gold(spark, raw_dir, as_of).customers


def dim_products(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Product dimension of current versions with their category and a dense key."""
    return _gold(spark, raw_dir, as_of).products


def fact_sales(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sales fact: every cleansed order line with its product and customer keys."""
    return _gold(spark, raw_dir, as_of).sales


# ---- raw-table checks -------------------------------------------------------

def dup_customer_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customer ids on several rows, and the NULL id."""
    return quality.dup_customer_ids(_raw(spark, raw_dir, "crm_cust_info"))


def dup_product_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw product version ids on several rows, and the NULL id."""
    return quality.dup_product_ids(_raw(spark, raw_dir, "crm_prd_info"))


def customer_recency_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw customer row with its recency rank within its customer id."""
    return quality.customer_recency_rank(_raw(spark, raw_dir, "crm_cust_info"))


def padded_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct raw name and category values with leading or trailing spaces."""
    return quality.padded_values(_bronze(spark, raw_dir))


def value_domains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct raw values of the coded columns with how often each occurs."""
    return quality.value_domains(_bronze(spark, raw_dir))


def mapping_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How raw ERP gender and country values map to their cleansed labels."""
    b = _bronze(spark, raw_dir)
    return quality.mapping_preview(b["erp_cust_az12"], b["erp_loc_a101"])


def unknown_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw products whose category id is missing from the category lookup."""
    b = _bronze(spark, raw_dir)
    return quality.unknown_categories(b["crm_prd_info"], b["erp_px_cat_g1v2"])


def unsold_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw products whose product number never occurs in the sales lines."""
    b = _bronze(spark, raw_dir)
    return quality.unsold_products(b["crm_prd_info"], b["crm_sales_details"])


def bad_costs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    return quality.bad_costs(_raw(spark, raw_dir, "crm_prd_info"))


def inverted_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw product versions whose exported end precedes their start."""
    return quality.inverted_intervals(_raw(spark, raw_dir, "crm_prd_info"))


def bad_int_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order lines with an integer date that is not positive or not eight digits."""
    return quality.bad_int_dates(_raw(spark, raw_dir, "crm_sales_details"))


def amount_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct raw amount, quantity and price combinations that are missing or inconsistent."""
    return quality.amount_violations(_raw(spark, raw_dir, "crm_sales_details"))


def repair_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each violating raw amount, quantity and price with its repaired amount and price."""
    return quality.repair_preview(_raw(spark, raw_dir, "crm_sales_details"))


def bronze_quality_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Offending rows per pre-load check on the raw tables."""
    return quality.bronze_quality_suite(_bronze(spark, raw_dir))


# ---- silver checks ----------------------------------------------------------

def date_order_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed order lines ordered after their ship or due date."""
    return quality.date_order_violations(_silver(spark, raw_dir)["silver_sales"])


def leftover_prefix(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cleansed demographic keys that still carry the ERP prefix."""
    return quality.leftover_prefix(_silver(spark, raw_dir, as_of)["silver_demographics"])


def birth_date_out_of_range(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cleansed birth dates before 1924 or after the reference date."""
    return quality.birth_date_out_of_range(_silver(spark, raw_dir, as_of)["silver_demographics"], as_of)


def gender_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How CRM and ERP genders combine into the resolved gender."""
    s = _silver(spark, raw_dir)
    return quality.gender_conflicts(s["silver_customers"], s["silver_demographics"])


def silver_quality_suite(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Violations per post-load check on the silver tables."""
    return quality.silver_quality_suite(_silver(spark, raw_dir, as_of), as_of)


# ---- gold checks ------------------------------------------------------------

def surrogate_key_duplicates(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Surrogate keys repeated in a dimension (none in a correct build)."""
    return quality.surrogate_key_duplicates(_gold(spark, raw_dir, as_of))


def join_fanout(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customer ids and product numbers repeated by the dimension joins."""
    return quality.join_fanout(_gold(spark, raw_dir, as_of))


def fact_orphans(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Fact rows without a customer or without a product."""
    return quality.fact_orphans(_gold(spark, raw_dir, as_of))


def gold_quality_suite(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Violations per gold check: repeated keys, fan-out, orphan fact rows."""
    return quality.gold_quality_suite(_gold(spark, raw_dir, as_of))


# ---- analysis over gold -----------------------------------------------------

def countries(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct customer countries."""
    return analytics.countries(_gold(spark, raw_dir, as_of))


def product_hierarchy(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct category, subcategory and product name of current products."""
    return analytics.product_hierarchy(_gold(spark, raw_dir, as_of))


def order_date_range(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """First and last order dates and the calendar years between them."""
    return analytics.order_date_range(_gold(spark, raw_dir, as_of))


def customer_age_range(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Oldest and youngest birth dates and the ages they give at the reference date."""
    return analytics.customer_age_range(_gold(spark, raw_dir, as_of), as_of)


def headline_measures(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """One row of business totals: sales, quantity, price, orders, products, customers."""
    return analytics.headline_measures(_gold(spark, raw_dir, as_of))


def kpi_summary(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Key measures as name and value rows for a report."""
    return analytics.kpi_summary(_gold(spark, raw_dir, as_of))


def customers_by_country(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customers per country."""
    return analytics.customers_by_country(_gold(spark, raw_dir, as_of))


def customers_by_gender(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customers per resolved gender."""
    return analytics.customers_by_gender(_gold(spark, raw_dir, as_of))


def products_by_category(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current products per category."""
    return analytics.products_by_category(_gold(spark, raw_dir, as_of))


def avg_cost_by_category(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Truncated mean cost of current products per category."""
    return analytics.avg_cost_by_category(_gold(spark, raw_dir, as_of))


def revenue_by_category(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sales per product category."""
    return analytics.revenue_by_category(_gold(spark, raw_dir, as_of))


def revenue_by_customer(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sales per customer with the customer's names."""
    return analytics.revenue_by_customer(_gold(spark, raw_dir, as_of))


def quantity_by_country(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units sold per customer country."""
    return analytics.quantity_by_country(_gold(spark, raw_dir, as_of))


def top_products(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """The five product names with the highest sales."""
    return analytics.top_products(_gold(spark, raw_dir, as_of))


def bottom_products(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """The five sold product names with the lowest sales."""
    return analytics.bottom_products(_gold(spark, raw_dir, as_of))


def top_customers(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """The ten customers with the highest sales."""
    return analytics.top_customers(_gold(spark, raw_dir, as_of))


def least_active_customers(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """The three ordering customers with the fewest orders."""
    return analytics.least_active_customers(_gold(spark, raw_dir, as_of))


def sales_by_year(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sales, distinct customers and quantity per order year."""
    return analytics.sales_by_year(_gold(spark, raw_dir, as_of))


def sales_by_calendar_month(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sales, distinct customers and quantity per month number, all years pooled."""
    return analytics.sales_by_calendar_month(_gold(spark, raw_dir, as_of))


def sales_by_year_month(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sales, distinct customers and quantity per year and month, labelled like 2020-Jan."""
    return analytics.sales_by_year_month(_gold(spark, raw_dir, as_of))


def monthly_running_sales(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly sales with a running total."""
    return analytics.monthly_running_sales(_gold(spark, raw_dir, as_of))


def yearly_running_sales(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Yearly sales with a running total and a cumulative mean of yearly prices."""
    return analytics.yearly_running_sales(_gold(spark, raw_dir, as_of))


def product_year_over_year(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each product's yearly sales against its mean and its previous year."""
    return analytics.product_year_over_year(_gold(spark, raw_dir, as_of))


def category_year_over_year(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each category's yearly sales against its mean and its previous year."""
    return analytics.category_year_over_year(_gold(spark, raw_dir, as_of))


def country_sales_share(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each customer country's sales and its share of all sales."""
    return analytics.country_sales_share(_gold(spark, raw_dir, as_of))


def category_share(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each category's sales and its share of all sales."""
    return analytics.category_share(_gold(spark, raw_dir, as_of))


def product_cost_segments(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current products per cost band."""
    return analytics.product_cost_segments(_gold(spark, raw_dir, as_of))


def customer_segments(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Ordering customers per spending and lifespan segment."""
    return analytics.customer_segments(_gold(spark, raw_dir, as_of))


def report_customers(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """One report row per customer with dated sales."""
    return reports.report_customers(_gold(spark, raw_dir, as_of), as_of)


def report_products(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """One report row per product with dated sales."""
    return reports.report_products(_gold(spark, raw_dir, as_of), as_of)


def sales_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gross margin per year and category at the cost in force on each order date."""
    silver = _silver(spark, raw_dir)
    return baskets.sales_margin(silver["silver_sales"], silver["silver_products"], silver["silver_categories"])


def customer_retention(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of each month's new customers that order again in later months."""
    return baskets.customer_retention(_gold(spark, raw_dir, as_of))


def products_bought_together(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Products that customers buy in one order, and how much more often than by chance."""
    return baskets.products_bought_together(_gold(spark, raw_dir, as_of))


def dashboard_totals(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sales figures for every order year, country and category, with all subtotals."""
    return planning.dashboard_totals(_gold(spark, raw_dir, as_of))


def revenue_reconciliation(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Revenue from the source extract to the reports, each difference with its cause."""
    return planning.revenue_reconciliation(_raw(spark, raw_dir, "crm_sales_details"), _gold(spark, raw_dir, as_of))


def demand_forecast(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units expected per product and month, for the next twelve months and in hindsight for the last twelve."""
    return planning.demand_forecast(_silver(spark, raw_dir)["silver_sales"], as_of)


# ---- streaming --------------------------------------------------------------

def _stream_folder(spark: SparkSession, root: str | None) -> str:
    """Where a stream keeps its table and checkpoints: always the same under a given ``root``, so it resumes there."""
    from salesstar.plans.warehouse import default_root
    from salesstar.sources.tables import new_run_id
    return f"{root.rstrip('/')}/stream" if root else f"{default_root(spark)}/{new_run_id()}/stream"


def _sales_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw order lines as a stream, whether stored as one Parquet file or a folder of them."""
    from salesstar.sources.tables import table_path
    from salesstar.streaming import read_sales_stream
    path = table_path(raw_dir, "crm_sales_details")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isFile():
        return read_sales_stream(spark, raw_dir, "crm_sales_details.parquet")
    return read_sales_stream(spark, path)


def silver_sales_stream(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Stream the raw order lines through the silver sales rules into an appended table."""
    from salesstar.streaming import stream_silver_sales
    folder = _stream_folder(spark, root)
    stream = _sales_stream(spark, raw_dir)
    stream_silver_sales(stream, f"{folder}/silver_sales", f"{folder}/_checkpoints/silver_sales").awaitTermination()
    return spark.read.parquet(f"{folder}/silver_sales")


def monthly_sales_stream(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Stream the raw order lines into per-month totals kept current in a written table."""
    from salesstar.streaming import read_monthly_sales, stream_monthly_sales
    folder = _stream_folder(spark, root)
    stream = _sales_stream(spark, raw_dir)
    stream_monthly_sales(stream, f"{folder}/monthly_sales", f"{folder}/_checkpoints/monthly_sales").awaitTermination()
    return read_monthly_sales(spark, f"{folder}/monthly_sales")
