"""Data-quality checks of the warehouse, before and after each load.

Each check returns the offending rows (empty means pass) so checks compose and
stay distributed; the suites count them per check in one job.  Checks on the
raw tables profile the defects the silver load must repair; checks on silver
confirm the repairs; checks on gold confirm keys and referential integrity.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions import (
    COUNTRY_CODES,
    ERP_GENDER_CODES,
    ERP_KEY_PREFIX,
    as_of_date,
    category_id,
    map_codes,
    match_key,
    parse_int_date,
    prefer_source,
    product_number,
    repair_amount,
    repair_price,
    standardize,
)
from salesstar.operators import (
    count_matching,
    count_violations,
    is_padded,
    rank_by_recency,
    repeated_keys,
    value_counts,
)
from salesstar.plans.gold import Gold

# Earliest plausible birth date.
EARLIEST_BIRTH_DATE = _dt.date(1924, 1, 1)

# Raw text columns checked for padding, and raw coded columns profiled.
PADDED_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname"],
    "crm_prd_info": ["prd_nm"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}
CODED_COLUMNS = {
    "crm_cust_info": ["cst_gndr", "cst_marital_status"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


# ---- raw (bronze) checks ----------------------------------------------------

def dup_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids on more than one raw row, plus the NULL id."""
    return repeated_keys(customers, "cst_id")


def dup_product_ids(products: DataFrame) -> DataFrame:
    """Product version ids on more than one raw row, plus the NULL id."""
    return repeated_keys(products, "prd_id")


def customer_recency_rank(customers: DataFrame) -> DataFrame:
    """Every raw customer row with its recency rank among rows of the same id."""
    return rank_by_recency(customers, ["cst_id"], "cst_create_date", "flag_last", ties=[
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])


def padded_values(bronze: dict[str, DataFrame], side: str = "both") -> DataFrame:
    """Distinct padded text values per column, with the rows holding each.

    ``side="both"`` flags a leading or trailing space; ``side="leading"`` only a
    leading one, as a comparison that ignores trailing spaces would see it.
    """
    if side not in ("both", "leading"):
        raise ValueError("side must be 'both' or 'leading'")

    def padded(v):
        lead = F.startswith(v, F.lit(" "))
        return lead if side == "leading" else lead | F.endswith(v, F.lit(" "))
    return value_counts(bronze, PADDED_COLUMNS, count_name="occurrences", where=padded)


def value_domains(bronze: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw values of the coded columns, with the rows holding each."""
    return value_counts(bronze, CODED_COLUMNS, count_name="rows")


def mapping_preview(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct (raw, cleansed) pairs of ERP gender and country values."""
    gen = demographics.select(F.lit("gen").alias("column_name"), F.col("gen").alias("raw_value"),
                              map_codes("gen", ERP_GENDER_CODES).alias("mapped_value"))
    cntry = locations.select(F.lit("cntry").alias("column_name"), F.col("cntry").alias("raw_value"),
                             standardize("cntry", COUNTRY_CODES).alias("mapped_value"))
    return gen.distinct().unionByName(cntry.distinct())


def _not_in(rows: DataFrame, probe, keys: DataFrame, key: str, null_aware: bool) -> DataFrame:
    """Rows whose probe value is not among ``keys[key]``.

    By default a NULL key value hides nothing.  ``null_aware=True`` follows SQL
    ``NOT IN``: any NULL among the keys empties the result, and a NULL probe
    never qualifies.
    """
    found = keys.where(F.col(key).isNotNull())
    out = rows.join(found, probe == found[key], "left_anti")
    if not null_aware:
        return out
    has_null = keys.where(F.col(key).isNull()).limit(1).count() > 0
    return out.where(F.lit(False)) if has_null else out.where(probe.isNotNull())


def unknown_categories(products: DataFrame, categories: DataFrame, null_aware: bool = False) -> DataFrame:
    """Raw products whose derived category id is not a lookup id (a NULL id hides nothing)."""
    rows = products.where(F.col("prd_key").isNotNull()).select(
        "prd_id", "prd_key", category_id("prd_key").alias("cat_id"))
    ids = categories.select("id").distinct()
    return _not_in(rows, rows["cat_id"], ids, "id", null_aware)


def unsold_products(products: DataFrame, sales: DataFrame, null_aware: bool = False) -> DataFrame:
    """Raw products whose derived number matches no sales line (ignoring case, trailing spaces).

    The sales keys are reduced to their distinct values inside the map tasks
    before the shuffle, so a hot product costs nothing extra.
    """
    rows = products.select("prd_id", "prd_key", product_number("prd_key").alias("product_number"))
    sold = sales.select(match_key("sls_prd_key").alias("_k")).distinct()
    return _not_in(rows, match_key(rows["product_number"]), sold, "_k", null_aware)


def bad_costs(products: DataFrame) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    return products.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select(
        "prd_id", "prd_key", "prd_cost")


def inverted_intervals(products: DataFrame) -> DataFrame:
    """Raw product versions whose exported end precedes their start."""
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def bad_int_dates(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Raw order lines with an integer date that is not positive or not eight digits long.

    ``strict=True`` also lists eight-digit values that are no real day (such as
    day 40), which the silver load turns into NULL.
    """
    cond = F.lit(False)
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        cond = cond | (F.col(c) <= 0) | (F.length(F.col(c).cast("string")) != 8)
        if strict:
            cond = cond | (F.col(c).isNotNull() & parse_int_date(c).isNull())
    return sales.where(cond).select("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _amount_violation(s, q, p):
    s, q, p = F.col(s), F.col(q), F.col(p)
    return (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
            | (s.cast("long") != q.cast("long") * p.cast("long")))


def amount_violations(sales: DataFrame, distinct: bool = True) -> DataFrame:
    """(amount, quantity, price) that are missing, non-positive or inconsistent.

    One row per distinct combination by default; ``distinct=False`` keeps one
    row per offending line.
    """
    rows = (sales.where(_amount_violation("sls_sales", "sls_quantity", "sls_price"))
            .select("sls_sales", "sls_quantity", "sls_price"))
    return rows.distinct() if distinct else rows


def repair_preview(sales: DataFrame) -> DataFrame:
    """Each distinct violating raw combination with its repaired amount and price."""
    return amount_violations(sales).select(
        F.col("sls_sales").alias("old_sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("old_price"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("new_sales"),
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"),
    )


def bronze_quality_suite(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows returned by each pre-load check on the raw tables."""
    return count_violations({
        "dup_customer_ids": dup_customer_ids(bronze["crm_cust_info"]),
        "dup_product_ids": dup_product_ids(bronze["crm_prd_info"]),
        "padded_values": padded_values(bronze),
        "unknown_categories": unknown_categories(bronze["crm_prd_info"], bronze["erp_px_cat_g1v2"]),
        "unsold_products": unsold_products(bronze["crm_prd_info"], bronze["crm_sales_details"]),
        "bad_costs": bad_costs(bronze["crm_prd_info"]),
        "inverted_intervals": inverted_intervals(bronze["crm_prd_info"]),
        "bad_int_dates": bad_int_dates(bronze["crm_sales_details"]),
        "amount_violations": amount_violations(bronze["crm_sales_details"]),
    })


# ---- silver checks ----------------------------------------------------------

# (earlier, later) date pairs checked on cleansed order lines.
DATE_ORDER_PAIRS = (("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt"))


def date_order_violations(sales: DataFrame, pairs=DATE_ORDER_PAIRS) -> DataFrame:
    """Cleansed order lines where an earlier date of a pair is after the later one.

    The default pairs compare the order date with the ship and due dates; add
    ``("sls_ship_dt", "sls_due_dt")`` to also require shipping before the due date.
    """
    cond = F.lit(False)
    for first, later in pairs:
        cond = cond | (F.col(first) > F.col(later))
    return sales.where(cond).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def leftover_prefix(demographics: DataFrame) -> DataFrame:
    """Cleansed demographic keys that still start with the ERP prefix, in any case."""
    return demographics.where(F.col("cid").ilike(ERP_KEY_PREFIX + "%")).select("cid", "bdate", "gen")


def birth_date_out_of_range(demographics: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Cleansed birth dates before 1924 or after the reference date."""
    b = F.col("bdate")
    return demographics.where((b < F.lit(EARLIEST_BIRTH_DATE)) | (b > as_of_date(as_of))).select("cid", "bdate")


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) combinations."""
    c = customers.select(match_key("cst_key").alias("_k"), F.col("cst_gndr"))
    d = demographics.select(match_key("cid").alias("_dk"), F.col("gen"))
    return c.join(d, c["_k"] == d["_dk"], "left").select(
        F.col("cst_gndr").alias("crm_gender"),
        F.col("gen").alias("erp_gender"),
        prefer_source("cst_gndr", "gen").alias("resolved_gender"),
    ).distinct()


def silver_quality_suite(silver: dict[str, DataFrame], as_of: _dt.date | str | None = None) -> DataFrame:
    """Violations per post-load correction check on the silver tables.

    All checks of one table are counted together in a single pass over it, so
    lazily cleansed tables are derived once each.
    """
    cust, prod, sales = silver["silver_customers"], silver["silver_products"], silver["silver_sales"]
    demo = silver["silver_demographics"]
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    o = F.col("sls_order_dt")
    bad_amount = (s.isNull() | (s <= 0) | (s != q.cast("long") * p.cast("long"))
                  | q.isNull() | (q <= 0) | p.isNull() | (p <= 0))
    b = F.col("bdate")
    parts = [
        count_matching(cust, {
            "customer_name_padding": is_padded("cst_firstname") | is_padded("cst_lastname"),
        }, unique={"customer_id_key": "cst_id"}),
        count_matching(prod, {
            "product_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "product_interval": F.col("prd_end_dt") < F.col("prd_start_dt"),
        }, unique={"product_id_key": "prd_id"}),
        count_matching(sales, {
            "sales_date_order": (o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt")),
            "sales_amounts": bad_amount,
        }),
        count_matching(demo, {
            "demographics_prefix": F.col("cid").ilike(ERP_KEY_PREFIX + "%"),
            "birth_date_range": (b < F.lit(EARLIEST_BIRTH_DATE)) | (b > as_of_date(as_of)),
        }),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# values that cleansing yields in the coded columns of the silver tables
STANDARD_VALUES = {
    "crm_cust_info": {"cst_marital_status": ("Single", "Married", "n/a"), "cst_gndr": ("Female", "Male", "n/a")},
    "crm_prd_info": {"prd_line": ("Mountain", "Road", "Other Sales", "Touring", "n/a")},
    "erp_cust_az12": {"gen": ("Female", "Male", "n/a")},
}


def silver_acceptance(bronze: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Whether each stored silver table is complete and standardised; both sides by bronze table name."""
    out = None
    for name, table in stored.items():
        bad = F.lit(0)
        for column, values in STANDARD_VALUES.get(name, {}).items():
            bad = bad + F.coalesce(~F.col(column).isin(*values), F.lit(True)).cast("int")
        if name == "erp_loc_a101":
            bad = F.coalesce(F.upper("cntry").isin("", "DE", "US", "USA"), F.lit(True)).cast("int")
        counted = table.agg(F.count(F.lit(1)).alias("stored_rows"), F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("invalid_values"))
        expected = F.count_distinct("cst_id") if name == "crm_cust_info" else F.count(F.lit(1))
        row = counted.crossJoin(bronze[name].agg(expected.alias("expected_rows")))  # one row each
        row = row.select(F.lit(name).alias("table_name"), "stored_rows", "expected_rows", "invalid_values",
                         ((F.col("stored_rows") == F.col("expected_rows")) & (F.col("invalid_values") == 0)).alias("accepted"))
        out = row if out is None else out.unionByName(row)
    return out


# ---- gold checks ------------------------------------------------------------

def surrogate_key_duplicates(gold: Gold) -> DataFrame:
    """Surrogate key values on more than one dimension row (a correct build has none)."""
    def dup(df, dim, key):
        return repeated_keys(df, key, "duplicate_count", null_is_violation=False).select(
            F.lit(dim).alias("dimension"), F.col(key).alias("key_value"), "duplicate_count")
    return dup(gold.customers, "dim_customers", "customer_key").unionByName(
        dup(gold.products, "dim_products", "product_key"))


def join_fanout(gold: Gold) -> DataFrame:
    """Natural keys the dimension joins repeated: customer ids and product numbers."""
    def dup(df, dim, key):
        return repeated_keys(df, key, "row_count", null_is_violation=False).select(
            F.lit(dim).alias("dimension"), F.col(key).cast("string").alias("natural_key"), "row_count")
    return dup(gold.customers, "dim_customers", "customer_id").unionByName(
        dup(gold.products, "dim_products", "product_number"))


def fact_orphans(gold: Gold, keys: tuple[str, ...] = ("customer_key", "product_key")) -> DataFrame:
    """Fact rows that reference no dimension row for any of ``keys``.

    The default tests both dimensions; ``keys=("product_key",)`` tests the
    product alone.
    """
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return gold.sales.where(cond).select(
        "order_number", "customer_key", "product_key", "order_date", "sales_amount")


def gold_quality_suite(gold: Gold) -> DataFrame:
    """Violations per gold check: repeated surrogate keys, join fan-out, orphan fact rows."""
    def repeated(df, key):
        return repeated_keys(df, key, null_is_violation=False)
    return count_violations({
        "customer_key_unique": repeated(gold.customers, "customer_key"),
        "product_key_unique": repeated(gold.products, "product_key"),
        "customer_fanout": repeated(gold.customers, "customer_id"),
        "product_fanout": repeated(gold.products, "product_number"),
        "fact_orphans": fact_orphans(gold),
    })
