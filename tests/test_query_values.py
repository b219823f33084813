"""Checks, breakdowns and planning queries against plain Python over the same stored rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import product

import pytest

from conftest import AS_OF, data_dir, rows_of
from salesstar.plans import queries
from salesstar.schemas import BRONZE

GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def raw(spark, folder):
    return {name: spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in BRONZE}


@pytest.fixture(scope="module")
def gold(spark, folder):
    return {name: getattr(queries, name)(spark, folder, AS_OF).collect() for name in ("dim_customers", "dim_products", "fact_sales")}


def got(spark, folder, name, dated=False):
    return rows_of(getattr(queries, name)(spark, folder, *([AS_OF] if dated else [])).collect())


def repeated(values, null=True):
    counts = Counter(values)
    return [(v, n) for v, n in counts.items() if (n > 1 and v is not None) or (null and v is None)]


def repair(s, q, p):
    """Amount and price as the cleansing rules put them right."""
    expected = None if q is None or p is None else q * abs(p)
    amount = expected if s is None or s <= 0 or (expected is not None and s != expected) else s
    price = p if p is not None and p > 0 else None if s is None or not q else int(s / q)
    return amount, price


def bad_amount(s, q, p):
    return None in (s, q, p) or min(s, q, p) <= 0 or s != q * p


def test_checks_on_raw_tables(spark, folder, raw):
    products, sales = raw["crm_prd_info"], raw["crm_sales_details"]
    want = {
        "dup_customer_ids": repeated(r.cst_id for r in raw["crm_cust_info"]),
        "dup_product_ids": repeated(r.prd_id for r in products),
        "bad_costs": [(r.prd_id, r.prd_key, r.prd_cost) for r in products if r.prd_cost is None or r.prd_cost < 0],
        "inverted_intervals": [(r.prd_id, r.prd_key, r.prd_start_dt, r.prd_end_dt) for r in products
                               if r.prd_end_dt and r.prd_start_dt and r.prd_end_dt < r.prd_start_dt],
        "repair_preview": [(s, q, p, *repair(s, q, p)) for s, q, p in {(r.sls_sales, r.sls_quantity, r.sls_price) for r in sales} if bad_amount(s, q, p)],
    }
    for name, rows in want.items():
        assert got(spark, folder, name) == rows_of(rows) and rows, name
    counts = dict(tuple(r) for r in queries.bronze_quality_suite(spark, folder).collect())
    assert {name: counts[name] for name in want if name in counts} == {name: len(rows) for name, rows in want.items() if name in counts}
    for name in set(counts) - set(want):
        assert counts[name] == getattr(queries, name)(spark, folder).count(), name


def test_coded_values_and_their_mapping(spark, folder, raw):
    coded = {"crm_cust_info": ["cst_gndr", "cst_marital_status"], "crm_prd_info": ["prd_line"], "erp_cust_az12": ["gen"],
             "erp_loc_a101": ["cntry"], "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"]}
    domains = [(table, column, value, n) for table, columns in coded.items() for column in columns
               for value, n in Counter(r[column] for r in raw[table]).items()]
    assert got(spark, folder, "value_domains") == rows_of(domains)

    def country(value):
        text = (value or "").strip(" ")
        return {"DE": "Germany", "US": "United States", "USA": "United States", "": "n/a"}.get(text.upper(), text)
    pairs = [("gen", v, GENDERS.get((v or "").strip(" ").upper(), "n/a")) for v in {r.gen for r in raw["erp_cust_az12"]}]
    pairs += [("cntry", v, country(v)) for v in {r.cntry for r in raw["erp_loc_a101"]}]
    assert got(spark, folder, "mapping_preview") == rows_of(pairs)


def test_checks_on_silver_tables(spark, folder):
    """Stored rows are made to violate each rule, as a correct load leaves few violations to find."""
    from salesstar.plans import quality
    from salesstar.plans.warehouse import open_warehouse
    silver = dict(open_warehouse(spark, folder, AS_OF).silver)
    # made-up demographics for the test
    odd = [("NASCU1", dt.date(1980, 1, 1), "Male"), ("nasCU2", None, "n/a"), ("CU3", dt.date(1923, 12, 31), "Female"),
           ("CU4", dt.date(2025, 1, 2), "Male"), ("CU5", dt.date(1924, 1, 1), "Male"), ("CU6", dt.date(2025, 1, 1), "Male"), (None, None, None)]
    demographics = spark.createDataFrame(odd, BRONZE["erp_cust_az12"])
    assert rows_of(quality.leftover_prefix(demographics).collect()) == rows_of(odd[:2])
    assert rows_of(quality.birth_date_out_of_range(demographics, AS_OF).collect()) == rows_of(r[:2] for r in odd[2:4])
    silver["silver_demographics"] = demographics
    counts = dict(tuple(r) for r in quality.silver_quality_suite(silver, AS_OF).collect())
    customers, products, sales = (silver[f"silver_{n}"].collect() for n in ("customers", "products", "sales"))
    later = lambda a, b: a is not None and b is not None and a > b
    assert counts == {
        "customer_id_key": len(repeated(r.cst_id for r in customers)), "product_id_key": len(repeated(r.prd_id for r in products)),
        "customer_name_padding": sum(any(n and n != n.strip(" ") for n in (r.cst_firstname, r.cst_lastname)) for r in customers),
        "product_cost": sum(r.prd_cost is None or r.prd_cost < 0 for r in products),
        "product_interval": sum(later(r.prd_start_dt, r.prd_end_dt) for r in products),
        "sales_date_order": sum(later(r.sls_order_dt, r.sls_ship_dt) or later(r.sls_order_dt, r.sls_due_dt) for r in sales),
        "sales_amounts": sum(bad_amount(r.sls_sales, r.sls_quantity, r.sls_price) for r in sales),
        "demographics_prefix": 2, "birth_date_range": 2,
    }
    by_key = defaultdict(list)
    for r in demographics.collect():
        by_key[(r.cid or "").rstrip(" ").upper()].append(r.gen)
    resolved = {(c.cst_gndr, g, c.cst_gndr if c.cst_gndr != "n/a" else g or "n/a") for c in customers for g in by_key.get(c.cst_key.rstrip(" ").upper(), [None])}
    assert rows_of(quality.gender_conflicts(silver["silver_customers"], demographics).collect()) == rows_of(resolved)


def test_checks_on_gold_tables(spark, gold):
    from salesstar.plans import quality
    from salesstar.plans.gold import Gold
    from salesstar.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
    # one row of each dimension twice, so that keys repeat
    customers, products, sales = gold["dim_customers"] + gold["dim_customers"][:1], gold["dim_products"] + gold["dim_products"][:2], gold["fact_sales"]
    star = Gold(*[spark.createDataFrame(rows, schema) for rows, schema in ((customers, DIM_CUSTOMERS), (products, DIM_PRODUCTS), (sales, FACT_SALES))])
    keys = [("dim_customers", customers[0].customer_key, 2), *[("dim_products", r.product_key, 2) for r in products[:2]]]
    assert rows_of(quality.surrogate_key_duplicates(star).collect()) == rows_of(keys)
    assert dict(tuple(r) for r in quality.gold_quality_suite(star).collect()) == {
        "customer_key_unique": 1, "product_key_unique": 2,
        "customer_fanout": len(repeated([r.customer_id for r in customers], null=False)),
        "product_fanout": len(repeated([r.product_number for r in products], null=False)),
        "fact_orphans": sum(r.customer_key is None or r.product_key is None for r in sales)}


def test_dimension_breakdowns(spark, folder, gold):
    customers, products = gold["dim_customers"], gold["dim_products"]
    costs = defaultdict(list)
    for r in products:
        costs[r.category].append(r.cost)
    born = [r.birth_date for r in customers if r.birth_date]
    want = {
        "product_hierarchy": {(r.category, r.subcategory, r.product_name) for r in products},
        "customers_by_country": Counter(r.country for r in customers).items(),
        "customers_by_gender": Counter(r.gender for r in customers).items(),
        "products_by_category": Counter(r.category for r in products).items(),
        "avg_cost_by_category": [(c, int(sum(v) / len(v))) for c, v in costs.items()],
        "customer_age_range": [(min(born), 2025 - min(born).year, max(born), 2025 - max(born).year)],
    }
    for name, rows in want.items():
        assert got(spark, folder, name, dated=True) == rows_of(rows), name


def test_sales_by_place_and_time(spark, folder, gold):
    sales = gold["fact_sales"]
    country = {r.customer_key: r.country for r in gold["dim_customers"]}
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None

    def measures(period):
        groups = defaultdict(list)
        for r in sales:
            if r.order_date:
                groups[period(r.order_date)].append(r)
        return [(p, total([r.sales_amount for r in g]), len({r.customer_key for r in g} - {None}), total([r.quantity for r in g])) for p, g in groups.items()]
    units = defaultdict(list)
    for r in sales:
        units[country.get(r.customer_key)].append(r.quantity)
    dates = [r.order_date for r in sales if r.order_date]
    want = {
        "quantity_by_country": [(c, total(v)) for c, v in units.items()],
        "sales_by_calendar_month": measures(lambda d: d.month),
        "sales_by_year_month": measures(lambda d: d.strftime("%Y-%b")),
        "order_date_range": [(min(dates), max(dates), max(dates).year - min(dates).year)],
    }
    for name, rows in want.items():
        assert got(spark, folder, name, dated=True) == rows_of(rows), name


def test_dashboard_totals(spark, folder, gold):
    country = {r.customer_key: r.country for r in gold["dim_customers"]}
    category = {r.product_key: r.category for r in gold["dim_products"]}
    groups = defaultdict(list)
    for r in gold["fact_sales"]:
        cell = (r.order_date.year if r.order_date else None, country.get(r.customer_key), category.get(r.product_key))
        for totals in product((False, True), repeat=3):
            groups[(*(None if t else v for v, t in zip(cell, totals)), *totals)].append(r)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    want = [(*level, total([r.sales_amount for r in g]), total([r.quantity for r in g]), len({r.order_number for r in g} - {None}),
             len({r.customer_key for r in g} - {None})) for level, g in groups.items()]
    assert got(spark, folder, "dashboard_totals", dated=True) == rows_of(want)


def test_revenue_is_traced_to_the_reports(spark, folder, raw, gold):
    steps = {r.step: (r.lines, r.amount) for r in queries.revenue_reconciliation(spark, folder, AS_OF).collect()}
    lines = [(r.sls_sales, repair(r.sls_sales, r.sls_quantity, r.sls_price)[0]) for r in raw["crm_sales_details"]]
    missing = [new or 0 for old, new in lines if old is None]
    corrected = [(new or 0) - old for old, new in lines if old is not None and new != old]
    assert steps["source"] == (len(lines), sum(old or 0 for old, _ in lines))
    assert steps["missing_amount"] == (len(missing), sum(missing)) and steps["corrected_amount"] == (len(corrected), sum(corrected))
    assert steps["fact_sales"] == (len(gold["fact_sales"]), sum(r.sales_amount or 0 for r in gold["fact_sales"]))
    assert sum(steps[s][1] for s in ("source", "missing_amount", "corrected_amount", "repeated")) == steps["fact_sales"][1]
    assert steps["fact_sales"][1] + steps["undated"][1] == steps["reports"][1]
    for report in (queries.report_customers, queries.report_products):
        assert report(spark, folder, AS_OF).agg({"total_sales": "sum"}).first()[0] == steps["reports"][1]


def test_forecast_beats_repeating_last_year(spark):
    folder = data_dir("sf0.01")
    rows = queries.demand_forecast(spark, folder, AS_OF).collect()
    sold = Counter()
    for r in queries.silver_sales(spark, folder).where("sls_order_dt < '2025-01-01'").collect():
        sold[r.sls_prd_key, r.sls_order_dt.replace(day=1)] += r.sls_quantity or 0
    products = {p for p, _ in sold}
    assert len(rows) == 24 * len(products) == len({(r.product_number, r.order_month) for r in rows})
    past = [r for r in rows if r.order_month < dt.date(2025, 1, 1)]
    assert all(r.actual_quantity == sold[r.product_number, r.order_month] for r in past)
    assert all(r.actual_quantity is None for r in rows if r.order_month >= dt.date(2025, 1, 1))
    assert all(r.forecast_quantity >= 0 for r in rows)
    before = lambda r: sold[r.product_number, r.order_month.replace(year=r.order_month.year - 1)]
    assert sum((r.actual_quantity - r.forecast_quantity) ** 2 for r in past) < sum((r.actual_quantity - before(r)) ** 2 for r in past)
