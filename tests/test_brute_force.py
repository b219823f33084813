"""Queries whose output carries surrogate keys, checked against plain pandas over the same gold tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from conftest import AS_OF, data_dir
from salesstar.plans import queries


@pytest.fixture(scope="module")
def gold(spark):
    folder = data_dir("sf0.01")
    fact = queries.fact_sales(spark, folder, as_of=AS_OF).toPandas()
    customers = queries.dim_customers(spark, folder, as_of=AS_OF).toPandas()
    products = queries.dim_products(spark, folder, as_of=AS_OF).toPandas()
    return folder, fact, customers, products


def _sum(series):
    s = series.dropna()
    return None if s.empty else int(s.sum())


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)


def revenue_per_customer(fact, customers):
    totals = fact.groupby(fact["customer_key"].map(_key), dropna=False)["sales_amount"].apply(_sum)
    names = customers.set_index("customer_key")[["first_name", "last_name"]]
    out = {}
    for k, total in totals.items():
        k = _key(k)
        first, last = (names.loc[k, "first_name"], names.loc[k, "last_name"]) if k is not None else (None, None)
        out[k] = (first, last, total)
    return out


def test_revenue_by_customer(spark, gold):
    folder, fact, customers, _ = gold
    expected = revenue_per_customer(fact, customers)
    got = {r.customer_key: (r.first_name, r.last_name, r.total_revenue)
           for r in queries.revenue_by_customer(spark, folder, as_of=AS_OF).collect()}
    assert got == expected


def _check_top(got_rows, all_totals, n, highest):
    """The rows are n groups whose totals are the n best; ties at the cut may be any of the tied groups."""
    ranked = sorted(all_totals.values(), key=lambda v: (v is None, -(v or 0)) if highest else (v is not None, v or 0))
    assert len(got_rows) == min(n, len(all_totals))
    assert sorted([r[1] for r in got_rows], key=str) == sorted(ranked[:n], key=str)
    for key, total in got_rows:
        assert all_totals[key] == total


def test_top_and_bottom_products(spark, gold):
    folder, fact, _, products = gold
    names = products.set_index("product_key")["product_name"]
    named = fact.assign(product_name=fact["product_key"].map(lambda k: names.get(_key(k)) if _key(k) else None))
    totals = {k: _sum(g["sales_amount"]) for k, g in named.groupby("product_name", dropna=False)}
    totals = {(None if isinstance(k, float) else k): v for k, v in totals.items()}
    top = [(r.product_name, r.total_revenue) for r in queries.top_products(spark, folder, as_of=AS_OF).collect()]
    bottom = [(r.product_name, r.total_revenue) for r in queries.bottom_products(spark, folder, as_of=AS_OF).collect()]
    _check_top(top, totals, 5, highest=True)
    _check_top(bottom, totals, 5, highest=False)


def test_top_customers_and_least_active(spark, gold):
    folder, fact, customers, _ = gold
    per = revenue_per_customer(fact, customers)
    top = [(r.customer_key, r.total_revenue) for r in queries.top_customers(spark, folder, as_of=AS_OF).collect()]
    _check_top(top, {k: v[2] for k, v in per.items()}, 10, highest=True)
    orders = {_key(k): g["order_number"].nunique() for k, g in fact.groupby(fact["customer_key"].map(_key), dropna=False)}
    least = [(r.customer_key, r.total_order) for r in
             queries.least_active_customers(spark, folder, as_of=AS_OF).collect()]
    _check_top(least, orders, 3, highest=False)


def test_report_products(spark, gold):
    folder, fact, _, products = gold
    dated = fact[fact["order_date"].notna()]
    got = {r.product_key: r for r in queries.report_products(spark, folder, as_of=AS_OF).collect()}
    assert len(got) == dated["product_key"].map(_key).nunique(dropna=False)
    for key, g in dated.groupby(dated["product_key"].map(_key), dropna=False):
        key = _key(key)
        r = got[key]
        assert r.total_sales == _sum(g["sales_amount"])
        assert r.total_orders == g["order_number"].nunique()
        assert r.total_customers == g["customer_key"].dropna().nunique()
        first, last = min(g["order_date"]), max(g["order_date"])
        assert r.lifespan == 12 * (last.year - first.year) + last.month - first.month
        q = g[g["quantity"].notna() & (g["quantity"] != 0) & g["sales_amount"].notna()]
        mean = (q["sales_amount"] / q["quantity"]).mean() if len(q) else None
        assert (r.avg_selling_price is None and mean is None) or abs(r.avg_selling_price - mean) <= 0.05 + 1e-9
        if key is not None:
            assert r.product_name == products.set_index("product_key").loc[key, "product_name"]


def test_fact_orphans(spark, gold):
    folder, fact, _, _ = gold
    expected = fact[fact["customer_key"].isna() | fact["product_key"].isna()]
    got = queries.fact_orphans(spark, folder, as_of=AS_OF)
    assert got.count() == len(expected)
    assert _sum(pd.Series([r.sales_amount for r in got.collect()], dtype="float")) == _sum(expected["sales_amount"])


def test_column_profile(spark, gold):
    folder, _, customers, _ = gold
    got = {r.column_name: (r.position, r.data_type, r.null_count)
           for r in queries.column_profile(spark, folder, as_of=AS_OF).collect()}
    assert [c for c, _ in sorted(got.items(), key=lambda kv: kv[1][0])] == list(customers.columns)
    for c in customers.columns:
        assert got[c][2] == int(customers[c].isna().sum()), c
    assert got["customer_key"][1] == "bigint" and got["birth_date"][1] == "date"
