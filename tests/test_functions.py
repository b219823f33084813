"""Edge cases of the column functions and cleansing rules, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesstar.functions import (
    COUNTRY_CODES,
    MARITAL_STATUS_CODES,
    category_id,
    concat_text,
    int_avg,
    int_div,
    map_codes,
    month_diff,
    null_if_after,
    parse_int_date,
    percent_text,
    prefer_source,
    product_number,
    repair_amount,
    repair_price,
    standardize,
    strip_prefix,
    year_diff,
)

D = dt.date

# (amount, quantity, price) -> (repaired amount, repaired price)
REPAIRS = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((25, 2, None), (25, 12)),
    ((20, 2, -10), (20, 10)),
    ((20, 2, 0), (0, 10)),
    ((None, 2, -10), (20, None)),
    ((-25, 2, -10), (20, -12)),
    ((20, 0, 10), (0, 10)),
    ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10)),
    ((None, 2, None), (None, None)),
]


def test_amount_and_price_repair(spark):
    rows = [(i, *raw) for i, (raw, _) in enumerate(REPAIRS)]
    df = spark.createDataFrame(rows, "i int, s int, q int, p int")
    got = {r.i: (r.a, r.pr) for r in df.select(
        "i", repair_amount("s", "q", "p").alias("a"), repair_price("s", "q", "p").alias("pr")).collect()}
    for i, (_, expected) in enumerate(REPAIRS):
        assert got[i] == expected, REPAIRS[i]


def test_code_mappings(spark):
    df = spark.createDataFrame([(" s ",), ("x",), (None,), ("m",)], "v string")
    assert [r[0] for r in df.select(map_codes("v", MARITAL_STATUS_CODES)).collect()] == [
        "Single", "n/a", "n/a", "Married"]
    df = spark.createDataFrame([(" USA ",), ("de",), (" ",), (None,), (" Peru",)], "v string")
    assert [r[0] for r in df.select(standardize("v", COUNTRY_CODES)).collect()] == [
        "United States", "Germany", "n/a", "n/a", "Peru"]


def test_key_split_prefix_and_dates(spark):
    df = spark.createDataFrame([("AB-CD-XY-1234",)], "k string")
    assert df.select(category_id("k"), product_number("k")).first() == ("AB_CD", "XY-1234")
    df = spark.createDataFrame([("NASCU1",), ("CU1",), ("NASNAS1",), ("nasCU2",)], "c string")
    assert [r[0] for r in df.select(strip_prefix("c")).collect()] == ["CU1", "CU1", "NAS1", "CU2"]
    df = spark.createDataFrame([(20200229,), (0,), (1234,), (None,), (20201340,), (-1234567,)], "d int")
    assert [r[0] for r in df.select(parse_int_date("d")).collect()] == [D(2020, 2, 29), None, None, None, None, None]
    df = spark.createDataFrame([(D(2025, 1, 1),), (D(2025, 1, 2),), (D(1910, 1, 1),)], "b date")
    assert [r[0] for r in df.select(null_if_after("b", "2025-01-01")).collect()] == [
        D(2025, 1, 1), None, D(1910, 1, 1)]


def test_gender_preference(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_integer_semantics(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert df.agg(int_avg("x")).first()[0] == 1
    df = spark.createDataFrame([(-7, 2), (7, 0), (None, 3)], "a long, b long")
    assert [r[0] for r in df.select(int_div("a", "b")).collect()] == [-3, None, None]


def test_boundary_date_differences(spark):
    df = spark.createDataFrame([(D(2019, 12, 31), D(2020, 1, 1)), (D(2020, 1, 31), D(2020, 2, 1))], "a date, b date")
    assert [tuple(r) for r in df.select(year_diff("a", "b"), month_diff("a", "b")).collect()] == [(1, 1), (0, 1)]


def test_text_helpers(spark):
    df = spark.createDataFrame([(None, None), ("A", None), ("A", "B")], "f string, l string")
    assert [r[0] for r in df.select(concat_text("f", F.lit(" "), "l")).collect()] == [" ", "A ", "A B"]


@pytest.mark.parametrize("part,whole,text", [
    (1, 800, "0.13%"), (799, 800, "99.88%"), (1, 8, "12.50%"), (12345678, 12345678, "100.00%"),
    (1, 3, "33.33%"), (2, 3, "66.67%"), (None, 5, None), (-1, 8, "-12.50%"),
    (123456789012, 100, "123,456,789,012.00%"),
])
def test_percent_text(spark, part, whole, text):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(percent_text("p", "w")).first()[0] == text
