"""Column-level cleansing rules used by the silver layer.

Each rule is a pure ``Column -> Column`` function so a silver table is one
``select`` in which every output reads the raw input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesstar.functions.semantics import ColumnOrName, _col, as_of_date, int_div

NOT_AVAILABLE = "n/a"

# Code -> label mappings of the source systems, compared on the trimmed,
# upper-cased raw value.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefix some ERP customer keys carry in front of the CRM key.
ERP_KEY_PREFIX = "NAS"


def _lookup(code: Column, mapping: Mapping[str, str]) -> Column:
    expr = None
    for raw, label in mapping.items():
        expr = (F.when if expr is None else expr.when)(code == F.lit(raw), F.lit(label))
    return expr


def map_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Label of the trimmed, upper-cased code; anything else, blank or NULL gives ``default``."""
    code = F.upper(F.trim(_col(c)))
    return _lookup(code, mapping).otherwise(F.lit(default))


def standardize(c: ColumnOrName, mapping: Mapping[str, str], blank: str = NOT_AVAILABLE) -> Column:
    """Map known codes (ignoring case), blank or NULL to ``blank``, pass others through trimmed."""
    trimmed = F.trim(_col(c))
    known = _lookup(F.upper(trimmed), mapping)
    return known.when(trimmed.isNull() | (trimmed == ""), F.lit(blank)).otherwise(trimmed)


def trim_columns(df, cols):
    """``df`` with the listed text columns trimmed of spaces at both ends."""
    return df.select(*[F.trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def category_id(product_key: ColumnOrName) -> Column:
    """Characters 1-5 of a CRM product key with ``-`` turned into ``_``."""
    return F.translate(F.substring(_col(product_key), 1, 5), "-", "_")


def product_number(product_key: ColumnOrName) -> Column:
    """Characters 7 onward of a CRM product key."""
    return F.substring(_col(product_key), 7, 2147483647)


def fill_default(c: ColumnOrName, value) -> Column:
    """Replace NULL by ``value``; everything else, negative numbers included, stays."""
    return F.coalesce(_col(c), F.lit(value))


def strip_prefix(c: ColumnOrName, prefix: str = ERP_KEY_PREFIX) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    x = _col(c)
    return F.when(
        F.upper(F.substring(x, 1, len(prefix))) == F.lit(prefix.upper()),
        F.substring(x, len(prefix) + 1, 2147483647),
    ).otherwise(x)


def null_if_after(c: ColumnOrName, as_of) -> Column:
    """NULL for a date after the reference date; other dates, however old, stay."""
    x = _col(c)
    return F.when(x <= as_of_date(as_of), x)


def remove_chars(c: ColumnOrName, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, missing: str = NOT_AVAILABLE) -> Column:
    """``primary`` unless it is ``missing`` or NULL, then ``fallback``, then ``missing``."""
    p = _col(primary)
    return F.coalesce(F.when(p != F.lit(missing), p), _col(fallback), F.lit(missing))


def repair_amount(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Line amount: quantity * |price| when the raw amount is NULL, not positive or inconsistent.

    A comparison with a NULL operand is unknown, so the raw amount is kept.
    Amounts are 64-bit so no product overflows.
    """
    s = _col(amount).cast("long")
    expected = _col(quantity).cast("long") * F.abs(_col(price).cast("long"))
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repair_price(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Unit price: the raw price when positive, else raw amount div quantity (truncated)."""
    p = _col(price)
    derived = int_div(_col(amount).cast("long"), _col(quantity).cast("long")).cast("int")
    return F.when(p > 0, p).otherwise(derived)


def bucketize(c: ColumnOrName, rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose predicate holds; otherwise (NULL too) ``default``.

    ``rules`` pairs a boolean Column (usually over ``c``) with its label.
    """
    expr = None
    for predicate, label in rules:
        expr = (F.when if expr is None else expr.when)(predicate, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
