"""Column expressions with the integer, date and text semantics of the warehouse.

The warehouse's numbers are whole units, its averages truncate, its date
differences count calendar boundaries and its name concatenation treats a
missing part as empty.  Spark's same-named functions behave differently (``/``
gives a double, ``avg`` a double, ``months_between`` a fraction, ``concat`` a
NULL), so every query uses these helpers instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c) -> Column:
    """A column name, a Column, or a plain value (as a literal)."""
    if isinstance(c, str):
        return F.col(c)
    return c if isinstance(c, Column) else F.lit(c)


def int_div(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL."""
    d = _col(divisor)
    return F.call_function("div", _col(numerator), F.when(d != 0, d))


def int_avg(c: ColumnOrName) -> Column:
    """Aggregate: mean of the non-NULL values truncated toward zero (integer AVG)."""
    x = _col(c).cast("long")
    return int_div(F.sum(x), F.count(x))


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end`` (Jan 31 -> Feb 1 is 1)."""
    s, e = _col(start), _col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate text, a NULL part counting as the empty string."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove space characters (U+0020) from both ends; other white space stays."""
    return F.trim(_col(c))


def match_key(c: ColumnOrName) -> Column:
    """Join key for codes compared without letter case and trailing spaces."""
    return F.upper(F.rtrim(_col(c)))


def parse_int_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` integer to a date; 0, not eight characters, or no such day give NULL.

    Computed with integer arithmetic instead of text parsing: only a positive
    eight-digit value can be a date, and the day must exist in its month.
    """
    v = _col(c).cast("int")
    year, month, day = int_div(v, 10000), F.pmod(int_div(v, 100), F.lit(100)), F.pmod(v, F.lit(100))
    eight_digits = v.between(10000000, 99999999)
    month_ok = month.between(1, 12)
    first = F.make_date(year.cast("int"), F.when(eight_digits & month_ok, month).cast("int"), F.lit(1))
    candidate = F.date_add(first, (day - 1).cast("int"))
    valid = eight_digits & month_ok & (day >= 1) & (F.month(candidate) == month)
    return F.when(valid, candidate)


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """The reference date of a run as a literal; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` rounded half away from zero to two decimals, as ``1,234.56%``.

    The percentage is computed in hundredths with integer arithmetic, so the
    rounding is exact for any magnitude; NULL or a zero whole gives NULL text.
    """
    p = _col(part).cast("decimal(38,0)")
    w = F.when(_col(whole) != 0, _col(whole)).cast("decimal(38,0)")
    # round(|p| * 10000 / |w|) half up, as (2 |p| 10000 + |w|) div (2 |w|)
    hundredths = F.call_function(
        "div", F.abs(p) * F.lit(20000) + F.abs(w), F.abs(w) * F.lit(2)
    ) * F.signum(p).cast("long") * F.signum(w).cast("long")
    value = hundredths.cast("decimal(38,0)") / F.lit(100)
    return F.concat(F.format_number(value, 2), F.lit("%"))
