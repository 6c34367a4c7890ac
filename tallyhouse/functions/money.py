"""Amount and price repair for sales lines.

Both rules read the *raw* amount, quantity and price of the same line, so they
must be evaluated side by side in one projection, never chained.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """``e = qty * |price|`` when the amount is NULL, not positive or differs from ``e``."""
    s = _col(sales).cast("bigint")
    e = _col(qty).cast("bigint") * F.abs(_col(price).cast("bigint"))
    return (F.when(s.isNull() | (s <= 0) | (e.isNotNull() & (s != e)), e)
            .otherwise(s).cast("double"))


def repair_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """``|price|`` when not positive; else ``sales div qty`` when price is NULL or differs."""
    s = _col(sales).cast("bigint")
    q = _col(qty).cast("bigint")
    p = _col(price).cast("bigint")
    unit = F.when(q != 0, _int_div(s, q))
    return (F.when(p <= 0, F.abs(p))
            .when(p.isNull() | (unit.isNotNull() & (p != unit)), unit)
            .otherwise(p).cast("double"))


def _int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (``div``)."""
    return F.call_function("div", a, b)
