"""Integer arithmetic with truncating division, and the amount repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import col


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero (-7 / 2 = -3); NULL on a NULL or zero divisor."""
    return F.call_function("div", col(a), F.nullif(col(b), F.lit(0)))


def truncated_mean(c: Column | str) -> Column:
    """Mean of an integer column truncated toward zero; NULL when no value is present."""
    return int_div(F.sum(col(c)), F.count(col(c)))


def repair_amount(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Sales amount of an order line, recomputed when missing, non-positive or inconsistent.

    If the raw amount is NULL, at most 0, or differs from quantity times the
    absolute raw price, the product is used (NULL when either factor is NULL);
    otherwise the raw amount stays.  An unknown comparison keeps the raw amount.
    """
    s, q, p = col(sales), col(quantity), col(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Unit price of an order line, derived from the raw amount when missing or non-positive.

    The derived price is the raw sales amount divided by the quantity,
    truncated toward zero, and NULL when the quantity is 0 or NULL.
    """
    s, q, p = col(sales), col(quantity), col(price)
    return F.when(p.isNull() | (p <= 0), int_div(s, q).cast("int")).otherwise(p)
