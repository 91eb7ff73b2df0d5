"""Generic data-quality checks.

Each check returns the offending rows (or one summary row) as a DataFrame, so
the same check runs on raw and on cleansed tables and its result can be
counted, stored or inspected.  Checks over several columns return one row per
offending value, labelled with ``column_name``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import timestamp_literal, untrimmed


def _labelled(df: DataFrame, cols: Sequence[str], value_type: str | None = None) -> DataFrame:
    """Unpivot ``cols`` into (column_name, value) rows, one per input row and column."""
    values = [F.col(c) if value_type is None else F.col(c).cast(value_type) for c in cols]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value"))
                      for c, v in zip(cols, values)])
    return df.select(F.inline(pairs))


def null_count(df: DataFrame, key: str, name: str = "nulls") -> DataFrame:
    """One row: the number of rows whose ``key`` is NULL (0 when none)."""
    return df.agg(F.count_if(F.col(key).isNull()).alias(name))


def duplicate_keys(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Keys occurring more than once, plus the NULL-key group whenever it exists.

    Counting is a partial aggregate, so a key repeated very often is reduced
    map-side before the shuffle.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where((F.col(count_name) > 1) | F.col(key).isNull())


def untrimmed_values(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """(column_name, value) for every value with leading padding (see ``untrimmed``)."""
    return _labelled(df.select(*cols), cols).where(untrimmed(F.col("value"), strict))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct (column_name, value) pairs of the given columns, NULL included, exact text."""
    return _labelled(df.select(*cols), cols).distinct()


# Row predicates of the checks.  Each is true exactly for an offending row (a
# comparison with NULL counts as not offending), so a check's rows and its
# count in a report come from the same rule.

def is_negative_or_null(col: str) -> Column:
    return (F.col(col) < 0) | F.col(col).isNull()


def is_out_of_order(first: str, *later: str) -> Column:
    cond: Column | None = None
    for c in later:
        term = F.col(first) > F.col(c)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def is_nonpositive(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c <= 0


def is_bad_int_date(col: str | Column, upper: int = 20500101) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    # Shorter than eight characters, the sign included; written so that files can be pruned by it.
    return c.between(-999_999, 9_999_999) | (c > F.lit(upper))


def is_amount_mismatch(sales: str, quantity: str, price: str) -> Column:
    product = F.col(quantity).cast("long") * F.col(price).cast("long")
    return F.coalesce(product != F.col(sales).cast("long"), F.lit(False))


def is_date_outlier(col: str, low: _dt.date, as_of: _dt.datetime | str) -> Column:
    c = F.col(col)
    return (c < F.lit(low)) | (c > timestamp_literal(as_of).cast("date"))


def negative_or_null(df: DataFrame, col: str) -> DataFrame:
    """Values below zero or NULL; zero passes."""
    return df.where(is_negative_or_null(col)).select(col)


def out_of_order(df: DataFrame, first: str, *later: str) -> DataFrame:
    """Rows where ``first`` is after any of ``later`` (a comparison with NULL is not true)."""
    return df.where(is_out_of_order(first, *later))


def nonpositive(df: DataFrame, col: str) -> DataFrame:
    """Values at most 0, with 0 shown as NULL."""
    return df.where(is_nonpositive(col)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def bad_int_dates(df: DataFrame, cols: Sequence[str], upper: int = 20500101) -> DataFrame:
    """(column_name, value) of integer dates too short (< 8 characters) or above ``upper``.

    A minus sign counts as a character, so 0 qualifies; it is shown as NULL.
    NULLs are not listed, and impossible 8-digit calendar days are not checked.
    """
    v = F.col("value")
    return (_labelled(df.select(*cols), cols).where(is_bad_int_date(v, upper))
            .select("column_name", F.nullif(v, F.lit(0)).alias("value")))


def amount_mismatch(df: DataFrame, sales: str, quantity: str, price: str) -> DataFrame:
    """Rows whose amount differs from quantity times price (signed); NULLs never listed."""
    return df.where(is_amount_mismatch(sales, quantity, price))


def date_outliers(df: DataFrame, col: str, low: _dt.date, as_of: _dt.datetime | str) -> DataFrame:
    """Rows whose date is before ``low`` or after the reference time; NULLs not listed."""
    return df.where(is_date_outlier(col, low, as_of))


def count_offending(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """(check_name, violations) for several row predicates, counted in one pass over ``df``.

    Several rules may share a name (for example one per column); their counts
    are returned as separate rows and add up when grouped by name.
    """
    counted = df.agg(*[F.count_if(pred).alias(f"_c{i}") for i, (_, pred) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").alias("violations"))
                     for i, (name, _) in enumerate(rules)])
    return counted.select(F.inline(rows))


def join_fanout(joined: DataFrame, key: str, count_name: str = "duplicates") -> DataFrame:
    """Keys that a join repeated: (key, number of joined rows) where that number exceeds 1."""
    counted = joined.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where(F.col(count_name) > 1)


__all__ = [
    "amount_mismatch", "bad_int_dates", "count_offending", "date_outliers", "distinct_values", "duplicate_keys",
    "is_amount_mismatch", "is_bad_int_date", "is_date_outlier", "is_negative_or_null", "is_nonpositive",
    "is_out_of_order",
    "join_fanout", "negative_or_null", "nonpositive", "null_count", "out_of_order", "untrimmed_values",
]
