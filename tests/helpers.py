"""Comparison of Spark results with the DuckDB expected-result statements."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

SOURCE_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                 "erp_px_cat_g1v2")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source extract in ``folder``."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_frames(con: duckdb.DuckDBPyConnection, tables: dict) -> None:
    """Register in-memory tables (name -> (column list, rows)) as DuckDB tables."""
    import pandas as pd
    for name, (cols, rows) in tables.items():
        con.register(f"_{name}_df", pd.DataFrame(rows, columns=cols))
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM _{name}_df")


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and v != v:
        return None
    return v


def rows_of(result) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in result]


def same_multiset(got: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    g, e = collections.Counter(got), collections.Counter(expected)
    if g == e:
        return True, ""
    extra = list((g - e).items())[:5]
    missing = list((e - g).items())[:5]
    return False, f"unexpected {extra}; missing {missing}"
