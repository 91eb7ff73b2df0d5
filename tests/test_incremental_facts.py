"""Order lines stored delivery by delivery, and the forecast made from them.  All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from strata import jobs
from strata.plans import forecast
from strata.plans.buying import load_order_lines, order_lines
from strata.sources import Warehouse

LINES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"


def line(order, customer, product="P", day=dt.date(2024, 9, 5), quantity=1):
    return order, product, customer, day, None, None, 10, quantity, 10


def test_late_customers_complete_stored_lines(spark):
    wh = Warehouse.fresh(spark, "test-facts")
    customers = lambda rows: wh.write(spark.createDataFrame(rows, "customer_key long, customer_id long"), "gold", "customers")
    load = lambda name, *rows: load_order_lines(wh, spark.createDataFrame(list(rows), LINES), name)
    found = lambda: Counter((r.order_number, r.customer_id, r.customer_key) for r in order_lines(wh).collect())

    customers([(1, 10)])
    load("a", line("A", 10), line("A", 10), line("B", 20), line("B", 20), line("C", None), line("D", 99))
    first = {("A", 10, 1): 2, ("B", 20, None): 2, ("C", None, None): 1, ("D", 99, None): 1}
    assert found() == first

    # Customer 10 would now get another key; the stored one stays.
    customers([(7, 10), (2, 20)])
    load("a", line("A", 10))
    assert found() == first
    second = {("A", 10, 1): 2, ("B", 20, 2): 2, ("C", None, None): 1, ("D", 99, None): 1, ("E", 20, 2): 1}
    for _ in range(2):
        load("b", line("E", 20))
        assert found() == second

    # A delivery without lines still completes those that wait.
    customers([(2, 20), (3, 99)])
    load("c")
    assert found() == Counter(second) - Counter([("D", 99, None)]) + Counter([("D", 99, 3)])


def test_forecast_of_made_up_products(spark):
    month = lambda n: dt.date(2022 + n // 12, n % 12 + 1, 15)
    rows = [line("1", 1, "steady ", month(n), 4) for n in range(33)] + [line("2", 1, "STEADY", dt.date(2024, 11, 1), 9)]
    rows += [line("3", 1, "new", dt.date(2024, 8, 1), 2), line("4", 1, "new", dt.date(2024, 9, 1), 5)]
    rows += [line("5", 1, "later", dt.date(2024, 12, 31), None), line("6", 1, "undated", None), line("7", 1, None), line("8", 1, "next", dt.date(2025, 1, 1))]
    got = {(r.product_number, r.sales_month.isoformat()[:7]): (r.forecast_units, r.actual_units)
           for r in forecast.demand_forecast(spark.createDataFrame(rows, LINES), dt.date(2025, 1, 1)).collect()}
    coming = ("2025-01", "2025-02", "2025-03")
    assert got == {("STEADY", "2024-10"): (4.0, 0), ("STEADY", "2024-11"): (4.0, 9), ("STEADY", "2024-12"): (4.0, 0),
                   ("NEW", "2024-10"): (3.5, 0), ("NEW", "2024-11"): (3.5, 0), ("NEW", "2024-12"): (3.5, 0),
                   **{("STEADY", m): (4.0, None) for m in coming}, **{("NEW", m): (0.0, None) for m in coming},
                   **{("LATER", m): (0.0, None) for m in coming}}


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    sales = jobs.silver_frame(spark, os.path.join(data_root, "sf0.01"), "crm_sales_details")
    rows = forecast.demand_forecast(sales, dt.date(2025, 1, 1)).where("sales_month < '2025-01-01'")
    last = (sales.where("sls_order_dt BETWEEN '2024-09-01' AND '2024-09-30'").groupBy(F.upper(F.rtrim("sls_prd_key")).alias("product_number"))
            .agg(F.sum("sls_quantity").alias("last")))
    errors = rows.join(last, "product_number", "left").agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("forecast"),
        F.sum(F.abs(F.coalesce("last", F.lit(0)) - F.col("actual_units"))).alias("repeated")).first()
    assert errors.forecast < 0.9 * errors.repeated

    # What is sold in the tested quarter does not change its forecast.
    before = forecast.demand_forecast(sales.where("sls_order_dt < '2024-10-01'"), dt.date(2025, 1, 1)).where("sales_month < '2025-01-01'")
    key = ["product_number", "sales_month", "forecast_units"]
    assert set(map(tuple, rows.select(key).collect())) == set(map(tuple, before.select(key).collect()))
