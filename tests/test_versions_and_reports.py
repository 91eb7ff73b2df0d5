"""Validity ranges, distinct keys, histories and reports of the star schema.  All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import close_ranges
from strata.plans import analytics, buying, catalog, pipeline
from strata.schemas import CRM_CUST_INFO, GOLD_OBJECTS
from strata.sources import Warehouse

DAY = dt.date(2024, 1, 1)


def test_ranges_equal_sorting_each_key(spark):
    rnd = random.Random(3)
    # Half of the rows have no key, and days repeat within keys.
    rows = [(i, rnd.choice([None, None, "a", "b"]), rnd.choice([None, *(DAY + dt.timedelta(rnd.randrange(30)) for _ in range(5))]), DAY) for i in range(300)]
    expected = {}
    for key in {r[1] for r in rows}:
        versions = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2] or dt.date.min, r[0]))
        for version, following in zip(versions, [*versions[1:], None]):
            start = following and following[2]
            expected[version[0]] = start and start - dt.timedelta(1)
    got = close_ranges(spark.createDataFrame(rows, "i int, key string, day date, until date"), "key", "day", "until", [F.col("i")])
    assert got.columns == ["i", "key", "day", "until"]
    assert {r.i: r.until for r in got.collect()} == expected
    assert close_ranges(got.limit(0), "key", "day", "until").count() == 0


def test_rows_without_key_are_dealt_by_day(spark):
    rows = spark.range(10).select(F.lit(None).cast("string").alias("key"), F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("day"))
    plan = close_ranges(rows, "key", "day", "until")._jdf.queryExecution().executedPlan().toString()
    # Only distinct days are gathered by key; the rows are dealt by key and day.
    assert re.search(r"hashpartitioning\(_version#\d+, ", plan) and not re.search(r"hashpartitioning\(key#", plan)


def test_distinct_keys(spark):
    keys = spark.range(100_000).select(F.when(F.col("id") % 7 > 0, F.col("id") % 70_001).alias("k"))
    count = lambda df: spark.range(1).select(analytics.distinct_keys(df, "k")).first()[0]
    assert count(keys) == keys.select("k").distinct().where("k is not null").count()
    assert count(keys.where("k is null")) == count(keys.limit(0)) == 0


def test_history_has_no_gaps_and_ignores_repeats(spark):
    rows = [(1, "CU1", " Ann ", "Doe", "M", "F", None), (1, "CU1", "Ann", "Roe", "S", "F", DAY), (1, "CU1", "Ann", "Roe", "S", "F", DAY + dt.timedelta(9)),
            (2, "CU2", None, "Poe", None, "x", DAY), (None, "CU3", "No", "Id", "M", "M", DAY)]
    history = lambda r: buying.customer_history(spark.createDataFrame(r, CRM_CUST_INFO.struct), "2025-01-01 00:00:00").collect()
    got = {(r.customer_id, r.valid_from): (r.valid_to, r.last_name, r.marital_status) for r in history(rows)}
    assert got == {(1, None): (DAY - dt.timedelta(1), "Doe", "Married"), (1, DAY): (DAY + dt.timedelta(8), "Roe", "Single"),
                   (1, DAY + dt.timedelta(9)): (None, "Roe", "Single"), (2, DAY): (None, "Poe", "n/a")}
    assert sorted(map(str, history(rows + rows))) == sorted(map(str, history(rows)))


def test_published_columns_keep_their_descriptions(spark, data_root):
    wh = Warehouse.fresh(spark, "catalog-test", named=True)
    pipeline.warehouse_refresh(spark, os.path.join(data_root, "sf0.001"), wh, jobs.REFERENCE_AS_OF)
    first = catalog.data_catalog(wh).collect()
    assert len(first) == 30 and all(r.description.strip() for r in first)
    for name in GOLD_OBJECTS:
        described = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {wh.name('gold', name)}").collect()}
        assert described == {r.column_name: r.description for r in first if r.table_name == name}
    pipeline.publish_gold(spark, wh)
    assert catalog.data_catalog(wh).collect() == first


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_reconciled_revenue_adds_up(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows, total = jobs.revenue_reconciliation(spark, folder).collect(), jobs.kpi_summary(spark, folder).first().total_sales
    assert all(r.source_sales + r.repair_change + r.repeated_sales == r.fact_sales and r.repeated_lines >= 0 for r in rows)
    assert sum(r.fact_sales for r in rows) == total
    unknown = jobs.gold_frames(spark, folder).fact_sales.where("product_key is null").agg(F.coalesce(F.sum("sales"), F.lit(0))).first()[0]
    assert jobs.product_report(spark, folder).agg(F.sum("total_sales")).first()[0] + unknown == total
