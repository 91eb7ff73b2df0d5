"""As-of costs, baskets, retention, merges and delivered files.  All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import as_of_join, changed_rows, pair_counts
from strata.plans import buying, catalog, pipeline
from strata.plans.buying import merge_customers
from strata.schemas import CRM_CUST_INFO, CRM_PRD_INFO, SOURCES
from strata.sources import Warehouse, write_extract_csv
from strata.sources.extracts import DELIVERED_FILES

AS_OF = "2025-01-01 00:00:00"
DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(n)


def test_as_of_join_equals_trying_every_version(spark):
    rnd = random.Random(4)
    # One key holds a third of all rows and most versions.
    key = lambda: rnd.choice(["hot", "hot", None, *"abcd"])
    versions = [(key(), rnd.choice([None, day(rnd.randrange(40))]), rnd.randrange(9)) for _ in range(80)]
    rows = [(i, key(), rnd.choice([None, day(rnd.randrange(-3, 45))])) for i in range(600)]
    got = as_of_join(spark.createDataFrame(rows, "i int, key string, at date"), "at",
                     spark.createDataFrame(versions, "key string, start date, cost int"), "start", "key", [F.col("cost").desc()])
    expected = {}
    for i, k, at in rows:
        fitting = [(start or dt.date.min, cost) for name, start, cost in versions if k is not None and name == k and at and (start or dt.date.min) <= at]
        expected[i] = (k, at, max(fitting)[1] if fitting else None)
    assert got.columns == ["i", "key", "at", "cost"]
    assert {r.i: tuple(r)[1:] for r in got.collect()} == expected and got.count() == len(rows)


def test_later_versions_change_no_profit(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sales, products = (jobs.silver_frame(spark, folder, n) for n in ("crm_sales_details", "crm_prd_info"))
    later = products.withColumn("prd_start_dt", F.lit(dt.date(9999, 12, 31))).withColumn("prd_cost", F.lit(999))
    assert sorted(map(str, buying.profit_by_product(sales, products.unionByName(later)).collect())) == \
        sorted(map(str, buying.profit_by_product(sales, products).collect()))


@pytest.mark.parametrize("block", [3, 512])
def test_pairs_of_small_and_huge_groups(spark, block):
    groups = {"one": ["a"], "two": ["a", "b"], "huge": [f"p{i:03}" for i in range(120)] + ["a", "b"]}
    expected = Counter(pair for items in groups.values() for pair in itertools.combinations(sorted(items), 2))
    items = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g string, i string")
    got = {(r.item_a, r.item_b): r.groups_together for r in pair_counts(items, "g", "i", block).collect()}
    assert got == expected


def test_huge_group_is_split_over_tasks(spark):
    items = spark.range(3000).select((F.col("id") % 1).alias("g"), F.col("id").alias("i"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = pair_counts(items, "g", "i", 500)
        assert joined.select(F.sum("groups_together")).first()[0] == 3000 * 2999 // 2
        # The blocks of the only group are the keys that the join is dealt by.
        assert re.search(r"hashpartitioning\(_group\S+, _i\S+, _j", joined._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_baskets_ignore_repeats(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sales, products = (jobs.silver_frame(spark, folder, n) for n in ("crm_sales_details", "crm_prd_info"))
    once = buying.products_bought_together(sales, products).collect()
    assert sorted(map(tuple, buying.products_bought_together(sales.unionByName(sales), products).collect())) == sorted(map(tuple, once))
    assert once and all(r.product_a < r.product_b and r.orders_together <= min(r.orders_a, r.orders_b) for r in once)


def test_retention_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.customer_retention(spark, folder).collect()
    first = {r.cohort_month: r for r in rows if r.months_since == 0}
    assert first.keys() == {r.cohort_month for r in rows} and all(r.retention == 1 for r in first.values())
    sales, customers = (jobs.silver_frame(spark, folder, n) for n in ("crm_sales_details", "crm_cust_info"))
    used = sales.where("sls_order_dt <= '2025-01-01'").join(customers, F.col("sls_cust_id") == F.col("cst_id"), "left_semi")
    assert sum(r.cohort_size for r in first.values()) == used.select("sls_cust_id").distinct().count()


def test_subtotals_agree_with_each_other_and_the_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows, total = jobs.revenue_subtotals(spark, folder).collect(), jobs.kpi_summary(spark, folder).first()
    for level in ("total", "category", "subcategory", "product"):
        assert sum(r.total_sales or 0 for r in rows if r.level == level) == total.total_sales
    assert [(r.total_quantity, r.total_orders) for r in rows if r.level == "total"] == [(total.total_quantity, total.total_orders)]
    assert {(r.category, r.total_sales) for r in rows if r.level == "category"} == set(map(tuple, jobs.revenue_by_category(spark, folder).collect()))


def customers(spark, *rows):
    return spark.createDataFrame([(i, f"CU{i}", name, "Doe", "M", "F", date) for i, name, date in rows], CRM_CUST_INFO.struct)


def test_merged_customers_keep_their_keys(spark):
    wh = Warehouse.fresh(spark, "merge-test")
    read = lambda df: {r.customer_id: (r.customer_key, r.first_name) for r in df.collect()}
    assert read(merge_customers(wh, customers(spark, (30, "Ann", day(0)), (10, "Bo", None)), AS_OF)) == {10: (1, "Bo"), 30: (2, "Ann")}
    second = customers(spark, (20, "Cy", None), (30, "Old", day(-1)), (10, "Bob", day(5)), (5, "Di", day(1)), (5, "Di older", None))
    expected = {10: (1, "Bob"), 30: (2, "Ann"), 5: (3, "Di"), 20: (4, "Cy")}
    assert read(merge_customers(wh, second, AS_OF)) == expected
    version = wh.current("gold", "customers")
    assert read(merge_customers(wh, second, AS_OF)) == expected
    assert read(merge_customers(wh, second.limit(0), AS_OF)) == expected
    assert wh.current("gold", "customers") == version


def test_changed_rows_count_repeats(spark):
    schema = "a string, b int"
    before = spark.createDataFrame([("x", 1), ("x", 1), ("x ", 1), (None, None), ("gone", 2)], schema)
    after = spark.createDataFrame([("x", 1), ("x ", 1), (None, None), (None, None), ("new", None)], schema)
    assert set(map(tuple, changed_rows(before, after).collect())) == {("x", 1, 2, 1), (None, None, 1, 2), ("gone", 2, 1, 0), ("new", None, 0, 1)}
    assert changed_rows(before, before.orderBy("b")).count() == 0


def test_delivered_text_is_data(spark, scratch):
    name = '"Helmet \\" é🎉'
    tables = {"crm_prd_info": [(1, ' AC-HE-"P1', name, None, "R ", DAY, None), (None,) * 7]}
    for spec in SOURCES:
        write_extract_csv(spark.createDataFrame(tables.get(spec.name, []), spec.struct), f"{scratch}/{DELIVERED_FILES[spec.name]}")
    wh = Warehouse(spark, f"{scratch}/warehouse", names=None)
    audit = pipeline.load_bronze(spark, scratch, wh, fmt="csv").collect()
    assert {r.status for r in audit} == {"success"}
    assert list(map(tuple, wh.read("bronze", "crm_prd_info").orderBy("prd_id").collect())) == [tables["crm_prd_info"][1], tables["crm_prd_info"][0]]
    totals = {r.column_name: tuple(r)[2:] for r in catalog.control_totals(wh, ["crm_prd_info"]).collect()}
    assert totals["prd_nm"] == (2, 1, len(name)) and totals["prd_start_dt"] == (2, 1, 10) and totals["prd_end_dt"] == (2, 0, 0)


def test_wide_text_stops_the_load_of_delivered_files(spark, scratch):
    for spec in SOURCES:
        rows = [(1, "k" * 51, None, None, None, None, None)] if spec is CRM_PRD_INFO else []
        write_extract_csv(spark.createDataFrame(rows, spec.struct), f"{scratch}/{DELIVERED_FILES[spec.name]}")
    with pytest.raises(pipeline.LoadFailed, match="crm_prd_info"):
        jobs.load_delivered_files(spark, scratch)
