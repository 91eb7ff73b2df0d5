"""Plans whose tasks need memory for distinct keys or for a part of a dimension, not for all order lines they read."""

from __future__ import annotations

import os
import re

import pytest

from strata import jobs
from strata.operators import changed_rows


@pytest.fixture()
def plan_of(spark, data_root):
    """The plan of a job as it is for tables too large to broadcast."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield lambda name: getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for k in conf:
        spark.conf.unset(k)


def test_retention_does_not_sort_the_lines(plan_of):
    plan = plan_of("customer_retention")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["bottom_products", "revenue_by_category", "top_products"])
def test_product_reports_do_not_sort_the_lines_by_customer(plan_of, name):
    assert re.search(r"ShuffledHashJoin \[sls_cust_id", plan_of(name))


@pytest.mark.parametrize("name", ["revenue_by_category", "top_products"])
def test_product_reports_share_out_the_erp_rows(plan_of, name):
    assert len(re.findall(r"ShuffledHashJoin \[_ck", plan_of(name))) >= 2


def test_deliveries_are_dealt_out_before_rows_are_counted(spark):
    table = spark.range(9).selectExpr("id % 4 AS a", "string(id % 2) AS b")
    plan = changed_rows(table, table.limit(5))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate", plan) and not re.search(r"Exchange hashpartitioning.*\n.*HashAggregate", plan)


def test_headline_totals_are_not_kept_per_order(plan_of):
    assert "merge_sum" not in plan_of("kpi_summary")


def test_subtotals_repeat_products_and_not_lines(plan_of):
    assert re.search(r"Expand .*\n.*HashAggregate\(keys=\[category\S+ subcategory\S+ product_number", plan_of("revenue_subtotals"))


def test_pairs_of_products_are_neither_sorted_nor_gathered(plan_of):
    plan = plan_of("products_bought_together")
    assert not re.search(r"SortMergeJoin \[(_group|item_)", plan)
    assert re.search(r"hashpartitioning\(_group\S+, _i\S+, _j\S+ \d+\), REPARTITION_BY_NUM", plan)
