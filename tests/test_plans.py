"""Shape of the physical plans: no Python in the hot path, no needless shuffles."""

from __future__ import annotations

import os

import pytest

from strata import jobs
from strata.plans import gold
from strata.plans.silver import SILVER_TRANSFORMS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["revenue_by_category", "kpi_summary", "top_customers", "single_order_customers",
                                  "check_orphan_sales", "quality_report", "items_by_country"])
def test_no_python_in_plans(spark, folder, name):
    text = plan_of(getattr(jobs, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"])
def test_row_level_silver_transforms_do_not_shuffle(spark, folder, name):
    assert "Exchange" not in plan_of(SILVER_TRANSFORMS[name](jobs.bronze_frame(spark, folder, name),
                                                             jobs.REFERENCE_AS_OF))


def test_latest_customer_record_is_limited_before_the_shuffle(spark, folder):
    text = plan_of(jobs.silver_frame(spark, folder, "crm_cust_info"))
    before_shuffle = text.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_shuffle


def test_lazy_dimension_numbering_is_partitioned_by_bucket(spark, folder):
    silver = {n: jobs.silver_frame(spark, folder, n) for n in SILVER_TRANSFORMS}
    dim = gold.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], lazy=True)
    text = plan_of(dim)
    assert "row_number()" in text and "windowspecdefinition(_bk" in text


def test_parquet_scans_read_only_needed_columns(spark, folder):
    text = jobs.order_date_range(spark, folder)._jdf.queryExecution().executedPlan().toString()
    sales_scans = [line for line in text.splitlines() if "crm_sales_details" in line]
    assert sales_scans and all("sls_sales" not in line for line in sales_scans)


@pytest.mark.parametrize("part", ["dim_customers", "dim_products", "fact_sales"])
def test_only_aggregated_counts_meet_in_one_task(spark, folder, part):
    """Every single-partition exchange in the star schema sits directly on an aggregate (bucket counts)."""
    lines = plan_of(getattr(jobs.gold_frames(spark, folder), part)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate" in lines[i + 1], lines[i + 1]


def test_quality_report_scans_the_order_lines_twice_at_most(spark, folder):
    """One pass counts every row-level check; only the orphan check reads the lines again."""
    from strata.plans import quality
    bronze = {n: jobs.bronze_frame(spark, folder, n) for n in SILVER_TRANSFORMS}
    silver = {n: SILVER_TRANSFORMS[n](bronze[n], jobs.REFERENCE_AS_OF) for n in SILVER_TRANSFORMS}
    text = plan_of(quality.quality_report(bronze, silver, jobs.REFERENCE_AS_OF))
    scans = [line for line in text.splitlines() if "FileScan" in line and "crm_sales_details" in line]
    assert 1 <= len(scans) <= 2
