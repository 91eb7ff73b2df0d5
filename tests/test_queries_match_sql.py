"""Every job compared with its DuckDB expected-result statement.

Runs on the sf0.01 extracts and on the small folder of odd rows (NULLs,
repeated rows and repeated keys).  Results are compared as multisets; reports
whose order matters are also checked for the order of their sort keys.
"""

from __future__ import annotations

import os

import pytest

from strata import jobs
from strata.plans import sql
from tests.helpers import duck_over, rows_of, same_multiset

NAMES = [n for n in sql.available() if hasattr(jobs, n)]

# Sorted reports: the output columns whose values must appear in this order.
ORDER_KEYS = {
    "revenue_by_category": ["total_per_category"],
    "revenue_by_customer": ["totalrevenue_per_customer"],
    "items_by_country": ["totalitems_per_country"],
    "customers_by_country": ["total_customers"],
    "customers_by_gender": ["total_customers"],
    "products_by_category": ["total_products"],
    "avg_cost_by_category": ["averagecost_per_category"],
    "product_hierarchy": ["category", "subcategory", "product_name"],
    "preview_amount_repair": ["sls_sales", "sls_quantity", "sls_price"],
    "preview_gender_sources": ["cst_gender", "gen"],
    "streaming_revenue_by_category": ["total_per_category"],
    "sales_over_time": ["order_month"],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = rows_of(df.collect())
    rel = duck_over(folder).sql(sql.statement(name))
    expected = rows_of(rel.fetchall())
    assert df.columns == rel.columns
    ok, why = same_multiset(got, expected)
    assert ok, why
    if name in ORDER_KEYS:
        idx = [df.columns.index(c) for c in ORDER_KEYS[name]]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in expected]


def test_checks_find_rows(spark, data_root):
    """Checks of the raw extracts must return rows, or matching an empty oracle proves nothing."""
    folder = os.path.join(data_root, "sf0.01")
    for name in ["check_duplicate_customers", "check_untrimmed", "check_invalid_cost", "check_inverted_ranges",
                 "check_orphan_sales", "check_nonpositive_dates", "check_malformed_dates", "check_date_sequence",
                 "check_amount_mismatch", "check_birthdates", "check_customer_fanout", "check_product_fanout",
                 "check_uncategorised_products"]:
        assert getattr(jobs, name)(spark, folder).limit(1).count() == 1, name


def test_approximate_kpis_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = jobs.kpi_summary(spark, folder).first()
    approx = jobs.approx_kpi_summary(spark, folder).first()
    assert approx.total_sales == exact.total_sales
    assert approx.avg_price == exact.avg_price
    assert approx.total_products == exact.total_products
    assert approx.total_customers == exact.total_customers
    for col in ("total_orders", "total_placeorder_customers"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col], col
