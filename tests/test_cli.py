"""The command line: listing, running one job, refreshing the warehouse."""

from __future__ import annotations

import os

from strata import jobs
from strata.__main__ import job_names, main
from tests.helpers import rows_of, same_multiset


def test_list_names_every_job(capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "revenue_by_category" in listed and "warehouse_refresh" in listed


def test_run_writes_the_job_result(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "result")
    main(["run", "revenue_by_category", "--extracts", folder, "--output", out])
    ok, why = same_multiset(rows_of(spark.read.parquet(out).collect()),
                            rows_of(jobs.revenue_by_category(spark, folder).collect()))
    assert ok, why


def test_refresh_builds_all_layers(spark, data_root, scratch, capsys):
    folder = os.path.join(data_root, "sf0.001")
    main(["refresh", "--extracts", folder, "--warehouse", os.path.join(scratch, "wh"),
          "--as-of", "2025-01-01 00:00:00"])
    shown = capsys.readouterr().out
    assert "fact_sales" in shown and "dim_customers" in shown and "erp_px_cat_g1v2" in shown
