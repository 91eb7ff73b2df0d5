"""Order lines arriving as a stream, with stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata import jobs, streaming
from strata.plans import analytics
from strata.plans.silver import clean_sales
from strata.schemas import SILVER_BY_NAME
from strata.sources import Warehouse
from tests.helpers import rows_of, same_multiset

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _arrive(spark, folder, landing, part, parts=3):
    """Drop one slice of the sales extract into the landing folder as a new file."""
    lines = spark.read.parquet(f"{folder}/crm_sales_details.parquet").withColumn(
        "_slice", F.abs(F.xxhash64("sls_ord_num", "sls_prd_key")) % parts)
    (lines.where(F.col("_slice") == part).drop("_slice").coalesce(1)
     .write.mode("overwrite").parquet(f"{landing}/part-{part}"))


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash right after the last batch was stored would."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))


def test_stream_appends_to_rows_of_a_refresh(spark, folder, scratch):
    landing, checkpoint = (os.path.join(scratch, d) for d in ("landing", "checkpoint"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"), names="appended_")
    loaded = clean_sales(jobs.bronze_frame(spark, folder, "crm_sales_details"), AS_OF)
    rows = wh.write(loaded, "silver", "crm_sales_details", SILVER_BY_NAME["crm_sales_details"])
    _arrive(spark, folder, landing, 0)
    arrived = spark.read.parquet(f"{landing}/*").count()
    for _ in range(2):
        streaming.incremental_sales_load(spark, f"{landing}/*", wh, checkpoint, AS_OF)
        assert wh.read("silver", "crm_sales_details").count() == rows + arrived
        assert spark.table("appended_silver.crm_sales_details").count() == rows + arrived
        _forget_last_commit(checkpoint)


def test_incremental_load_survives_restarts(spark, folder, scratch):
    landing, checkpoint = (os.path.join(scratch, d) for d in ("landing", "checkpoint"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"), names=None)
    source = f"{landing}/*"
    _arrive(spark, folder, landing, 0)
    streaming.incremental_sales_load(spark, source, wh, checkpoint, AS_OF)
    first = wh.read("silver", "crm_sales_details").count()
    streaming.incremental_sales_load(spark, source, wh, checkpoint, AS_OF)
    assert wh.read("silver", "crm_sales_details").count() == first > 0
    _arrive(spark, folder, landing, 1)
    _arrive(spark, folder, landing, 2)
    streaming.incremental_sales_load(spark, source, wh, checkpoint, AS_OF, max_files_per_trigger=1)
    expected = rows_of(clean_sales(jobs.bronze_frame(spark, folder, "crm_sales_details"), AS_OF).collect())
    ok, why = same_multiset(rows_of(wh.read("silver", "crm_sales_details").collect()), expected)
    assert ok, why


def test_running_category_revenue_equals_batch_report(spark, folder, scratch):
    landing = os.path.join(scratch, "landing")
    g = jobs.gold_frames(spark, folder)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), names=None)
    wh.write(g.dim_products, "gold", "dim_products")
    wh.write(g.dim_customers, "gold", "dim_customers")
    checkpoint = os.path.join(scratch, "checkpoint")
    for part in range(3):
        _arrive(spark, folder, landing, part)
        streaming.streaming_revenue_by_category(spark, f"{landing}/*", wh, checkpoint, AS_OF)
    _forget_last_commit(checkpoint)
    streaming.streaming_revenue_by_category(spark, f"{landing}/*", wh, checkpoint, AS_OF)
    got = rows_of(streaming.live_category_revenue(wh).collect())
    expected = rows_of(analytics.revenue_by_category(g).collect())
    ok, why = same_multiset(got, expected)
    assert ok, why
