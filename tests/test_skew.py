"""A product and a customer holding a third of all order lines, with no broadcast joins.

Broadcasts are switched off so every join is a shuffle join, as it would be
with dimensions too large to broadcast, and the skew thresholds are lowered
so that adaptive execution splits the hot partitions.  Results must not change.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import sql

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark, data_root):
    """sf0.01 extracts where every third order line belongs to one product and one customer."""
    src = os.path.join(data_root, "sf0.01")
    out = os.path.join(__import__("tempfile").mkdtemp(prefix="strata-skew-"), "extracts")
    for name in ("crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    sales = spark.read.parquet(f"{src}/crm_sales_details.parquet")
    hot = (F.abs(F.xxhash64("sls_ord_num", "sls_prd_key", "sls_order_dt")) % 3) == 0
    (sales.withColumn("sls_prd_key", F.when(hot, F.lit("PN000000002")).otherwise(F.col("sls_prd_key")))
          .withColumn("sls_cust_id", F.when(hot, F.lit(11002).cast("long")).otherwise(F.col("sls_cust_id")))
          .repartition(8).write.parquet(f"{out}/crm_sales_details.parquet"))
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield out
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_partitions_are_split(spark, skewed):
    fact = jobs.gold_frames(spark, skewed).fact_sales
    fact.collect()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert "isSkewJoin=true" in plan or "skew=true" in plan
