"""Properties of the warehouse that must hold for any data."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import with_dense_key, with_stored_key
from strata.plans import analytics
from strata.plans.gold import build_gold
from strata.plans.silver import SILVER_TRANSFORMS

AS_OF = "2025-01-01 00:00:00"


@pytest.mark.parametrize("seed,partitions,width", [(1, 1, 4), (2, 7, 3), (3, 16, 50), (4, 3, 1)])
def test_dense_key_equals_global_row_number(spark, seed, partitions, width):
    rng = random.Random(seed)
    rows = [(rng.choice([None] + list(range(-20, 40))), rng.choice(["a", "b", None, "c"]), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "id long, tag string, uid int").repartition(partitions)
    order = [F.col("id").asc_nulls_first(), F.col("tag").asc_nulls_first(), F.col("uid").asc()]
    bucket = F.call_function("div", F.col("id"), F.lit(width))
    block = F.call_function("div", F.col("id"), F.lit(width * 4))
    got = {r.uid: r.k for r in with_dense_key(df, "k", order, [bucket]).collect()}
    two_level = {r.uid: r.k for r in with_dense_key(df, "k", order, [bucket], outer=[block]).collect()}
    expected = {r.uid: r.k for r in df.select("uid", F.row_number().over(Window.orderBy(*order)).alias("k"))
                .collect()}
    assert got == expected
    assert two_level == expected


def test_dense_key_with_two_bucket_columns(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, "2020-01-01", "2021-06-30"]), rng.choice([None, "PN0001", "PN0002", "PX9"]), i)
            for i in range(300)]
    df = spark.createDataFrame(rows, "d string, key string, uid int").select(
        F.col("d").cast("date").alias("d"), "key", "uid")
    order = [F.col("d").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("uid").asc()]
    got = {r.uid: r.k for r in with_dense_key(
        df, "k", order, [F.substring("key", 1, 3)], outer=[F.col("d")]).collect()}
    expected = {r.uid: r.k for r in df.select("uid", F.row_number().over(Window.orderBy(*order)).alias("k"))
                .collect()}
    assert got == expected


def test_stored_key_numbers_sparse_ids_and_long_shared_prefixes(spark):
    rng = random.Random(11)
    rows = [(rng.choice([None, rng.randrange(-2**63, 2**63)]), "PN0000000000" + str(rng.randrange(500)), i)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, key string, uid int").repartition(5)
    for order in (["id", "uid"], ["key", "uid"]):
        by = [F.col(c).asc_nulls_first() for c in order]
        got = {r.uid: r.k for r in with_stored_key(df, "k", by).collect()}
        assert got == {r.uid: r.k for r in df.select("uid", F.row_number().over(Window.orderBy(*by)).alias("k"))
                       .collect()}


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_category_revenue_adds_up_to_total_sales(spark, sf001):
    total = jobs.kpi_summary(spark, sf001).first().total_sales
    parts = [r.total_per_category for r in jobs.revenue_by_category(spark, sf001).collect()]
    assert sum(p for p in parts if p is not None) == total


def test_silver_customer_ids_unique(spark, sf001):
    s = jobs.silver_frame(spark, sf001, "crm_cust_info")
    assert s.count() == s.select("cst_id").distinct().count()
    assert s.where(F.col("cst_id").isNull()).count() == 0


def test_surrogate_keys_are_dense(spark, sf001):
    g = jobs.gold_frames(spark, sf001)
    for dim, key in ((g.dim_customers, "customer_key"), (g.dim_products, "product_key")):
        row = dim.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count_distinct(key).alias("n"),
                      F.count(F.lit(1)).alias("rows")).first()
        assert (row.lo, row.hi, row.n) == (1, row.rows, row.rows)


def _mini_sources(spark):
    """Tiny made-up extracts without repeated dimension keys."""
    cust = spark.createDataFrame([
        (11000, "CU0000011000", " Ann", "Lee ", "m", "F", "2020-01-01"),
        (11001, "CU0000011001", "Bo", None, "S", " m", "2020-02-01"),
    ], "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
       "cst_gender string, cst_create_date string").withColumn("cst_create_date", F.col("cst_create_date").cast("date"))
    prd = spark.createDataFrame([
        (1, "AB-CD-PN000000001", "Bike", 10, "R ", "2020-01-01", None),
        (2, "AB-CD-PN000000002", "Helmet", None, "m", "2020-01-01", None),
    ], "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt string, "
       "prd_end_dt string").select("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                                   F.col("prd_start_dt").cast("date"), F.col("prd_end_dt").cast("date"))
    sales = spark.createDataFrame([
        ("SO1", "PN000000001", 11000, 20220101, 20220105, 20220110, 20, 2, 10),
        ("SO2", "pn000000002 ", 11001, 20220201, 0, 20220210, None, 1, 5),
        ("SO3", "PN-UNKNOWN", 99999, 1234, 20220305, 20220310, 7, 1, None),
    ], "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
       "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    az = spark.createDataFrame([("NASCU0000011000", "1980-05-05", "Female"), ("CU0000011001", "2030-01-01", " ")],
                               "cid string, bdate string, gen string").withColumn("bdate", F.col("bdate").cast("date"))
    loc = spark.createDataFrame([("CU-0000011000", "DE"), ("CU-0000011001", None)], "cid string, cntry string")
    cat = spark.createDataFrame([("AB_CD", "Bikes", "Road", "Yes")], "id string, cat string, subcat string, "
                                                                     "maintenance string")
    return {"crm_cust_info": cust, "crm_prd_info": prd, "crm_sales_details": sales, "erp_cust_az12": az,
            "erp_loc_a101": loc, "erp_px_cat_g1v2": cat}


def test_fact_keeps_line_count_without_repeated_keys(spark):
    silver = {n: SILVER_TRANSFORMS[n](df, AS_OF) for n, df in _mini_sources(spark).items()}
    g = build_gold(silver)
    fact = {r.order_number: r for r in g.fact_sales.collect()}
    assert len(fact) == 3 and g.fact_sales.count() == 3
    assert fact["SO1"].customer_key == 1 and fact["SO1"].product_key == 1
    assert fact["SO2"].product_key == 2 and fact["SO2"].shipping_date is None and fact["SO2"].sales == 5
    assert fact["SO3"].customer_key is None and fact["SO3"].product_key is None and fact["SO3"].price == 7
    customers = {r.customer_id: r for r in g.dim_customers.collect()}
    assert customers[11000].gender == "Female" and customers[11000].country == "Germany"
    assert customers[11001].birthday_date is None and customers[11001].country == "n/a"
    report = {r.category: r.total_per_category for r in analytics.revenue_by_category(g).collect()}
    assert report == {"Bikes": 25, None: 7}
