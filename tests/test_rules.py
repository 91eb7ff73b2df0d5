"""Hand-derived cases for the cleansing rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.functions import (
    concat_nullsafe, int_to_date, map_aliases, map_codes, null_if_after, prefer_source, repair_amount,
    repair_price, strip_prefix, truncated_mean, untrimmed, years_between,
)
from strata.operators import keep_latest, not_in, top_ranked
from strata.plans import silver
from strata.plans.quality import check_product_fanout

AS_OF = "2025-01-01 00:00:00"

AMOUNT_CASES = [
    # sales, quantity, price -> repaired sales, repaired price
    (50, 2, 25, 50, 25),
    (None, 2, 25, 50, 25),
    (-50, 2, 25, 50, 25),
    (49, 2, 25, 50, 25),
    (50, 2, -25, 50, 25),
    (51, 2, None, 51, 25),
    (50, 2, 0, 0, 25),
    (None, 2, -25, 50, None),
    (-50, 2, -25, 50, -25),
    (-7, 2, None, None, -3),
    (None, 2, None, None, None),
    (50, 0, None, 50, None),
    (50, 0, 25, 0, 25),
    (50, None, 25, 50, 25),
]


def test_amount_repair_truth_table(spark):
    df = spark.createDataFrame([c[:3] for c in AMOUNT_CASES], "s int, q int, p int")
    got = df.select(repair_amount("s", "q", "p").alias("rs"), repair_price("s", "q", "p").alias("rp")).collect()
    assert [(r.rs, r.rp) for r in got] == [(c[3], c[4]) for c in AMOUNT_CASES]


def test_keep_latest_prefers_newest_and_drops_null_keys(spark):
    df = spark.createDataFrame([
        (1, dt.date(2020, 1, 1), "jan"), (1, dt.date(2020, 2, 1), "feb"), (1, None, "none"),
        (None, dt.date(2021, 1, 1), "nokey"),
    ], "k long, d date, v string")
    got = keep_latest(df, ["k"], [F.col("d").desc_nulls_last()]).collect()
    assert [(r.k, r.v) for r in got] == [(1, "feb")]


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_crm_gender_recognises_letters_only(spark):
    assert _one(spark, map_codes("v", silver.CRM_GENDER), [" f", "Female", None, "m "]) == [
        "Female", "n/a", "n/a", "Male"]


def test_erp_gender_recognises_words(spark):
    assert _one(spark, map_codes("v", silver.ERP_GENDER), ["Female", "female", "F ", " MALE ", " ", None]) == [
        "Female", "Female", "Female", "Male", "n/a", "n/a"]


def test_gender_precedence(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_country_aliases(spark):
    got = _one(spark, map_aliases("v", silver.COUNTRY), ["de", "USA ", " ", None, " Peru", "united states"])
    assert got == ["Germany", "United States", "n/a", "n/a", "Peru", "United States"]


def test_key_split(spark):
    df = spark.createDataFrame([(1, "AB-CD-XY-1", dt.date(2020, 1, 1)), (2, "AB", dt.date(2020, 1, 1))],
                               "prd_id long, prd_key string, prd_start_dt date")
    df = df.select("prd_id", "prd_key", F.lit("n").alias("prd_nm"), F.lit(1).alias("prd_cost"),
                   F.lit("R").alias("prd_line"), "prd_start_dt", F.lit(None).cast("date").alias("prd_end_dt"))
    got = silver.clean_products(df, AS_OF).orderBy("prd_id").collect()
    assert [(r.prd_cat_id, r.prd_key) for r in got] == [("AB_CD", "XY-1"), ("AB", "")]


def _products(spark, rows):
    return spark.createDataFrame(rows, "prd_id long, prd_key string, prd_nm string, prd_cost int, "
                                       "prd_line string, prd_start_dt date, prd_end_dt date")


def test_range_closing(spark):
    df = _products(spark, [(1, "AA-01-X", "n", 1, "R", dt.date(2019, 7, 1), None),
                           (2, "AA-01-X", "n", 1, "R", dt.date(2020, 3, 1), dt.date(2000, 1, 1))])
    got = silver.clean_products(df, AS_OF).orderBy("prd_id").collect()
    assert [r.prd_end_dt for r in got] == [dt.date(2020, 2, 29), None]


def test_raw_key_partition_keeps_both_current(spark):
    df = _products(spark, [(1, "AA-01-X", "n", 1, "R", dt.date(2019, 7, 1), None),
                           (2, "BB-02-X", "n", 1, "R", dt.date(2020, 3, 1), None)])
    s = silver.clean_products(df, AS_OF)
    assert s.where("prd_end_dt IS NULL").count() == 2
    cats = spark.createDataFrame([("AA_01", "c", "s", "Yes", dt.datetime(2025, 1, 1))],
                                 "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz")
    assert [(r.prd_key, r.duplicates) for r in check_product_fanout(s, cats).collect()] == [("X", 2)]


def test_prefix_removed_once_ignoring_case(spark):
    assert _one(spark, strip_prefix("v", "NAS"), ["NASCU1", "nasCU1", "CU1", "NASNAS1", None, "NA"]) == [
        "CU1", "CU1", "CU1", "NAS1", None, "NA"]


def test_integer_dates(spark):
    values = [20110105, 20600101, 0, 1234, 2011015, None, 20110230, -2011010, 201101051]
    assert _one(spark, int_to_date("v"), values, "v int") == [
        dt.date(2011, 1, 5), dt.date(2060, 1, 1), None, None, None, None, None, None, None]


def test_integer_dates_strict_raises_on_impossible_day(spark):
    with pytest.raises(PySparkException):
        _one(spark, int_to_date("v", strict=True), [20110230], "v int")


def test_birth_date_after_reference_time(spark):
    values = [dt.date(2025, 1, 1), dt.date(1910, 1, 1), dt.date(2025, 1, 2), None]
    assert _one(spark, null_if_after("v", AS_OF), values, "v date") == [
        dt.date(2025, 1, 1), dt.date(1910, 1, 1), None, None]


def test_untrimmed_ignores_trailing_spaces_unless_strict(spark):
    values = [" a", "a ", " ", "a", None, "\ta"]
    assert _one(spark, untrimmed("v"), values) == [True, False, False, False, False, False]
    assert _one(spark, untrimmed("v", strict=True), values) == [True, True, True, False, False, False]


def test_not_in_three_valued(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")

    def offending(parent_keys):
        parent = spark.createDataFrame([(v,) for v in parent_keys], "p long")
        ks = [r.k for r in not_in(child, "k", parent, "p").collect()]
        return sorted(k for k in ks if k is not None) + [k for k in ks if k is None]

    assert offending([1]) == [2]
    assert offending([1, None]) == []
    assert offending([]) == [1, 2, None]


def test_truncated_mean(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), ("c", -7), ("c", 0)], "g string, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(truncated_mean("v").alias("m")).collect()}
    assert got == {"a": 1, "b": None, "c": -3}


def test_year_gap_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2010, 12, 31), dt.date(2011, 1, 1))], "a date, b date")
    assert df.select(years_between("a", "b")).first()[0] == 1


def test_full_name_treats_null_as_empty(spark):
    df = spark.createDataFrame([(None, "b"), (None, None), ("a", "b")], "f string, l string")
    assert [r[0] for r in df.select(concat_nullsafe("f", F.lit(" "), "l")).collect()] == [" b", " ", "a b"]


def test_top_five_with_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 8, 7, 6, 5, 5, 4])], "k int, v long")
    got = top_ranked(df, "v", 5, "r").orderBy("r", "k").collect()
    assert [r.r for r in got] == [1, 2, 3, 4, 5, 5]
    asc = top_ranked(df, "v", 2, "r", ascending=True).orderBy("r", "k").collect()
    assert [(r.v, r.r) for r in asc] == [(4, 1), (5, 2), (5, 2)]


def test_calendar_months_count_boundaries(spark):
    from strata.functions import months_between_calendar
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 2, 1)), (dt.date(2020, 2, 1), dt.date(2021, 2, 28)),
                                (None, dt.date(2020, 1, 1))], "a date, b date")
    assert [r[0] for r in df.select(months_between_calendar("a", "b")).collect()] == [1, 12, None]


def test_customer_segments(spark):
    from strata.plans import analytics
    from strata.plans.gold import Gold
    # made-up dimension and fact rows: four customers with different histories
    dims = spark.createDataFrame([(k, f"CU{k}", "A", "B", dt.date(1980, 6, 1)) for k in (1, 2, 3, 4)],
                                 "customer_key long, customer_number string, first_name string, last_name string, "
                                 "birthday_date date")
    fact = spark.createDataFrame([
        ("SO1", 1, 1, dt.date(2023, 1, 5), 3000, 1), ("SO2", 1, 2, dt.date(2024, 1, 5), 3000, 1),
        ("SO3", 2, 1, dt.date(2023, 1, 5), 100, 1), ("SO4", 2, 1, dt.date(2024, 2, 5), 100, 1),
        ("SO5", 3, 1, dt.date(2024, 6, 5), 9000, 3),
        ("SO6", 4, 1, dt.date(2023, 1, 5), None, 1), ("SO7", 4, 1, dt.date(2024, 3, 5), None, 1),
        ("SO8", None, 1, dt.date(2024, 3, 5), 50, 1),
    ], "order_number string, customer_key long, product_key long, order_date date, sales int, quantity int")
    rows = {r.customer_key: r for r in analytics.customer_report(Gold(dims, None, fact), AS_OF).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1].segment, rows[1].lifespan_months, rows[1].total_sales, rows[1].avg_order_value) == (
        "VIP", 12, 6000, 3000)
    assert (rows[2].segment, rows[2].avg_monthly_spend) == ("Regular", 200 // 13)
    assert (rows[3].segment, rows[3].avg_monthly_spend, rows[3].recency_months) == ("New", 9000, 7)
    assert (rows[4].segment, rows[4].total_sales) == ("Regular", None)
    assert rows[1].age == 44 and rows[1].full_name == "A B"
