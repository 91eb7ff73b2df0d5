"""Checks and reports against rows worked out by hand.  All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import analytics, catalog, quality
from strata.plans.gold import Gold
from strata.plans.silver import SILVER_TRANSFORMS

AS_OF = "2025-01-01 00:00:00"
DAY = dt.date(2024, 1, 1)

SALES = [
    ("SO1", "P1", 1, 20240101, 20240102, 20240103, 20, 2, 10),
    ("SO1", "P1", 1, 20240101, 20240102, 20240103, 20, 2, 10),
    ("SO2", "P1", 1, 0, 20240102, 20240103, 20, 2, -10),
    ("SO3", "P1", 1, 20240105, 20240104, 20240110, None, 1, 5),
    ("SO4", "P2", 2, 20240105, None, 20240104, 50, 2, 0),
    ("SO5", "P2", 2, -5, 20500102, 20500101, 0, 0, 7),
    ("SO6", "P2", None, None, None, None, 9, None, 3),
    ("SO7", "P2", 99, 20240105, 0, 20240106, 5, 1, 5),
]
CUSTOMERS = [
    (1, "CU1", "Ann", " Doe", "M", "F", DAY),
    (1, "CU1", "Ann", "Doe", "M", "F ", dt.date(2024, 1, 2)),
    (2, "CU2", "Bo", "Roe ", "S", None, DAY),
    (None, "CU9", "Cy", "Poe", "S", "F", DAY),
]
PRODUCTS = [
    (1, "AC-HE-P1", " Helmet", -1, "R ", DAY, dt.date(2023, 12, 31)),
    (1, "AC-HE-P1", "Helmet", 0, "R", DAY, DAY),
    (2, "CO-XX-P2", "Bike", None, None, DAY, None),
]
DEMOGRAPHICS = [
    ("NASCU1", dt.date(1923, 12, 31), "F"),
    ("nasCU2", dt.date(1924, 1, 1), "M"),
    ("CU3", dt.date(2025, 1, 1), None),
    ("NASNASCU4", dt.date(2025, 1, 2), "F"),
    ("CU5", None, "M"),
]
LOCATIONS = [("CU-1", " de "), ("C-U-1", "USA"), ("CU-3", " France "), ("CU-4", "  "), (None, None)]
CATEGORIES = [("AC_HE", "Accessories", "Helmets", "Yes"), ("AC_HE", "Accessories", "Helmets", "No"),
              ("AC_HE", "Accessories", "Helmets", "No")]


@pytest.fixture(scope="module")
def raw(spark):
    """The six extracts by name."""
    return {name: spark.createDataFrame(rows, ddl) for name, rows, ddl in [
        ("crm_sales_details", SALES, "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, "
                                     "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"),
        ("crm_cust_info", CUSTOMERS, "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
                                     "cst_marital_status string, cst_gender string, cst_create_date date"),
        ("crm_prd_info", PRODUCTS, "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                                   "prd_start_dt date, prd_end_dt date"),
        ("erp_cust_az12", DEMOGRAPHICS, "cid string, bdate date, gen string"),
        ("erp_loc_a101", LOCATIONS, "cid string, cntry string"),
        ("erp_px_cat_g1v2", CATEGORIES, "id string, cat string, subcat string, maintenance string"),
    ]}


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def unordered(df) -> list[tuple]:
    return sorted(rows(df), key=repr)


def same(df, expected: list[tuple]) -> None:
    assert unordered(df) == sorted(expected, key=repr)


def test_order_line_checks(raw):
    sales = raw["crm_sales_details"]
    same(quality.check_nonpositive_dates(sales), [(None,), (-5,)])
    same(quality.check_malformed_dates(sales), [("sls_order_dt", None), ("sls_order_dt", -5),
                                                ("sls_ship_dt", 20500102), ("sls_ship_dt", None)])
    same(quality.check_date_sequence(sales), [SALES[3], SALES[4], SALES[7]])
    same(quality.check_amount_mismatch(sales), [SALES[2], SALES[4]])
    assert rows(quality.preview_amount_repair(sales)) == [(0, 0, 7), (0, 2, 25), (5, 1, 5), (9, None, 3), (20, 2, 10)]


def test_key_checks(raw):
    same(quality.check_null_keys(raw["crm_cust_info"]), [(1,)])
    same(quality.check_duplicate_customers(raw["crm_cust_info"]), [(1, 2), (None, 1)])
    same(quality.check_duplicate_products(raw["crm_prd_info"]), [(1, 2)])


def test_product_checks(raw):
    same(quality.check_invalid_cost(raw["crm_prd_info"]), [(-1,), (None,)])
    same(quality.check_inverted_ranges(raw["crm_prd_info"]), [PRODUCTS[0]])


def test_code_domains_keep_case_and_padding(raw):
    found = quality.check_code_domains(*(raw[n] for n in ("crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101")))
    same(found, [("cst_gender", v) for v in ("F", "F ", None)] + [("prd_line", v) for v in ("R ", "R", None)]
         + [("gen", v) for v in ("F", "M", None)] + [("cntry", v) for v in (" de ", "USA", " France ", "  ", None)])


def test_birth_dates_on_the_bounds_pass(raw):
    same(quality.check_birthdates(raw["erp_cust_az12"], AS_OF), [("CU1", dt.date(1923, 12, 31), "F"), ("NASCU4", None, "F")])


def test_previews(raw):
    same(quality.preview_locations(raw["erp_loc_a101"]), [
        ("CU-1", "CU1", " de ", "Germany"), ("C-U-1", "CU1", "USA", "United States"),
        ("CU-3", "CU3", " France ", " France "), ("CU-4", "CU4", "  ", "n/a"), (None, None, None, "n/a")])
    same(quality.preview_categories(raw["erp_px_cat_g1v2"]), CATEGORIES[:2])


def test_joined_checks_and_report(raw):
    clean = {name: SILVER_TRANSFORMS[name](df, AS_OF) for name, df in raw.items()}
    same(quality.check_customer_fanout(clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"]), [(1, 2)])
    same(quality.check_uncategorised_products(clean["crm_prd_info"], clean["erp_px_cat_g1v2"]), [(2, "CO_XX", "P2")])
    assert dict(rows(quality.quality_report(raw, clean, AS_OF))) == {
        "check_null_keys": 1, "check_duplicate_customers": 2, "check_duplicate_products": 1, "check_untrimmed": 2,
        "check_invalid_cost": 2, "check_inverted_ranges": 1, "check_orphan_sales": 1, "check_nonpositive_dates": 2,
        "check_malformed_dates": 4, "check_date_sequence": 3, "check_amount_mismatch": 2, "check_birthdates": 2,
        "check_customer_fanout": 1, "check_product_fanout": 1, "check_uncategorised_products": 1}


def test_column_profile(raw):
    assert rows(catalog.profile_columns(raw["erp_cust_az12"])) == [
        ("cid", 1, "string", "YES", 0), ("bdate", 2, "date", "YES", 1), ("gen", 3, "string", "YES", 1)]


def test_clean_categories_keep_repeats(raw):
    clean = SILVER_TRANSFORMS["erp_px_cat_g1v2"](raw["erp_px_cat_g1v2"], AS_OF)
    same(clean, [(*r, dt.datetime(2025, 1, 1)) for r in CATEGORIES])


def test_report_on_clean_tables(raw):
    clean = {name: SILVER_TRANSFORMS[name](df, AS_OF) for name, df in raw.items()}
    assert dict(rows(quality.silver_quality_report(clean, AS_OF))) == {
        "check_null_keys": 0, "check_duplicate_customers": 0, "check_duplicate_products": 1, "check_untrimmed": 1,
        "check_invalid_cost": 1, "check_inverted_ranges": 1, "check_date_sequence": 2, "check_amount_mismatch": 1,
        "check_birthdates": 1}


@pytest.fixture(scope="module")
def gold(spark):
    customers = spark.createDataFrame(
        [(1, "A", "B", "Germany", "Male"), (2, "C", "D", None, "Female"), (3, "E", None, "n/a", "Male"),
         (4, "G", "H", "Germany", "n/a")],
        "customer_key long, first_name string, last_name string, country string, gender string")
    products = spark.createDataFrame(
        [(1, "Helmet", "Accessories", "Helmets"), (2, "Bike", None, None), (3, None, "Accessories", "Helmets")],
        "product_key long, product_name string, category string, subcategory string")
    fact = spark.createDataFrame([
        ("SO1", 1, 1, dt.date(2024, 1, 5), 10, 1), ("SO1", 1, 2, dt.date(2024, 1, 5), 20, 2),
        ("SO2", 1, 1, dt.date(2024, 2, 1), None, 1), ("SO3", 2, 1, dt.date(2024, 1, 31), 5, None),
        ("SO3", 2, 1, dt.date(2024, 1, 31), 5, 4), ("SO4", 3, 2, None, -8, 1),
        ("SO5", None, 2, dt.date(2024, 2, 29), 7, 3), (None, 4, 1, dt.date(2024, 2, 10), 2, 1),
    ], "order_number string, customer_key long, product_key long, order_date date, sales int, quantity int")
    return Gold(customers, products, fact)


def test_headline_figures(gold):
    assert rows(analytics.kpi_summary(gold)) == [(41, 5, 13, 5, 2, 4, 4)]
    assert dict(rows(analytics.kpi_report(gold))) == {
        "Total Sales": 41, "Average_Sales": 5, "Total_Quantities": 13, "Total_Products": 3, "Total_Customers": 4,
        "Total_Customer2": 7}


def test_dimension_reports(gold):
    assert [r.customer_key for r in analytics.sample_customers(gold).collect()] == [1, 2, 3]
    same(analytics.distinct_countries(gold), [("Germany",), (None,), ("n/a",)])
    assert rows(analytics.product_hierarchy(gold)) == [
        (None, None, "Bike"), ("Accessories", "Helmets", None), ("Accessories", "Helmets", "Helmet")]
    same(analytics.customers_by_country(gold), [("Germany", 2), (None, 1), ("n/a", 1)])
    same(analytics.customers_by_gender(gold), [("Male", 2), ("Female", 1), ("n/a", 1)])
    assert rows(analytics.products_by_category(gold)) == [("Accessories", 2), (None, 1)]


def test_sales_reports(gold):
    assert rows(analytics.items_by_country(gold)) == [(None, 7), ("Germany", 5), ("n/a", 1)]
    assert rows(analytics.sales_over_time(gold)) == [
        (None, -8, 1, 1), (dt.date(2024, 1, 1), 40, 2, 7), (dt.date(2024, 2, 1), 9, 2, 5)]


def test_single_order_customers_keep_their_rank_among_all(gold):
    assert rows(analytics.single_order_customers(gold)) == [(3, "E ", 1, 1), (None, " ", 1, 3), (2, "C D", 1, 4)]
