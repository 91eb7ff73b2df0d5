"""Data-quality checks bound to the warehouse's columns, and the reports built from them.

Raw-data checks take the table they inspect as a parameter, so the same check
runs on a bronze table before cleansing and on its silver table afterwards.
Checks return offending rows; previews return before/after values for a
person to judge.  ``quality_report`` and ``silver_quality_report`` count every
check in one Spark job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    join_key, map_aliases, map_codes, null_if_after, repair_amount, repair_price, strip_prefix, strip_separator,
    untrimmed,
)
from strata.operators import (
    amount_mismatch, bad_int_dates, close_ranges, count_offending, date_outliers, distinct_values,
    duplicate_keys, is_amount_mismatch, is_bad_int_date, is_date_outlier, is_negative_or_null, is_nonpositive,
    is_out_of_order, join_fanout, negative_or_null, nonpositive, not_in, null_count, out_of_order,
    untrimmed_values,
)
from strata.plans.gold import current_products, customer_join
from strata.plans.silver import COUNTRY, ERP_GENDER, LEGACY_CUSTOMER_PREFIX

# Birth dates before this day are implausible.
OLDEST_PLAUSIBLE_BIRTH = _dt.date(1924, 1, 1)
# Integer dates above this value lie too far in the future.
LATEST_PLAUSIBLE_INT_DATE = 20500101
# Rows shown by the orphan check.
ORPHAN_SAMPLE_ROWS = 1000


def check_null_keys(customers: DataFrame) -> DataFrame:
    return null_count(customers, "cst_id", "nulls")


def check_duplicate_customers(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers, "cst_id", "duplicate_id_nulls")


def check_duplicate_products(products: DataFrame) -> DataFrame:
    return duplicate_keys(products, "prd_id", "duplicates")


def check_untrimmed(customers: DataFrame, products: DataFrame, sales: DataFrame,
                    strict: bool = False) -> DataFrame:
    """Names and order numbers with leading spaces, one row per offending value."""
    return (untrimmed_values(customers, ["cst_lastname", "cst_firstname"], strict)
            .unionByName(untrimmed_values(products, ["prd_nm"], strict))
            .unionByName(untrimmed_values(sales, ["sls_ord_num"], strict)))


def check_code_domains(customers: DataFrame, products: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Distinct raw values of the coded columns, to judge which need standardising."""
    return (distinct_values(customers, ["cst_gender"])
            .unionByName(distinct_values(products, ["prd_line"]))
            .unionByName(distinct_values(demographics, ["gen"]))
            .unionByName(distinct_values(locations, ["cntry"])))


def check_invalid_cost(products: DataFrame) -> DataFrame:
    return negative_or_null(products, "prd_cost")


def check_inverted_ranges(products: DataFrame) -> DataFrame:
    return out_of_order(products, "prd_start_dt", "prd_end_dt")


def preview_closed_ranges(products: DataFrame) -> DataFrame:
    """Raw product versions with end dates rebuilt from the next version's start."""
    return close_ranges(products, "prd_key", "prd_start_dt", "prd_end_dt", [F.col("prd_id").asc_nulls_first()]).select(
        "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")


def orphan_sales(sales: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Every order line whose customer id is NOT IN the clean customer ids."""
    return not_in(sales, "sls_cust_id", clean_customers, "cst_id")


def check_orphan_sales(sales: DataFrame, clean_customers: DataFrame,
                       limit: int = ORPHAN_SAMPLE_ROWS) -> DataFrame:
    """Up to ``limit`` orphan order lines (the first in column order)."""
    return orphan_sales(sales, clean_customers).orderBy(
        *[F.col(c).asc_nulls_first() for c in sales.columns]).limit(limit)


def check_nonpositive_dates(sales: DataFrame) -> DataFrame:
    return nonpositive(sales, "sls_order_dt")


def check_malformed_dates(sales: DataFrame) -> DataFrame:
    return bad_int_dates(sales, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], LATEST_PLAUSIBLE_INT_DATE)


def check_date_sequence(sales: DataFrame) -> DataFrame:
    return out_of_order(sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_amount_mismatch(sales: DataFrame) -> DataFrame:
    return amount_mismatch(sales, "sls_sales", "sls_quantity", "sls_price")


def preview_amount_repair(sales: DataFrame) -> DataFrame:
    """Distinct repaired (sales, quantity, price) triples of suspicious raw lines, sorted."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    product = q.cast("long") * p.cast("long")
    suspicious = ((product.isNotNull() & (product != s)) | s.isNull() | q.isNull() | p.isNull()
                  | (s <= 0) | (q <= 0) | (p <= 0))
    cols = ["sls_sales", "sls_quantity", "sls_price"]
    return (sales.where(suspicious)
            .select(repair_amount(s, q, p).cast("int").alias("sls_sales"), q.alias("sls_quantity"),
                    repair_price(s, q, p).cast("int").alias("sls_price"))
            .distinct()
            .orderBy(*[F.col(c).asc_nulls_first() for c in cols]))


def preview_customer_ids(demographics: DataFrame) -> DataFrame:
    return demographics.select(strip_prefix("cid", LEGACY_CUSTOMER_PREFIX).alias("cid"), "bdate", "gen")


def check_birthdates(demographics: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Birth dates before 1924 or in the future, shown with the cleaned number and future dates as NULL."""
    return date_outliers(demographics, "bdate", OLDEST_PLAUSIBLE_BIRTH, as_of).select(
        strip_prefix("cid", LEGACY_CUSTOMER_PREFIX).alias("cid"),
        null_if_after("bdate", as_of).alias("bdate"), "gen")


def preview_gender_mapping(demographics: DataFrame) -> DataFrame:
    return demographics.select(F.col("gen").alias("gen_old"), map_codes("gen", ERP_GENDER).alias("gen")).distinct()


def preview_locations(locations: DataFrame) -> DataFrame:
    """Every location beside its cleaned number and country (other countries shown untrimmed)."""
    return locations.select(
        F.col("cid").alias("old_cid"), strip_separator("cid", "-").alias("cid"),
        F.col("cntry").alias("old_cntry"),
        map_aliases("cntry", COUNTRY, trim_unmatched=False).alias("cntry"))


def preview_categories(categories: DataFrame) -> DataFrame:
    return categories.select("id", "cat", "subcat", "maintenance").distinct()


def check_customer_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers repeated by the ERP joins of the customer dimension."""
    return join_fanout(customer_join(customers, demographics, locations), "cst_id", "duplicates")


def preview_gender_sources(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender), sorted."""
    return (customer_join(customers, demographics, locations)
            .select("cst_gender", "gen", "new_gender").distinct()
            .orderBy(F.col("cst_gender").asc_nulls_first(), F.col("gen").asc_nulls_first()))


def check_product_fanout(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product numbers occurring more than once among current products after the category join."""
    return join_fanout(current_products(products, categories), "prd_key", "duplicates")


def check_uncategorised_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions whose category id matches no category row."""
    current = products.where(F.col("prd_end_dt").isNull()).select(
        "prd_id", "prd_cat_id", "prd_key", join_key("prd_cat_id").alias("_pk"))
    ids = categories.select(join_key("id").alias("_ik"))
    return current.join(ids, F.col("_pk") == F.col("_ik"), "left_anti").drop("_pk")


# -- reports ----------------------------------------------------------------

def _count_rows(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")


def _sales_rules(prefix_dates: bool = True) -> list[tuple[str, Column]]:
    rules = [("check_untrimmed", untrimmed("sls_ord_num")),
             ("check_date_sequence", is_out_of_order("sls_order_dt", "sls_ship_dt", "sls_due_dt")),
             ("check_amount_mismatch", is_amount_mismatch("sls_sales", "sls_quantity", "sls_price"))]
    if prefix_dates:
        rules += [("check_nonpositive_dates", is_nonpositive("sls_order_dt"))]
        rules += [("check_malformed_dates", is_bad_int_date(c, LATEST_PLAUSIBLE_INT_DATE))
                  for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    return rules


def _customer_rules() -> list[tuple[str, Column]]:
    return [("check_null_keys", F.col("cst_id").isNull()),
            ("check_untrimmed", untrimmed("cst_lastname")),
            ("check_untrimmed", untrimmed("cst_firstname"))]


def _product_rules() -> list[tuple[str, Column]]:
    return [("check_invalid_cost", is_negative_or_null("prd_cost")),
            ("check_inverted_ranges", is_out_of_order("prd_start_dt", "prd_end_dt")),
            ("check_untrimmed", untrimmed("prd_nm"))]


def _birth_rules(as_of: _dt.datetime | str) -> list[tuple[str, Column]]:
    return [("check_birthdates", is_date_outlier("bdate", OLDEST_PLAUSIBLE_BIRTH, as_of))]


def _report(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("check_name").agg(F.sum("violations").cast("long").alias("violations"))


def quality_report(bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                   as_of: _dt.datetime | str) -> DataFrame:
    """Number of offending rows of every violation check, one row per check.

    Raw checks read the bronze tables; the orphan and join checks read silver
    tables as the warehouse uses them.  The orphan count is taken before the
    check's display limit.  All row-level checks of one table are counted in
    a single pass over it, so the order lines are scanned once for five
    checks; only the checks that group or join have plans of their own.
    """
    b, s = bronze, silver
    return _report([
        count_offending(b["crm_sales_details"], _sales_rules()),
        count_offending(b["crm_cust_info"], _customer_rules()),
        count_offending(b["crm_prd_info"], _product_rules()),
        count_offending(b["erp_cust_az12"], _birth_rules(as_of)),
        _count_rows("check_duplicate_customers", check_duplicate_customers(b["crm_cust_info"])),
        _count_rows("check_duplicate_products", check_duplicate_products(b["crm_prd_info"])),
        _count_rows("check_orphan_sales", orphan_sales(b["crm_sales_details"], s["crm_cust_info"])),
        _count_rows("check_customer_fanout", check_customer_fanout(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])),
        _count_rows("check_product_fanout", check_product_fanout(s["crm_prd_info"], s["erp_px_cat_g1v2"])),
        _count_rows("check_uncategorised_products", check_uncategorised_products(
            s["crm_prd_info"], s["erp_px_cat_g1v2"])),
    ])


def silver_quality_report(silver: dict[str, DataFrame], as_of: _dt.datetime | str) -> DataFrame:
    """The raw-data checks rerun on the silver tables: violations that survive cleansing.

    Some are expected to remain by design, such as repeated product versions,
    product names with leading spaces and births before 1924.  Dates are real
    dates in silver, so the date-sequence check compares them and a NULL date
    never offends.
    """
    s = silver
    return _report([
        count_offending(s["crm_sales_details"], _sales_rules(prefix_dates=False)),
        count_offending(s["crm_cust_info"], _customer_rules()),
        count_offending(s["crm_prd_info"], _product_rules()),
        count_offending(s["erp_cust_az12"], _birth_rules(as_of)),
        _count_rows("check_duplicate_customers", check_duplicate_customers(s["crm_cust_info"])),
        _count_rows("check_duplicate_products", check_duplicate_products(s["crm_prd_info"])),
    ])
