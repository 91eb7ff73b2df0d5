"""Silver layer: one cleansing transform per source table.

Every transform is a single ``select`` over its bronze table (after picking the
newest record of each customer, and closing the ranges of product versions), so
each reads only its own input and every rule sees the raw values.  All rows are stamped with
the run's reference time ``as_of`` in ``dwh_create_date``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    int_to_date, map_aliases, map_codes, null_if_after, repair_amount, repair_price,
    strip_prefix, strip_separator, timestamp_literal, trim_spaces,
)
from strata.operators import close_ranges, keep_latest

# Standard labels and the source codes that mean them (matched after trimming
# spaces and upper-casing).  Anything else becomes 'n/a', except countries,
# where unknown names pass through trimmed.
MARITAL_STATUS = {"Married": ["M"], "Single": ["S"]}
CRM_GENDER = {"Female": ["F"], "Male": ["M"]}
PRODUCT_LINE = {"Mountain": ["M"], "Road": ["R"], "Other Sales": ["S"], "Touring": ["T"]}
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
COUNTRY = {"Germany": ["DE", "GERMANY"], "United States": ["US", "USA", "UNITED STATES"]}

# Customer numbers in the demographics extract may carry this prefix.
LEGACY_CUSTOMER_PREFIX = "NAS"


def _stamp(as_of: _dt.datetime | str):
    return timestamp_literal(as_of).alias("dwh_create_date")


def clean_customers(bronze: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Newest record per customer id, trimmed names, standard marital status and gender.

    Records without an id are dropped; a NULL record date counts as oldest.
    Only single-letter gender codes are recognised here.
    """
    latest = keep_latest(
        bronze, ["cst_id"], [F.col("cst_create_date").desc_nulls_last()],
        [F.col(c).asc_nulls_first() for c in
         ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender")])
    return clean_records(latest, as_of)


def clean_records(records: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Trimmed names, standard marital status and gender of customer records, all of them kept."""
    return records.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        map_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        map_codes("cst_gender", CRM_GENDER).alias("cst_gender"),
        "cst_create_date",
        _stamp(as_of),
    )


def clean_products(bronze: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Split the category id off the product key, default the cost, label lines, rebuild end dates.

    The category id is the key's first five characters with '-' made '_';
    the product number is the key from its seventh character on.  End dates
    are rebuilt per original (unsplit) key from the next version's start.
    """
    key = F.col("prd_key")
    versions = close_ranges(bronze, "prd_key", "prd_start_dt", "prd_end_dt", [F.col("prd_id").asc_nulls_first()])
    return versions.select(
        "prd_id",
        F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")).alias("prd_cat_id"),
        key.substr(F.lit(7), F.greatest(F.length(key) - 6, F.lit(0))).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
        _stamp(as_of),
    )


def clean_sales(bronze: DataFrame, as_of: _dt.datetime | str, strict_dates: bool = False) -> DataFrame:
    """Integer dates to dates and repaired amounts; a row-by-row projection with no shuffle.

    Works unchanged on a streaming DataFrame.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        int_to_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        repair_amount(s, q, p).cast("int").alias("sls_sales"),
        F.col(q),
        repair_price(s, q, p).cast("int").alias("sls_price"),
        _stamp(as_of),
    )


def clean_demographics(bronze: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Strip the legacy prefix from customer numbers, drop future birth dates, label gender."""
    return bronze.select(
        strip_prefix("cid", LEGACY_CUSTOMER_PREFIX).alias("cid"),
        null_if_after("bdate", as_of).alias("bdate"),
        map_codes("gen", ERP_GENDER).alias("gen"),
        _stamp(as_of),
    )


def clean_locations(bronze: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Remove dashes from customer numbers and standardise country names."""
    return bronze.select(
        strip_separator("cid", "-").alias("cid"),
        map_aliases("cntry", COUNTRY).alias("cntry"),
        _stamp(as_of),
    )


def clean_categories(bronze: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Categories are copied unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance", _stamp(as_of))


SILVER_TRANSFORMS: dict[str, Callable[[DataFrame, _dt.datetime | str], DataFrame]] = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}
