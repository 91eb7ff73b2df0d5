"""Ready-to-run jobs: each takes a Spark session and the folder holding the six
source extracts (``{name}.parquet``) and returns its result as a DataFrame.

Reports build the warehouse layers lazily from the extracts, so one Spark plan
runs from the raw files to the report and Catalyst prunes every column and
join the report does not need.  Jobs whose purpose is to write tables (the
layer loads, the refresh, the quality reports, the streams) write them into a
fresh warehouse folder under the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import streaming
from strata.plans import analytics, buying, catalog, forecast, gold, pipeline, quality
from strata.plans.gold import Gold, build_gold
from strata.plans.silver import SILVER_TRANSFORMS
from strata.schemas import SILVER_BY_NAME, SOURCE_BY_NAME
from strata.sources import Warehouse, read_extract

# Reference time of a warehouse run: rules that compare with "now" and the
# load timestamp of every silver row use it.
REFERENCE_AS_OF = "2025-01-01 00:00:00"


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def bronze_frame(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One extract bound to its declared schema (lazy; width and type checks run when read)."""
    return read_extract(spark, extract_path(source_dir, name), SOURCE_BY_NAME[name])


def silver_frame(spark: SparkSession, source_dir: str, name: str,
                 as_of: _dt.datetime | str = REFERENCE_AS_OF) -> DataFrame:
    return SILVER_TRANSFORMS[name](bronze_frame(spark, source_dir, name), as_of)


def gold_frames(spark: SparkSession, source_dir: str, as_of: _dt.datetime | str = REFERENCE_AS_OF) -> Gold:
    """The star schema built lazily from the extracts; only the parts a report uses are constructed."""
    built: dict[str, DataFrame] = {}

    def silver(name: str) -> DataFrame:
        if name not in built:
            built[name] = silver_frame(spark, source_dir, name, as_of)
        return built[name]

    return build_gold(silver)


# -- exploratory reports ----------------------------------------------------

def sample_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sample_customers(gold_frames(spark, source_dir))


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.distinct_countries(gold_frames(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_hierarchy(gold_frames(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_date_range(gold_frames(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.kpi_summary(gold_frames(spark, source_dir))


def approx_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.kpi_summary(gold_frames(spark, source_dir), approximate=True)


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.kpi_report(gold_frames(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customers_by_country(gold_frames(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customers_by_gender(gold_frames(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.products_by_category(gold_frames(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.avg_cost_by_category(gold_frames(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_category(gold_frames(spark, source_dir))


def revenue_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_product_line(gold_frames(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_customer(gold_frames(spark, source_dir))


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.items_by_country(gold_frames(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products(gold_frames(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.bottom_products(gold_frames(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers(gold_frames(spark, source_dir))


def single_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.single_order_customers(gold_frames(spark, source_dir))


# -- data-quality checks on the raw extracts --------------------------------

def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return bronze_frame(spark, source_dir, name)


def check_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_null_keys(_raw(spark, source_dir, "crm_cust_info"))


def check_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_duplicate_customers(_raw(spark, source_dir, "crm_cust_info"))


def check_duplicate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_duplicate_products(_raw(spark, source_dir, "crm_prd_info"))


def check_untrimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_untrimmed(_raw(spark, source_dir, "crm_cust_info"), _raw(spark, source_dir, "crm_prd_info"),
                                   _raw(spark, source_dir, "crm_sales_details"))


def check_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_code_domains(_raw(spark, source_dir, "crm_cust_info"), _raw(spark, source_dir, "crm_prd_info"),
                                      _raw(spark, source_dir, "erp_cust_az12"), _raw(spark, source_dir, "erp_loc_a101"))


def check_invalid_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_invalid_cost(_raw(spark, source_dir, "crm_prd_info"))


def check_inverted_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_inverted_ranges(_raw(spark, source_dir, "crm_prd_info"))


def preview_closed_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_closed_ranges(_raw(spark, source_dir, "crm_prd_info"))


def check_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_orphan_sales(_raw(spark, source_dir, "crm_sales_details"),
                                      silver_frame(spark, source_dir, "crm_cust_info"))


def check_nonpositive_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_nonpositive_dates(_raw(spark, source_dir, "crm_sales_details"))


def check_malformed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_malformed_dates(_raw(spark, source_dir, "crm_sales_details"))


def check_date_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_date_sequence(_raw(spark, source_dir, "crm_sales_details"))


def check_amount_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_amount_mismatch(_raw(spark, source_dir, "crm_sales_details"))


def preview_amount_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_amount_repair(_raw(spark, source_dir, "crm_sales_details"))


def preview_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_customer_ids(_raw(spark, source_dir, "erp_cust_az12"))


def check_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_birthdates(_raw(spark, source_dir, "erp_cust_az12"), REFERENCE_AS_OF)


def preview_gender_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_gender_mapping(_raw(spark, source_dir, "erp_cust_az12"))


def preview_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_locations(_raw(spark, source_dir, "erp_loc_a101"))


def preview_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_categories(_raw(spark, source_dir, "erp_px_cat_g1v2"))


# -- checks on the cleansed tables and the star-schema joins ----------------

def _silver_customers(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(silver_frame(spark, source_dir, n) for n in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"))


def check_customer_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_customer_fanout(*_silver_customers(spark, source_dir))


def preview_gender_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_gender_sources(*_silver_customers(spark, source_dir))


def check_product_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_product_fanout(silver_frame(spark, source_dir, "crm_prd_info"),
                                        silver_frame(spark, source_dir, "erp_px_cat_g1v2"))


def check_uncategorised_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_uncategorised_products(silver_frame(spark, source_dir, "crm_prd_info"),
                                                silver_frame(spark, source_dir, "erp_px_cat_g1v2"))


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_report(gold_frames(spark, source_dir), REFERENCE_AS_OF)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_reconciliation(_raw(spark, source_dir, "crm_sales_details"), gold_frames(spark, source_dir))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores every version of the customers' records as gold.customer_history."""
    wh = Warehouse.fresh(spark, "customer-history")
    wh.write(buying.customer_history(_raw(spark, source_dir, "crm_cust_info"), REFERENCE_AS_OF), "gold", "customer_history")
    return wh.read("gold", "customer_history")


# -- layer tables -----------------------------------------------------------

def _write_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = Warehouse.fresh(spark, f"bronze-{name}")
    wh.write(bronze_frame(spark, source_dir, name), "bronze", name)
    return wh.read("bronze", name)


def bronze_crm_cust_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_bronze(spark, source_dir, "crm_cust_info")


def bronze_crm_prd_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_bronze(spark, source_dir, "crm_prd_info")


def bronze_crm_sales_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_bronze(spark, source_dir, "crm_sales_details")


def bronze_erp_cust_az12(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_bronze(spark, source_dir, "erp_cust_az12")


def bronze_erp_loc_a101(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_bronze(spark, source_dir, "erp_loc_a101")


def bronze_erp_px_cat_g1v2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_bronze(spark, source_dir, "erp_px_cat_g1v2")


def _write_silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = Warehouse.fresh(spark, f"silver-{name}")
    wh.write(silver_frame(spark, source_dir, name), "silver", name, SILVER_BY_NAME[name])
    return wh.read("silver", name)


def silver_crm_cust_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_silver(spark, source_dir, "crm_cust_info")


def silver_crm_prd_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_silver(spark, source_dir, "crm_prd_info")


def silver_crm_sales_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_silver(spark, source_dir, "crm_sales_details")


def silver_erp_cust_az12(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_silver(spark, source_dir, "erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_silver(spark, source_dir, "erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_silver(spark, source_dir, "erp_px_cat_g1v2")


def gold_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "gold-dim-customers")
    wh.write(gold.dim_customers(*_silver_customers(spark, source_dir)), "gold", "dim_customers")
    return wh.read("gold", "dim_customers")


def gold_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "gold-dim-products")
    wh.write(gold.dim_products(silver_frame(spark, source_dir, "crm_prd_info"),
                               silver_frame(spark, source_dir, "erp_px_cat_g1v2")), "gold", "dim_products")
    return wh.read("gold", "dim_products")


def gold_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores both dimensions and then the fact joined to them, so its keys name stored rows."""
    wh = Warehouse.fresh(spark, "gold-fact-sales")
    wh.write(gold.dim_customers(*_silver_customers(spark, source_dir)), "gold", "dim_customers")
    wh.write(gold.dim_products(silver_frame(spark, source_dir, "crm_prd_info"),
                               silver_frame(spark, source_dir, "erp_px_cat_g1v2")), "gold", "dim_products")
    fact = gold.fact_sales(silver_frame(spark, source_dir, "crm_sales_details"),
                           wh.read("gold", "dim_customers"), wh.read("gold", "dim_products"))
    wh.write(fact, "gold", "fact_sales")
    return wh.read("gold", "fact_sales")


def table_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the product extract as the typed table bronze.crm_prd_info, replacing earlier rows."""
    wh = Warehouse.fresh(spark, "full-refresh")
    rows = spark.read.parquet(extract_path(source_dir, "crm_prd_info"))
    wh.write(rows, "bronze", "crm_prd_info", SOURCE_BY_NAME["crm_prd_info"])
    return wh.read("bronze", "crm_prd_info")


# -- layer loads and the whole refresh --------------------------------------

def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.load_bronze(spark, source_dir, Warehouse.fresh(spark, "load-bronze"))


def _succeeded(audit: DataFrame) -> None:
    """Stop with the name of the table whose load failed, if any."""
    failed = audit.where("status != 'success' AND table_name != 'batch'").first()
    if failed:
        raise pipeline.LoadFailed(f"loading {failed.layer}.{failed.table_name} failed")


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "load-silver")
    _succeeded(pipeline.load_bronze(spark, source_dir, wh))
    return pipeline.load_silver(spark, wh, REFERENCE_AS_OF)


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the star schema of a fresh warehouse, under catalog names of its own."""
    wh = Warehouse.fresh(spark, "publish-gold", named=True)
    _succeeded(pipeline.load_bronze(spark, source_dir, wh))
    _succeeded(pipeline.load_silver(spark, wh, REFERENCE_AS_OF))
    return pipeline.publish_gold(spark, wh)


def gold_data_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the star schema and lists its columns with their descriptions."""
    wh = Warehouse.fresh(spark, "data-catalog", named=True)
    _succeeded(pipeline.load_bronze(spark, source_dir, wh))
    _succeeded(pipeline.load_silver(spark, wh, REFERENCE_AS_OF))
    pipeline.publish_gold(spark, wh)
    return catalog.data_catalog(wh)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.warehouse_refresh(spark, source_dir, Warehouse.fresh(spark, "refresh"), REFERENCE_AS_OF)


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "profile")
    pipeline.warehouse_refresh(spark, source_dir, wh, REFERENCE_AS_OF)
    return catalog.profile_tables(wh)


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "profile-columns")
    wh.write(bronze_frame(spark, source_dir, "crm_cust_info"), "bronze", "crm_cust_info")
    return catalog.profile_columns(wh.read("bronze", "crm_cust_info"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "quality")
    bronze = {n: bronze_frame(spark, source_dir, n) for n in SOURCE_BY_NAME}
    silver = {n: SILVER_TRANSFORMS[n](bronze[n], REFERENCE_AS_OF) for n in SOURCE_BY_NAME}
    wh.write(quality.quality_report(bronze, silver, REFERENCE_AS_OF), "audit", "quality_report")
    return wh.read("audit", "quality_report")


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "silver-quality")
    _succeeded(pipeline.load_bronze(spark, source_dir, wh))
    _succeeded(pipeline.load_silver(spark, wh, REFERENCE_AS_OF))
    silver = {n: wh.read("silver", n) for n in SOURCE_BY_NAME}
    wh.write(quality.silver_quality_report(silver, REFERENCE_AS_OF), "audit", "silver_quality_report")
    return wh.read("audit", "silver_quality_report")


# -- streams ----------------------------------------------------------------

def arriving_sales(source_dir: str) -> str:
    """Order-line files of the sales extract in the folder, as a stream source glob."""
    return f"{source_dir.rstrip('/')}/crm_sales_details*.parquet"


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the order-line files into the silver sales table and returns that table."""
    wh = Warehouse.fresh(spark, "sales-stream")
    streaming.incremental_sales_load(spark, arriving_sales(source_dir), wh,
                                     wh.location("_checkpoints", "silver_crm_sales_details"), REFERENCE_AS_OF)
    return wh.read("silver", "crm_sales_details")


def streaming_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the dimensions, then streams the order lines against them."""
    wh = Warehouse.fresh(spark, "revenue-stream")
    g = gold_frames(spark, source_dir)
    wh.write(g.dim_customers, "gold", "dim_customers")
    wh.write(g.dim_products, "gold", "dim_products")
    streaming.streaming_revenue_by_category(spark, arriving_sales(source_dir), wh,
                                            wh.location("_checkpoints", "revenue_by_category"), REFERENCE_AS_OF)
    return streaming.live_category_revenue(wh).orderBy(F.col("total_per_category").desc_nulls_last())


def sales_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_over_time(gold_frames(spark, source_dir))


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_report(gold_frames(spark, source_dir), REFERENCE_AS_OF)


def revenue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_subtotals(gold_frames(spark, source_dir))


def profit_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return buying.profit_by_product(silver_frame(spark, source_dir, "crm_sales_details"), silver_frame(spark, source_dir, "crm_prd_info"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return buying.products_bought_together(silver_frame(spark, source_dir, "crm_sales_details"), silver_frame(spark, source_dir, "crm_prd_info"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return buying.customer_retention(silver_frame(spark, source_dir, "crm_sales_details"), silver_frame(spark, source_dir, "crm_cust_info"),
                                     REFERENCE_AS_OF)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.demand_forecast(silver_frame(spark, source_dir, "crm_sales_details"), _dt.date.fromisoformat(REFERENCE_AS_OF[:10]))


def load_delivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the text files of the source systems into bronze tables and report their control totals."""
    wh = Warehouse.fresh(spark, "delivered-files")
    _succeeded(pipeline.load_bronze(spark, source_dir, wh, fmt="csv"))
    return catalog.control_totals(wh, list(SOURCE_BY_NAME))
