"""Order lines as a stream: incremental silver load and running revenue per category.

New extract files are picked up as they land in a folder (or match a glob).
Progress lives in a checkpoint folder, so a stopped or failed stream resumes
where it left off.  Spark may then run its last micro-batch again; the tables
know which batches they hold, so no line is lost or counted twice, while
lines repeated in the source stay repeated.  Lines are
never dropped for lateness: no watermark is set, and an order date older
than lines already seen changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import join_key
from strata.plans.silver import clean_sales
from strata.schemas import CRM_SALES_DETAILS, SILVER_BY_NAME
from strata.sources import Warehouse, enforce_widths


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files under ``source`` (a folder or glob) as a stream with the declared schema."""
    reader = spark.readStream.schema(CRM_SALES_DETAILS.struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return enforce_widths(reader.parquet(source), CRM_SALES_DETAILS)


def clean_sales_stream(raw: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """The silver sales rules applied line by line to a stream."""
    return clean_sales(raw, as_of)


def _run(lines: DataFrame, handle: Callable[[DataFrame, str, int], None], checkpoint: str,
         until_caught_up: bool) -> StreamingQuery:
    """Hand each micro-batch to ``handle`` with the stream's lasting id and the batch's number."""
    def batch_arrived(batch: DataFrame, number: int) -> None:
        handle(batch, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), number)

    writer = lines.writeStream.foreachBatch(batch_arrived).option("checkpointLocation", checkpoint)
    if not until_caught_up:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def incremental_sales_load(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str,
                           as_of: _dt.datetime | str, max_files_per_trigger: int | None = None,
                           until_caught_up: bool = True) -> StreamingQuery:
    """Clean arriving order lines and append them to the silver sales table, keeping the rows it has.

    With ``until_caught_up`` the stream processes everything available and
    stops (``availableNow``), which suits scheduled runs; otherwise it keeps
    running and the started query is returned.
    """
    def append(batch: DataFrame, stream: str, number: int) -> None:
        warehouse.append_once(batch, "silver", "crm_sales_details", f"{stream}-{number}",
                              SILVER_BY_NAME["crm_sales_details"])

    lines = clean_sales_stream(read_sales_stream(spark, source, max_files_per_trigger), as_of)
    return _run(lines, append, checkpoint, until_caught_up)


def category_revenue(lines: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Total of repaired sales per product category over clean lines.

    Each line is matched to the stored dimensions exactly as the sales fact
    matches it: once per product row with its product number (the NULL
    category when none) and once per customer row with its customer id.  The
    customer side only contributes its multiplicity, and only the few
    customers with several rows are looked up for it.  Lines are summed per
    product before they meet the products, so a hot product is reduced where
    its lines are read.
    """
    weights = customers_dim.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_w")).where("_w > 1")
    weighted = lines.join(weights, F.col("sls_cust_id") == F.col("customer_id"), "left")
    per_product = weighted.groupBy(join_key("sls_prd_key").alias("_sk")).agg(
        F.sum(F.col("sls_sales").cast("long") * F.coalesce(F.col("_w"), F.lit(1))).alias("_sales"))
    categories = products_dim.select(join_key("product_number").alias("_pk"), "category")
    return (per_product.join(categories, F.col("_sk") == F.col("_pk"), "left")
            .groupBy("category").agg(F.sum("_sales").alias("total_per_category")))


def live_category_revenue(warehouse: Warehouse) -> DataFrame:
    """The totals per category that ``streaming_revenue_by_category`` has stored last."""
    return warehouse.read("gold", "revenue_by_category_live").select("category", "total_per_category")


def streaming_revenue_by_category(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str,
                                  as_of: _dt.datetime | str, max_files_per_trigger: int | None = None,
                                  until_caught_up: bool = True) -> StreamingQuery:
    """Keep the current revenue per category in the warehouse while order lines arrive.

    Lines are matched to the dimensions that the warehouse holds when the
    stream starts.  Each micro-batch adds its totals to the stored ones, which
    carry the number of the last batch in them: a batch that is run again
    changes nothing.  A stream with a new checkpoint starts from zero.
    """
    products, customers = warehouse.read("gold", "dim_products"), warehouse.read("gold", "dim_customers")
    table = ("gold", "revenue_by_category_live")

    def add(batch: DataFrame, stream: str, number: int) -> None:
        totals = category_revenue(batch, products, customers)
        if warehouse.current(*table):
            stored = warehouse.read(*table).where(F.col("stream") == stream)
            if not stored.where(F.col("batch") >= number).isEmpty():
                return
            totals = (totals.unionByName(stored.select(*totals.columns))
                      .groupBy("category").agg(F.sum("total_per_category").alias("total_per_category")))
        warehouse.write(totals.withColumns({"stream": F.lit(stream), "batch": F.lit(number).cast("long")}), *table)

    lines = clean_sales_stream(read_sales_stream(spark, source, max_files_per_trigger), as_of)
    return _run(lines, add, checkpoint, until_caught_up)
