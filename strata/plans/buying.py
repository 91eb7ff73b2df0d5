"""How products and customers do: profit, baskets and retention, from the clean order lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import join_key, months_between_calendar, timestamp_literal
from strata.operators import as_of_join, close_ranges, lookup_key, merge_keeping_keys, pair_counts, with_stored_key
from strata.plans.silver import clean_customers, clean_records
from strata.session import materialize
from strata.sources import Warehouse


def profit_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and profit per product number, each line costed with the product version in force on its order date.

    A line's cost is unknown without an order date, a quantity or such a
    version; ``uncosted_lines`` counts these lines, and the profit leaves them
    out.  Lines are summed up per product and day before they meet the
    versions, so a product with a large share of all lines is no burden.
    """
    daily = sales.groupBy(join_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("units"), F.count(F.lit(1)).alias("lines"),
        F.count("sls_quantity").alias("counted"),
        F.sum(F.when(F.col("sls_quantity").isNotNull(), F.col("sls_sales"))).alias("paired_sales"),
        F.sum(F.when(F.col("sls_sales").isNotNull(), F.col("sls_quantity"))).alias("paired_units"))
    versions = products.select(join_key("prd_key").alias("product_number"), F.col("prd_start_dt").alias("start"), F.col("prd_cost").alias("cost"))
    costed = as_of_join(daily, "day", versions, "start", "product_number", [F.col("cost").desc_nulls_last()])
    return costed.groupBy("product_number").agg(
        F.sum("sales").alias("total_sales"), F.sum(F.col("units") * F.col("cost")).alias("total_cost"),
        F.sum(F.col("paired_sales") - F.col("paired_units") * F.col("cost")).alias("total_profit"),
        F.sum(F.col("lines") - F.when(F.col("cost").isNotNull(), F.col("counted")).otherwise(0)).alias("uncosted_lines"))


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every two known products that share an order: in how many orders, and how much more often than by chance.

    ``lift`` is 1 for products that meet as often as if orders were filled at
    random.  Orders are narrowed to their distinct products and stored once,
    since the pairs, the products' own counts and the number of orders all
    come from them.  Products are numbered in the order of their names, so
    that the many pairs are pairs of numbers; the names return at the end, when
    tasks stream the pairs past their share of the products.
    """
    known = with_stored_key(products.select(join_key("prd_key").alias("product")).where("product IS NOT NULL").distinct(), "number", [F.col("product")])
    lines = (sales.where(F.col("sls_ord_num").isNotNull()).select(F.col("sls_ord_num").alias("order"), join_key("sls_prd_key").alias("product"))
             .join(known, "product").select("order", "number"))
    # Dealt over all shuffle partitions, a task sorts its share of the lines and keeps the first of each order and product.
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = F.lag("number").over(Window.partitionBy("order").orderBy("number"))
    baskets = materialize(lines.repartition(tasks, "order").withColumn("before", before).where("before IS NULL OR before <> number")
                          .select("order", "number", F.col("before").isNull().alias("opens_order")), "baskets")
    total = baskets.agg(F.count_if("opens_order")).scalar().cast("double")
    orders = baskets.groupBy("number").agg(F.count(F.lit(1)).alias("orders")).join(known, "number")
    named = lambda side: orders.select(F.col("number").alias(f"item_{side}"), F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")).hint("shuffle_hash")
    return (pair_counts(baskets, "order", "number").join(named("a"), "item_a").join(named("b"), "item_b")
            .select("product_a", "product_b", F.col("groups_together").alias("orders_together"), "orders_a", "orders_b",
                    (F.col("groups_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def customer_retention(sales: DataFrame, customers: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Of the known customers who first ordered in a month, how many ordered in that and each later month.

    Lines without an order date, or with one after ``as_of``, do not count.
    Each task holds its share of the known customers in a hash table and
    streams the lines past it; a customer's orders shrink to one row per month
    before they are compared.
    """
    day = F.col("sls_order_dt")
    active = (sales.where(day <= timestamp_literal(as_of).cast("date"))
              .select(F.col("sls_cust_id").alias("cst_id"), F.trunc(day, "month").alias("month")).distinct()
              .join(customers.select("cst_id").hint("shuffle_hash"), "cst_id", "left_semi"))
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("cst_id")))
    counted = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    # Everybody in a cohort ordered in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", months_between_calendar("cohort_month", "month").alias("months_since"), "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def merge_customers(warehouse: Warehouse, delivery: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Merge raw customer records into ``gold.customers`` and return that table.

    The first delivery numbers its customers by id.  Later ones keep every
    known ``customer_key``, so facts stored earlier stay valid, update customers
    that they have a newer record of, and give new customers the next numbers.
    An undated record is oldest.  A delivery with nothing new leaves the
    stored table as it is, so one that was interrupted can be merged again.
    """
    delivered = clean_customers(delivery, as_of).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"), F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_create_date").alias("customer_creation_date"))
    if warehouse.current("gold", "customers") is None:
        merged = with_stored_key(delivered, "customer_key", [F.col("customer_id")])
    else:
        date = F.col("customer_creation_date")
        newer = F.coalesce(date > F.col("stored.customer_creation_date"), date.isNotNull())
        merged = merge_keeping_keys(warehouse.read("gold", "customers"), delivered, "customer_key", "customer_id", newer)
    if merged is not None:
        warehouse.write(merged, "gold", "customers")
    return warehouse.read("gold", "customers")


def load_order_lines(warehouse: Warehouse, lines: DataFrame, delivery: str) -> DataFrame:
    """Add clean order lines to the stored ``gold.order_lines`` with the keys of ``gold.customers``, and return all lines.

    Stored lines that wait for their customer get the key once the customer
    has arrived; keys that are stored never change.  ``delivery`` names the
    delivery, and is part of a folder name.  One that is stored already changes
    nothing, so an interrupted load can be repeated.  Loads run one at a time.

    Each load adds one part, which becomes visible as a whole: the new lines,
    and those that waited before.  Waiting lines count only in the newest part,
    so nothing stored is rewritten, however large the fact has grown.
    """
    layer, table = "gold", "order_lines"
    new, last = lines.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_cust_id").alias("customer_id"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"), F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price")), 0
    if warehouse.current(layer, table) is not None:
        stored = warehouse.read(layer, table)
        last = stored.agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]
        new = new.unionByName(stored.where(F.col("waiting") & (F.col("load") == last)).select(new.columns))
    keyed = lookup_key(new, warehouse.read("gold", "customers"), F.col("customer_id"), F.col("customer_id"), "customer_key")
    waiting = F.col("customer_key").isNull() & F.col("customer_id").isNotNull()
    warehouse.append_once(keyed.withColumn("waiting", waiting).withColumn("load", F.lit(last + 1)), layer, table, delivery)
    return order_lines(warehouse)


def order_lines(warehouse: Warehouse) -> DataFrame:
    """All order lines that ``load_order_lines`` has stored, each once."""
    stored = warehouse.read("gold", "order_lines")
    last = stored.agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]
    return stored.where(~F.col("waiting") | (F.col("load") == last)).select(
        "order_number", "customer_key", "customer_id", "product_number", "order_date", "shipping_date", "due_date", "sales", "quantity", "price")


def customer_history(records: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Every version of each customer's record, with the days from ``valid_from`` to ``valid_to`` on which it was in force.

    The record date begins a version, and a missing one is the oldest.  Of
    records with the same customer and date the first in column order is
    taken, so a record that is delivered twice changes nothing.
    """
    parts = ["cst_id", "cst_create_date"]
    order = [F.col(c).asc_nulls_first() for c in records.columns if c not in parts]
    versions = (records.where(F.col("cst_id").isNotNull())
                .withColumn("_place", F.row_number().over(Window.partitionBy(*parts).orderBy(*order))).where("_place = 1").drop("_place"))
    return close_ranges(clean_records(versions, as_of), "cst_id", "cst_create_date", "valid_to").select(
        F.col("cst_id").alias("customer_id"), F.col("cst_create_date").alias("valid_from"), "valid_to",
        F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"), F.col("cst_gender").alias("gender"))
