"""Exploratory reports over the gold star schema.

Reports that join the fact to a dimension first aggregate the fact by the
dimension's surrogate key and only then join the (much smaller) aggregate to
the dimension.  Because surrogate keys are unique, this gives exactly the rows
of "join, then group", while the shuffle carries partial aggregates instead of
order lines and a product or customer with a huge share of the lines collapses
to one row before it moves.

Lines whose key matched no dimension row form one NULL group, which takes part
in every breakdown and ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import (
    concat_nullsafe, full_years, int_div, int_to_date, months_between_calendar, repair_amount, timestamp_literal, truncated_mean,
    years_between,
)
from strata.operators import lower_count_rank, top_ranked
from strata.plans.gold import Gold
from strata.session import materialize


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def breakdown(df: DataFrame, by: str, measure: Column, name: str) -> DataFrame:
    """Group ``df`` by ``by`` (NULL is a group) and sort by the measure, largest first."""
    return df.groupBy(by).agg(measure.alias(name)).orderBy(_desc(name))


def _full_name() -> Column:
    return concat_nullsafe("first_name", F.lit(" "), "last_name").alias("full_name")


def _per_customer(gold: Gold, *aggs: Column) -> DataFrame:
    """Fact aggregated per customer key, then joined to the customer's name."""
    per_key = gold.fact_sales.groupBy("customer_key").agg(*aggs)
    names = gold.dim_customers.select("customer_key", "first_name", "last_name")
    return (per_key.join(names, "customer_key", "left")
                   .select("customer_key", _full_name(), *[c for c in per_key.columns if c != "customer_key"]))


def _per_product(gold: Gold, *aggs: Column) -> DataFrame:
    """Fact aggregated per product key, then joined to the product's name."""
    per_key = gold.fact_sales.groupBy("product_key").agg(*aggs)
    names = gold.dim_products.select("product_key", "product_name")
    return (per_key.join(names, "product_key", "left")
                   .select("product_key", "product_name", *[c for c in per_key.columns if c != "product_key"]))


# -- first look -------------------------------------------------------------

def sample_customers(gold: Gold, n: int = 3) -> DataFrame:
    """``n`` rows of the customer dimension (the lowest keys)."""
    return gold.dim_customers.orderBy("customer_key").limit(n)


def distinct_countries(gold: Gold) -> DataFrame:
    """Distinct customer countries; NULL (no location row) is separate from 'n/a'."""
    return gold.dim_customers.select("country").distinct()


def product_hierarchy(gold: Gold) -> DataFrame:
    """Distinct category, subcategory and product name of current products, sorted (NULL first)."""
    cols = ["category", "subcategory", "product_name"]
    return (gold.dim_products.select(*cols).distinct()
            .orderBy(*[F.col(c).asc_nulls_first() for c in cols]))


def order_date_range(gold: Gold) -> DataFrame:
    """First and last order date and the number of calendar-year boundaries between them."""
    bounds = gold.fact_sales.agg(F.min("order_date").alias("earliest_date"),
                                 F.max("order_date").alias("latest_date"))
    return bounds.select("earliest_date", "latest_date",
                         years_between("earliest_date", "latest_date").alias("years_gap"))


# -- headline figures -------------------------------------------------------

def _sketch_count(c: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def distinct_keys(df: DataFrame, key: str) -> Column:
    """The number of distinct values of a surrogate key, as a scalar subquery.

    Keys are dense, so each task marks those it sees in bitmaps and only the
    bitmaps are merged: one bit for a key, however often it occurs.
    """
    marked = df.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(key)).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("_keys"))
    return marked.agg(F.coalesce(F.sum("_keys"), F.lit(0))).scalar()


def distinct_orders(df: DataFrame) -> Column:
    """The number of distinct order numbers, as a scalar subquery that needs no other column and so none of the fact's joins."""
    return df.select("order_number").distinct().agg(F.count("order_number")).scalar()


def kpi_summary(gold: Gold, approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """One row of headline figures.

    Orders and customers who bought are counted on their own, so the large
    aggregate holds no distinct values, only one running total per task.
    ``avg_price`` is the truncated mean of the sales amounts.  With
    ``approximate`` the two distinct counts come from HyperLogLog sketches
    with 2**lg_k buckets (relative standard error about 1.04 / sqrt(2**lg_k),
    0.8% for the default): each task builds a fixed-size sketch and only the
    sketches are merged, so the distinct values are never shuffled.
    """
    if approximate:
        counts = [_sketch_count("order_number", lg_k).alias("total_orders"),
                  _sketch_count("customer_key", lg_k).alias("total_placeorder_customers")]
    else:
        counts = []
    fact = gold.fact_sales.agg(
        F.sum("sales").alias("total_sales"),
        truncated_mean("sales").alias("avg_price"),
        F.sum("quantity").alias("total_quantity"),
        *counts,
    )
    n_products = gold.dim_products.agg(F.count("product_name")).scalar()
    n_customers = gold.dim_customers.agg(F.count(F.lit(1))).scalar()
    return fact.select(
        "total_sales", "avg_price", "total_quantity",
        "total_orders" if approximate else distinct_orders(gold.fact_sales).alias("total_orders"),
        n_products.alias("total_products"), n_customers.alias("total_customers"),
        "total_placeorder_customers" if approximate else distinct_keys(gold.fact_sales, "customer_key").alias("total_placeorder_customers"),
    )


# Report names of the headline measures, in report order.
KPI_MEASURES = ("Total Sales", "Average_Sales", "Total_Quantities", "Total_Products",
                "Total_Customers", "Total_Customer2")


def kpi_report(gold: Gold) -> DataFrame:
    """Headline measures as (measure_name, measure_value) rows, from one pass over the fact."""
    fact = gold.fact_sales.agg(
        F.sum("sales").alias("m0"),
        int_div(F.sum("sales"), F.count("sales")).alias("m1"),
        F.sum("quantity").alias("m2"),
        F.count("customer_key").alias("m5"),
    )
    n_products = gold.dim_products.agg(_dimension_rows()).scalar()
    n_customers = gold.dim_customers.agg(_dimension_rows()).scalar()
    wide = fact.select("m0", "m1", "m2", n_products.alias("m3"), n_customers.alias("m4"), "m5")
    pairs = F.array(*[F.struct(F.lit(name).alias("measure_name"),
                               F.col(f"m{i}").cast("long").alias("measure_value"))
                      for i, name in enumerate(KPI_MEASURES)])
    return wide.select(F.inline(pairs))


# -- breakdowns -------------------------------------------------------------

def _dimension_rows() -> Column:
    """Rows with a surrogate key.  Keys are never NULL, so every dimension row
    counts, and the plan never needs to number the rows."""
    return F.count(F.lit(1))


def customers_by_country(gold: Gold) -> DataFrame:
    return breakdown(gold.dim_customers, "country", _dimension_rows(), "total_customers")


def customers_by_gender(gold: Gold) -> DataFrame:
    return breakdown(gold.dim_customers, "gender", _dimension_rows(), "total_customers")


def products_by_category(gold: Gold) -> DataFrame:
    return breakdown(gold.dim_products, "category", _dimension_rows(), "total_products")


def avg_cost_by_category(gold: Gold) -> DataFrame:
    """Truncated mean cost per category (defaulted costs count as 0)."""
    return breakdown(gold.dim_products, "category", truncated_mean("product_cost"),
                     "averagecost_per_category")


def revenue_by_category(gold: Gold) -> DataFrame:
    """Total sales per product category, highest first; unmatched lines form the NULL group."""
    per_product = gold.fact_sales.groupBy("product_key").agg(F.sum("sales").alias("_rev"))
    categories = gold.dim_products.select("product_key", "category")
    joined = per_product.join(categories, "product_key", "left")
    return breakdown(joined, "category", F.sum("_rev"), "total_per_category")


def revenue_by_product_line(gold: Gold) -> DataFrame:
    """Sales and units per product line and category, highest sales first.

    Lines without a product form the group where both are NULL.
    """
    per_product = gold.fact_sales.groupBy("product_key").agg(F.sum("sales").alias("_rev"), F.sum("quantity").alias("_units"))
    lines = gold.dim_products.select("product_key", "product_line", "category")
    return (per_product.join(lines, "product_key", "left").groupBy("product_line", "category")
            .agg(F.sum("_rev").alias("total_sales"), F.sum("_units").alias("total_quantity")).orderBy(_desc("total_sales")))


# Levels of the subtotals, by how many of the grouping columns they leave out.
SUBTOTAL_LEVELS = ("product", "subcategory", "category", "total")


def revenue_subtotals(gold: Gold) -> DataFrame:
    """Sales, units and distinct orders per product, subcategory and category and in total, in one report.

    ``level`` names what a row sums up; the columns that it does not group by
    are NULL.  An order with several products counts once in each subtotal.

    The lines of an order are sorted by product group, and the first line of
    each group stands for the order there.  So every level's orders are added
    up like units, from one row per product, and no line is repeated per level.
    """
    by = ["category", "subcategory", "product_number"]
    products = gold.dim_products.select("product_key", *by)
    lines = gold.fact_sales.select("product_key", "order_number", "sales", "quantity").join(products, "product_key", "left")
    # Lines without an order stand for none, and are spread out.
    lines = lines.withColumn("_apart", F.when(F.col("order_number").isNull(), F.xxhash64("product_key", "sales", "quantity")))
    firsts = [f"_first_{level}" for level in SUBTOTAL_LEVELS]
    for left_out, first in reversed([*enumerate(firsts)]):
        within = len(by) - left_out
        place = F.row_number().over(Window.partitionBy("order_number", "_apart", *by[:within]).orderBy(*by[within:], "sales"))
        lines = lines.withColumn(first, F.when(F.col("order_number").isNotNull() & (place == 1), 1).otherwise(0))
    per_product = lines.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("sales", "quantity", *firsts)])
    summed = per_product.rollup(*by).agg(
        F.bit_count(F.grouping_id()).alias("_left_out"), F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
        F.array(*map(F.sum, firsts)).alias("_orders"))
    level = F.get(F.array(*map(F.lit, SUBTOTAL_LEVELS)), F.col("_left_out"))
    return summed.select(level.alias("level"), *by, "total_sales", "total_quantity", F.get("_orders", F.col("_left_out")).alias("total_orders"))


def revenue_by_customer(gold: Gold) -> DataFrame:
    """Total sales per customer with the full name, highest first."""
    return (_per_customer(gold, F.sum("sales").alias("totalrevenue_per_customer"))
            .orderBy(_desc("totalrevenue_per_customer")))


def items_by_country(gold: Gold) -> DataFrame:
    """Units sold per customer country, highest first."""
    per_customer = gold.fact_sales.groupBy("customer_key").agg(F.sum("quantity").alias("_qty"))
    countries = gold.dim_customers.select("customer_key", "country")
    joined = per_customer.join(countries, "customer_key", "left")
    return breakdown(joined, "country", F.sum("_qty"), "totalitems_per_country")


# -- rankings ---------------------------------------------------------------

def top_products(gold: Gold, n: int = 5) -> DataFrame:
    """Products with revenue rank at most ``n`` (descending, ties included)."""
    groups = _per_product(gold, F.sum("sales").alias("totalrevenue_per_product"))
    return top_ranked(groups, "totalrevenue_per_product", n, "Ranking")


def bottom_products(gold: Gold, n: int = 5) -> DataFrame:
    """Sold products with revenue rank at most ``n`` ascending (NULL revenue first, ties included)."""
    groups = _per_product(gold, F.sum("sales").alias("totalrevenue_per_product"))
    return top_ranked(groups, "totalrevenue_per_product", n, "Ranking", ascending=True)


def top_customers(gold: Gold, n: int = 5) -> DataFrame:
    """Customers with revenue rank at most ``n`` (descending, ties included)."""
    groups = _per_customer(gold, F.sum("sales").alias("totalrevenue_per_product"))
    return top_ranked(groups, "totalrevenue_per_product", n, "ranking")


def single_order_customers(gold: Gold, n: int = 3) -> DataFrame:
    """``n`` customers with exactly one distinct order, with their ascending revenue rank among all buyers.

    The rank is taken over every customer group before filtering.  The
    returned customers are those with the lowest revenue (then key), and
    their ranks are found by counting lower revenues across all groups, so no
    global sort of the customers is needed.  The per-customer totals are read
    twice (to choose the customers and to rank them), so they are written
    once to the shared checkpoint folder instead of aggregating the fact
    twice.
    """
    per_key = materialize(gold.fact_sales.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("totalorder_per_customer"),
        F.sum("sales").alias("_revenue")), "customer-totals")
    chosen = (per_key.where(F.col("totalorder_per_customer") == 1)
              .orderBy(F.col("_revenue").asc_nulls_first(), F.col("customer_key").asc_nulls_first())
              .limit(n))
    ranked = lower_count_rank(chosen, per_key, "_revenue", "ranking")
    names = gold.dim_customers.select("customer_key", "first_name", "last_name")
    return (ranked.join(names, "customer_key", "left")
            .select("customer_key", _full_name(), "totalorder_per_customer", "ranking")
            .orderBy("ranking", F.col("customer_key").asc_nulls_first()))


# -- change over time -------------------------------------------------------

def sales_over_time(gold: Gold) -> DataFrame:
    """Revenue, distinct customers and units per order month, oldest first.

    Lines without a valid order date form one NULL month, listed first.  The
    month is the first day of the order date's calendar month.  Months are
    few, so the grouping is a partial aggregate; the distinct customers are
    counted per month from a partial de-duplication of (month, customer).
    """
    monthly = gold.fact_sales.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("sales").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"))
    return monthly.orderBy(F.col("order_month").asc_nulls_first())


# -- customer summary -------------------------------------------------------

# A customer buying over at least this many months is established; an
# established customer spending more than VIP_SALES is a VIP.
ESTABLISHED_MONTHS = 12
VIP_SALES = 5000


def customer_report(gold: Gold, as_of: str, established_months: int = ESTABLISHED_MONTHS,
                    vip_sales: int = VIP_SALES) -> DataFrame:
    """One row per customer who bought: orders, revenue, units, products, timing and a segment.

    ``age`` is in full years at ``as_of``; month counts are calendar
    boundaries crossed.  Order dates after ``as_of`` are mistakes: their lines
    count in every total but not in the date measures.  ``lifespan_months``
    runs from the first to the last order, ``recency_months`` from the last
    order to ``as_of``.  Averages are truncated; the monthly spend of a customer active within one month is
    the total.  Segment: 'VIP' when established (lifespan of at least
    ``established_months``) and revenue above ``vip_sales``, 'Regular' when
    established otherwise, else 'New'.  The fact is aggregated per customer
    key before the join to the dimension.
    """
    today = timestamp_literal(as_of).cast("date")
    dated = F.when(F.col("order_date") <= today, F.col("order_date"))
    per_key = gold.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("product_key").alias("total_products"),
        F.min(dated).alias("_first"),
        F.max(dated).alias("last_order_date"))
    customers = gold.dim_customers.select("customer_key", "customer_number", "first_name", "last_name",
                                          "birthday_date")
    lifespan = months_between_calendar("_first", "last_order_date")
    established = F.coalesce(lifespan >= established_months, F.lit(False))
    segment = (F.when(established & F.coalesce(F.col("total_sales") > vip_sales, F.lit(False)), F.lit("VIP"))
               .when(established, F.lit("Regular")).otherwise(F.lit("New")))
    return per_key.join(customers, "customer_key", "left").select(
        "customer_key", "customer_number", _full_name(),
        full_years("birthday_date", today).alias("age"),
        segment.alias("segment"),
        "total_orders", "total_sales", "total_quantity", "total_products", "last_order_date",
        lifespan.alias("lifespan_months"),
        months_between_calendar("last_order_date", today).alias("recency_months"),
        int_div("total_sales", "total_orders").alias("avg_order_value"),
        F.when(lifespan == 0, F.col("total_sales"))
         .otherwise(int_div("total_sales", lifespan)).cast("long").alias("avg_monthly_spend"),
    )


# -- product summary --------------------------------------------------------

def product_report(gold: Gold, as_of: str) -> DataFrame:
    """One row per current product, sold or not: orders, customers, units, revenue and first and last sale.

    Totals are 0 for products that never sold.  Order dates after ``as_of``
    are mistakes: their lines count in every total but not in the first and
    last sale.  The fact is first summed up per product and order, and its
    distinct pairs of product and customer are counted on their own, so a
    product with a large share of all lines is spread over many tasks.
    """
    sold = gold.fact_sales.where(F.col("product_key").isNotNull())
    day = F.when(F.col("order_date") <= timestamp_literal(as_of).cast("date"), F.col("order_date"))
    per_order = sold.groupBy("product_key", "order_number").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales"), F.min(day).alias("first"), F.max(day).alias("last"))
    totals = per_order.groupBy("product_key").agg(
        F.count("order_number").alias("total_orders"), F.sum("quantity").alias("total_quantity"), F.sum("sales").alias("total_sales"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"))
    customers = (sold.where(F.col("customer_key").isNotNull()).select("product_key", "customer_key").distinct()
                 .groupBy("product_key").agg(F.count(F.lit(1)).alias("total_customers")))
    known = gold.dim_products.select("product_key", "product_number", "product_name", "category", "subcategory", "product_line", "product_cost")
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("total_orders", "total_customers", "total_quantity", "total_sales")]
    return known.join(totals, "product_key", "left").join(customers, "product_key", "left").select(
        *known.columns, *counts, int_div("total_sales", "total_orders").alias("avg_order_revenue"), "first_order_date", "last_order_date")


# -- from the source's amounts to the reports' ------------------------------

def revenue_reconciliation(order_lines: DataFrame, gold: Gold) -> DataFrame:
    """Per order month, how the amounts in the raw ``order_lines`` become the revenue of the reports.

    The source's own amounts, what repairing them changes, and what lines
    add that match several rows of a dimension lead to the fact's revenue.
    Missing amounts count as 0, and lines without a valid order date are one
    NULL month.
    """
    month = F.trunc(int_to_date("sls_order_dt"), "month").alias("order_month")
    repaired = repair_amount("sls_sales", "sls_quantity", "sls_price")
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0))
    source = order_lines.groupBy(month).agg(F.count(F.lit(1)).alias("source_lines"), total("sls_sales").alias("source_sales"),
                                            total(repaired).cast("long").alias("repaired"))
    fact = gold.fact_sales.groupBy(F.trunc("order_date", "month").alias("fact_month")).agg(
        F.count(F.lit(1)).alias("fact_lines"), total("sales").alias("fact_sales"))
    # Every line is in the fact at least once, so both have the same months.
    return source.join(fact, F.col("order_month").eqNullSafe(F.col("fact_month"))).select(
        "order_month", "source_lines", "source_sales", (F.col("repaired") - F.col("source_sales")).alias("repair_change"),
        (F.col("fact_lines") - F.col("source_lines")).alias("repeated_lines"), (F.col("fact_sales") - F.col("repaired")).alias("repeated_sales"),
        "fact_lines", "fact_sales")
