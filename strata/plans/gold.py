"""Gold layer: customer and product dimensions with dense surrogate keys, and the sales fact.

Text keys are joined on their normalised form (upper case, trailing spaces
removed).  Right-hand sides are not de-duplicated, so a key delivered twice
repeats the rows it joins; the fan-out checks exist to report that.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import join_key, prefer_source
from strata.operators import current_rows, lookup_key, with_dense_key, with_stored_key
from strata.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_SALES_COLUMNS

# Lazy dimensions: customers are numbered in buckets of this many consecutive ids, and bucket
# offsets are summed per block of this many ids.
CUSTOMER_KEY_BUCKET = 1 << 14
CUSTOMER_KEY_BLOCK = 1 << 26
# Products are numbered per start date and leading characters of the product
# number; bucket offsets are summed per start date.
PRODUCT_KEY_PREFIX = 8


def customer_join(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean customers left-joined to demographics and then to locations on the customer number.

    Returns the silver customer columns plus ``bdate``, ``gen`` (ERP label),
    ``cntry`` and the resolved ``new_gender`` (CRM label unless 'n/a', else
    the ERP label, else 'n/a').  Both joins use the same normalised key, so the
    second join reuses the first one's partitioning.  Each task holds its share
    of the ERP rows; as compressed files these look small enough to broadcast,
    but a hash table of their text keys is many times larger, in every task.
    """
    c = customers.select("*", join_key("cst_key").alias("_ck"))
    a = demographics.select(join_key("cid").alias("_ak"), "bdate", "gen").hint("shuffle_hash")
    loc = locations.select(join_key("cid").alias("_lk"), "cntry").hint("shuffle_hash")
    joined = (c.join(a, F.col("_ck") == F.col("_ak"), "left")
               .join(loc, F.col("_ck") == F.col("_lk"), "left"))
    return joined.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender",
        "cst_create_date", "bdate", "gen", "cntry",
        prefer_source("cst_gender", "gen").alias("new_gender"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  lazy: bool = False) -> DataFrame:
    """Customer dimension numbered 1..N by customer id (ties by the remaining columns).

    The rows are sorted and stored once for it, whatever the ids look like.
    A ``lazy`` dimension gets the same numbers within the plan that reads it;
    that suits one-off reports over ids that lie close together.
    """
    rows = customer_join(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("new_gender").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("bdate").alias("birthday_date"),
        F.col("cst_create_date").alias("customer_creation_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in DIM_CUSTOMERS_COLUMNS[1:]]
    if not lazy:
        return with_stored_key(rows, "customer_key", order)
    bucket = F.call_function("div", F.col("customer_id"), F.lit(CUSTOMER_KEY_BUCKET))
    block = F.call_function("div", F.col("customer_id"), F.lit(CUSTOMER_KEY_BLOCK))
    return with_dense_key(rows, "customer_key", order, [bucket], outer=[block])


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions left-joined to categories on the category id (before numbering)."""
    p = products.where(current_rows("prd_end_dt")).select("*", join_key("prd_cat_id").alias("_pk"))
    cat = categories.select(join_key("id").alias("_ik"), "cat", "subcat", "maintenance")
    return p.join(cat, F.col("_pk") == F.col("_ik"), "left").drop("_pk", "_ik")


def dim_products(products: DataFrame, categories: DataFrame, lazy: bool = False) -> DataFrame:
    """Product dimension of current versions, numbered by start date then product number.

    See ``dim_customers`` for ``lazy``.
    """
    rows = current_products(products, categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cat_id").alias("product_category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_line").alias("product_line"),
        "maintenance",
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_start_dt").alias("product_start_date"),
    )
    lead = ["product_start_date", "product_number"]
    ties = [c for c in DIM_PRODUCTS_COLUMNS[1:] if c not in lead]
    order = [F.col(c).asc_nulls_first() for c in lead + ties]
    if not lazy:
        return with_stored_key(rows, "product_key", order)
    buckets = [F.substring(F.col("product_number"), 1, PRODUCT_KEY_PREFIX)]
    return with_dense_key(rows, "product_key", order, buckets, outer=[F.col("product_start_date")])


def fact_sales(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """One row per clean order line (and per matching dimension row) with surrogate keys."""
    lines = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        "sls_cust_id", join_key("sls_prd_key").alias("_sk"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    with_customer = lookup_key(lines, customers_dim, F.col("sls_cust_id"), F.col("customer_id"), "customer_key", hashed=True)
    with_product = lookup_key(with_customer, products_dim, F.col("_sk"), join_key("product_number"),
                              "product_key")
    return with_product.select(*FACT_SALES_COLUMNS)


class Gold:
    """The star schema: two dimensions and the fact.

    Each part is a DataFrame, or a function that builds it; a builder runs
    the first time its part is used, so a report over one dimension never
    constructs the other parts.
    """

    def __init__(self, dim_customers: DataFrame | Callable[[], DataFrame],
                 dim_products: DataFrame | Callable[[], DataFrame],
                 fact_sales: DataFrame | Callable[[], DataFrame]):
        self._parts = {"dim_customers": dim_customers, "dim_products": dim_products, "fact_sales": fact_sales}

    def _part(self, name: str) -> DataFrame:
        part = self._parts[name]
        if not isinstance(part, DataFrame):
            part = self._parts[name] = part()
        return part

    @property
    def dim_customers(self) -> DataFrame:
        return self._part("dim_customers")

    @property
    def dim_products(self) -> DataFrame:
        return self._part("dim_products")

    @property
    def fact_sales(self) -> DataFrame:
        return self._part("fact_sales")


def build_gold(silver: Mapping[str, DataFrame] | Callable[[str], DataFrame]) -> Gold:
    """The star schema over the six silver tables, given by source name.

    ``silver`` is a mapping or a function of the source name; with a function
    a silver table is only built when a part of the schema needs it.
    """
    table = silver if callable(silver) else silver.__getitem__
    gold: Gold

    def customers() -> DataFrame:
        return dim_customers(table("crm_cust_info"), table("erp_cust_az12"), table("erp_loc_a101"), lazy=True)

    def products() -> DataFrame:
        return dim_products(table("crm_prd_info"), table("erp_px_cat_g1v2"), lazy=True)

    def fact() -> DataFrame:
        return fact_sales(table("crm_sales_details"), gold.dim_customers, gold.dim_products)

    gold = Gold(customers, products, fact)
    return gold
