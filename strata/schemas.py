"""Declared schemas of the six source extracts and of the warehouse layers.

Each extract binds its fields by position to a fixed list of typed columns.
String columns carry a declared maximum width; a longer value is rejected
rather than truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    width: int | None = None  # maximum characters for strings, None otherwise


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in self.columns)


def _s(name: str, width: int = 50) -> ColumnSpec:
    return ColumnSpec(name, T.StringType(), width)


_LONG, _INT, _DATE = T.LongType(), T.IntegerType(), T.DateType()

CRM_CUST_INFO = TableSpec("crm_cust_info", (
    ColumnSpec("cst_id", _LONG),
    _s("cst_key"),
    _s("cst_firstname"),
    _s("cst_lastname"),
    _s("cst_marital_status"),
    _s("cst_gender", 40),
    ColumnSpec("cst_create_date", _DATE),
))

CRM_PRD_INFO = TableSpec("crm_prd_info", (
    ColumnSpec("prd_id", _LONG),
    _s("prd_key"),
    _s("prd_nm"),
    ColumnSpec("prd_cost", _INT),
    _s("prd_line", 10),
    ColumnSpec("prd_start_dt", _DATE),
    ColumnSpec("prd_end_dt", _DATE),
))

CRM_SALES_DETAILS = TableSpec("crm_sales_details", (
    _s("sls_ord_num"),
    _s("sls_prd_key"),
    ColumnSpec("sls_cust_id", _LONG),
    ColumnSpec("sls_order_dt", _INT),
    ColumnSpec("sls_ship_dt", _INT),
    ColumnSpec("sls_due_dt", _INT),
    ColumnSpec("sls_sales", _INT),
    ColumnSpec("sls_quantity", _INT),
    ColumnSpec("sls_price", _INT),
))

ERP_CUST_AZ12 = TableSpec("erp_cust_az12", (
    _s("cid"),
    ColumnSpec("bdate", _DATE),
    _s("gen", 20),
))

ERP_LOC_A101 = TableSpec("erp_loc_a101", (
    _s("cid"),
    _s("cntry"),
))

ERP_PX_CAT_G1V2 = TableSpec("erp_px_cat_g1v2", (
    _s("id"),
    _s("cat"),
    _s("subcat"),
    _s("maintenance"),
))

# Load order of the source extracts: CRM first, then ERP.
SOURCES: tuple[TableSpec, ...] = (
    CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2,
)
SOURCE_BY_NAME = {t.name: t for t in SOURCES}

# Silver tables: same names; product versions gain prd_cat_id and wider lines,
# order-line dates become dates, and every table gains a load timestamp.
SILVER: tuple[TableSpec, ...] = (
    TableSpec("crm_cust_info", CRM_CUST_INFO.columns + (ColumnSpec("dwh_create_date", T.TimestampNTZType()),)),
    TableSpec("crm_prd_info", (
        ColumnSpec("prd_id", _LONG), _s("prd_cat_id"), _s("prd_key"), _s("prd_nm"),
        ColumnSpec("prd_cost", _INT), _s("prd_line"), ColumnSpec("prd_start_dt", _DATE),
        ColumnSpec("prd_end_dt", _DATE), ColumnSpec("dwh_create_date", T.TimestampNTZType()),
    )),
    TableSpec("crm_sales_details", (
        _s("sls_ord_num"), _s("sls_prd_key"), ColumnSpec("sls_cust_id", _LONG),
        ColumnSpec("sls_order_dt", _DATE), ColumnSpec("sls_ship_dt", _DATE), ColumnSpec("sls_due_dt", _DATE),
        ColumnSpec("sls_sales", _INT), ColumnSpec("sls_quantity", _INT), ColumnSpec("sls_price", _INT),
        ColumnSpec("dwh_create_date", T.TimestampNTZType()),
    )),
    TableSpec("erp_cust_az12", ERP_CUST_AZ12.columns + (ColumnSpec("dwh_create_date", T.TimestampNTZType()),)),
    TableSpec("erp_loc_a101", ERP_LOC_A101.columns + (ColumnSpec("dwh_create_date", T.TimestampNTZType()),)),
    TableSpec("erp_px_cat_g1v2", ERP_PX_CAT_G1V2.columns + (ColumnSpec("dwh_create_date", T.TimestampNTZType()),)),
)
SILVER_BY_NAME = {t.name: t for t in SILVER}

DIM_CUSTOMERS_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "gender", "marital_status", "birthday_date", "customer_creation_date",
)
DIM_PRODUCTS_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "product_category_id",
    "category", "subcategory", "product_line", "maintenance", "product_cost", "product_start_date",
)
FACT_SALES_COLUMNS = (
    "order_number", "customer_key", "product_key", "order_date", "shipping_date", "due_date",
    "sales", "quantity", "price",
)
# What each column of the published tables holds; readers see it as the column's comment.
GOLD_DESCRIPTIONS = {
    "dim_customers": dict(zip(DIM_CUSTOMERS_COLUMNS, (
        "Number of the customer row that facts refer to, 1 to N without gaps",
        "Customer id in the CRM system",
        "Customer number, which links the CRM and ERP records",
        "First name without surrounding spaces",
        "Last name without surrounding spaces",
        "Country of residence; n/a if the ERP system has it blank, NULL if it has no record",
        "Female, Male or n/a; taken from the CRM system where it knows it, else from the ERP system",
        "Married, Single or n/a",
        "Date of birth; NULL if missing or in the future",
        "Date of the newest CRM record of the customer"))),
    "dim_products": dict(zip(DIM_PRODUCTS_COLUMNS, (
        "Number of the product row that facts refer to, 1 to N without gaps",
        "Id of the current product version in the CRM system",
        "Product number, as order lines name it",
        "Product name",
        "Category id, which links the product to its category",
        "Main category, such as Bikes",
        "Part of the category",
        "Mountain, Road, Touring, Other Sales or n/a",
        "Whether products of the subcategory need maintenance",
        "Cost of one unit in whole currency units; 0 if unknown",
        "First day on which the current version is valid"))),
    "fact_sales": dict(zip(FACT_SALES_COLUMNS, (
        "Order that the line belongs to",
        "Customer who ordered, as in dim_customers; NULL if unknown",
        "Product ordered, as in dim_products; NULL if it is not a current product",
        "Day of the order; NULL if the source has no valid date",
        "Day of the shipment; NULL if the source has no valid date",
        "Day by which payment is due; NULL if the source has no valid date",
        "Amount of the line in whole currency units, recomputed where the source's is wrong",
        "Units ordered",
        "Price of one unit in whole currency units, derived from the amount where it is missing"))),
}
GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")
LAYERS = ("bronze", "silver", "gold")
