"""Source extracts bound by position to a declared schema.

Nothing is inferred: fields bind to the declared columns in order, values are
converted to the declared types (ANSI casts, so a value that does not fit
raises), and a string longer than its declared width raises rather than being
truncated.  Padding, case, repeats and NULLs are kept exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import TableSpec
from strata.session import folder_exists

# Where the source systems put their text files, below the folder of the extracts.
DELIVERED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _guarded(source: str, table: str, name: str, width: int | None) -> str:
    """SQL text of a column that raises when its value is wider than ``width`` characters."""
    if not width:
        return source
    message = f"{table}.{name}: value longer than {width} characters: "
    return (f"CASE WHEN length({source}) > {width} "
            f"THEN CAST(raise_error(concat('{message}', {source})) AS STRING) ELSE {source} END")


def enforce_widths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail (when the data is read) on any string wider than its declared width."""
    return df.selectExpr(*[f"{_guarded(_quoted(c.name), spec.name, c.name, c.width)} AS {_quoted(c.name)}"
                           for c in spec.columns])


def conform(df: DataFrame, spec: TableSpec, by_position: bool = True) -> DataFrame:
    """Bind ``df`` to ``spec``: names, order and types, then the width guard, in one projection.

    With ``by_position`` the i-th input column becomes the i-th declared column
    whatever its name; otherwise columns are taken by name.  Casts are ANSI
    casts, so a value that does not fit its declared type raises.
    """
    if by_position:
        if len(df.columns) != len(spec.columns):
            raise ValueError(
                f"{spec.name}: expected {len(spec.columns)} fields, found {len(df.columns)}: {df.columns}")
        sources = df.columns
    else:
        sources = spec.names
    exprs = []
    for src, c in zip(sources, spec.columns):
        typed = f"CAST({_quoted(src)} AS {c.dtype.simpleString()})"
        exprs.append(f"{_guarded(typed, spec.name, c.name, c.width)} AS {_quoted(c.name)}")
    return df.selectExpr(*exprs)


def extract_file(spark: SparkSession, source_dir: str, spec: TableSpec, fmt: str = "parquet") -> str:
    """Path of one extract: ``{name}.{fmt}``, or for text the file as its source system delivers it."""
    folder = source_dir.rstrip("/")
    path = f"{folder}/{spec.name}.{fmt}"
    delivered = f"{folder}/{DELIVERED_FILES.get(spec.name)}"
    return delivered if fmt == "csv" and not folder_exists(spark, path) and folder_exists(spark, delivered) else path


def read_extract(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """Read one extract (Parquet, or comma-separated text with a header line).

    The header of a text extract is skipped and fields bind by position; empty
    fields read as NULL, and surrounding spaces and quote marks are kept as
    part of the value.  A malformed field fails the read.
    """
    if fmt == "csv":
        raw = (spark.read.schema(spec.struct)
               .options(header=True, enforceSchema=True, mode="FAILFAST", dateFormat="yyyy-MM-dd", quote="",
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
               .csv(path))
        return enforce_widths(raw, spec)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), spec, by_position=True)
    raise ValueError(f"unsupported extract format: {fmt}")


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a comma-separated extract with a header, keeping padding.

    NULL is written as an empty field.  The extract format has no separate
    empty string: an empty field reads back as NULL.  Nothing is quoted, so a
    value must not hold a comma or a line break.
    """
    (df.write.mode("overwrite")
       .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                dateFormat="yyyy-MM-dd", nullValue="", emptyValue="", quote="")
       .csv(path))
