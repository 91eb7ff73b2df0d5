"""Catalog profile of the warehouse: tables with row counts, columns with NULL counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import GOLD_OBJECTS, LAYERS
from strata.sources import Warehouse


def profile_tables(warehouse: Warehouse, layers: Sequence[str] = LAYERS) -> DataFrame:
    """(table_schema, table_name, table_type, row_count) of every table in the layers of ``warehouse``.

    The row counts of all tables are computed by one Spark job.
    """
    out = warehouse.spark.createDataFrame(
        [], "table_schema string, table_name string, table_type string, row_count bigint")
    for layer in layers:
        for table in warehouse.tables(layer):
            out = out.unionByName(
                warehouse.read(layer, table).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(layer).alias("table_schema"), F.lit(table).alias("table_name"),
                        F.lit("BASE TABLE").alias("table_type"), "row_count"))
    return out


def profile_columns(table: DataFrame) -> DataFrame:
    """(column_name, ordinal_position, data_type, is_nullable, null_count) of one table.

    The NULL counts of all columns come from a single aggregate over the table.
    """
    nulls = table.agg(*[F.count_if(F.col(f"`{c.name}`").isNull()).alias(f"n{i}")
                        for i, c in enumerate(table.schema)])
    rows = F.array(*[F.struct(
        F.lit(c.name).alias("column_name"), F.lit(i + 1).alias("ordinal_position"),
        F.lit(c.dataType.simpleString()).alias("data_type"),
        F.lit("YES" if c.nullable else "NO").alias("is_nullable"),
        F.col(f"n{i}").cast("long").alias("null_count")) for i, c in enumerate(table.schema)])
    return nulls.select(F.inline(rows))


def control_totals(warehouse: Warehouse, tables: Sequence[str], layer: str = "bronze") -> DataFrame:
    """(table_name, column_name, row_count, filled, characters) of every column, to compare with the source's own totals.

    ``characters`` is the length of all values as text, in code points.  Each
    table is read once, whatever the number of its columns.
    """
    out = None
    for name in tables:
        table = warehouse.read(layer, name)
        sums = table.agg(F.count(F.lit(1)).alias("_rows"), *[x for c in table.columns for x in (
            F.count(c).alias(f"_n_{c}"), F.coalesce(F.sum(F.length(F.col(c).cast("string"))), F.lit(0)).alias(f"_c_{c}"))])
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                                  F.col(f"_n_{c}").alias("filled"), F.col(f"_c_{c}").alias("characters")) for c in table.columns])
        rows = sums.select(F.inline(rows))
        out = rows if out is None else out.unionByName(rows)
    return out


def describe_columns(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """``df`` with comments on its columns, which stored tables and the session catalog keep."""
    return df.select(*[F.col(c).alias(c, metadata={"comment": descriptions[c]}) if c in descriptions else F.col(c) for c in df.columns])


def data_catalog(warehouse: Warehouse, tables: Sequence[str] = GOLD_OBJECTS, layer: str = "gold") -> DataFrame:
    """(table_name, column_name, ordinal_position, data_type, description) of every column, as the stored tables have it."""
    rows = [(name, c.name, i, c.dataType.simpleString(), c.metadata.get("comment"))
            for name in tables for i, c in enumerate(warehouse.read(layer, name).schema, 1)]
    return warehouse.spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal_position int, data_type string, description string")
