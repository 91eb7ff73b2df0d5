"""How many units of each product the coming months will need."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import join_key, timestamp_literal

# Months before a quarter that its forecast looks at.
HISTORY_MONTHS = 24


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _median(values: Column) -> Column:
    """Median of a non-empty array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def demand_forecast(sales: DataFrame, as_of: _dt.date, history: int = HISTORY_MONTHS) -> DataFrame:
    """Units per product and month: the quarter from ``as_of`` on, and the one before it as a test of the method.

    ``as_of`` is the first day of a month; later and undated lines do not
    count.  Each month of a quarter is expected to bring the median of the
    product's monthly units in the ``history`` months before the quarter, or since
    its first sale if that is later.  The median has the smallest sum of
    absolute errors over those months, and a single large order hardly moves
    it.  ``actual_units`` is NULL for the quarter that is still to come.

    Lines are summed up per product and month before and after the shuffle, so
    what meets for one product is one number for each month it has been sold.
    """
    day = F.col("sls_order_dt")
    monthly = (sales.where(F.col("sls_prd_key").isNotNull() & (day < timestamp_literal(str(as_of)).cast("date")))
               .groupBy(join_key("sls_prd_key").alias("product_number"), _month_number(day).alias("month"))
               .agg(F.sum(F.coalesce("sls_quantity", F.lit(0))).alias("units")))
    products = monthly.groupBy("product_number").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))

    units = lambda month: F.coalesce(F.try_element_at("sold", month), F.lit(0).cast("long"))
    coming = as_of.year * 12 + as_of.month - 1
    rows = products.withColumn("start", F.explode(F.array(F.lit(coming - 3), F.lit(coming)))).where("first < start")
    seen = F.transform(F.sequence(F.greatest("first", F.col("start") - history), F.col("start") - 1), units)
    month = F.col("month")
    return (rows.withColumn("forecast_units", F.greatest(_median(seen), F.lit(0.0)))
            .withColumn("month", F.explode(F.sequence("start", F.col("start") + 2)))
            .select("product_number", F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("sales_month"), "forecast_units",
                    F.when(month < coming, units(month)).alias("actual_units")))
