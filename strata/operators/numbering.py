"""Global row positions without a global sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize


def with_position(df: DataFrame, order_by: Sequence[Column], name: str, label: str = "positions") -> DataFrame:
    """Number all rows 0..N-1 without gaps in ``order_by`` order, as the new last column ``name``.

    Spark samples the data for range boundaries and sorts each range in its
    own task, whatever the values look like.  The sorted ranges are stored
    once, with each row's place in its range; a range starts where the counts
    of the earlier ranges end.  Only one count per range meets in one task.

    Rows that agree in every ``order_by`` column share a range, so the order
    should end with columns that tell rows apart.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(
        df.repartitionByRange(ranges, *order_by).sortWithinPartitions(*order_by)
          .withColumn("_range", F.spark_partition_id())
          .withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), label)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    # One row per range, so the size is bounded by the number of shuffle partitions.
    return (stored.join(F.broadcast(starts), "_range")
            .select(*[stored[c] for c in df.columns], (F.col("_start") + F.col("_place")).alias(name)))


def with_stored_key(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Number all rows 1..N in ``order_by`` order, as a new first column ``key``, by ``with_position``."""
    placed = with_position(df, order_by, "_position", key)
    return placed.select((F.col("_position") + 1).alias(key), *df.columns)
