"""As-of join: the version of a record that was in force at a given date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import keep_latest


def as_of_join(df: DataFrame, at: str, versions: DataFrame, start: str, key: str, best_first: Sequence[Column]) -> DataFrame:
    """Add to each row of ``df`` the columns of the version with the same ``key`` in force at date ``at``.

    That is the version that starts last among those starting on or before
    ``at``; a missing ``start`` counts as the oldest.  Of versions with equal
    key and start the first in ``best_first`` order counts.  Rows without a
    key, date or such version keep NULL.

    Versions become date ranges, so this is an equi-join on the key with a range
    condition.  Spark splits a key that holds many rows of ``df``.
    """
    oldest = F.lit("0001-01-01").cast("date")
    single = keep_latest(versions.withColumn(start, F.coalesce(start, oldest)), [key, start], best_first)
    ranges = single.withColumn("_until", F.lead(start).over(Window.partitionBy(key).orderBy(start)))
    ranges = ranges.withColumnsRenamed({key: "_version_key", start: "_from"})
    in_force = (F.col(at) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return df.join(ranges, (F.col(key) == F.col("_version_key")) & in_force, "left").drop("_version_key", "_from", "_until")
