"""Validity ranges of versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import day_before


def close_ranges(versions: DataFrame, key: str, start: str, end: str, tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Set ``end`` to the day before the next version of the same ``key`` starts, NULL for the last.

    Versions are ordered by ``start`` (NULL first), then by ``tie_breakers``.
    Earlier values of ``end`` are ignored, so each key's last version is
    always current.  Rows without a key are versions of one record.

    Versions of one day are ordered among themselves, and only the last one
    ends with the next day that has any.  So what meets in one task is a
    key's distinct days, not its rows, whatever share of the table they are.
    """
    staged = versions.select(*[c for c in versions.columns if c != end], F.struct(F.col(key).alias("key"), F.col(start).alias("day")).alias("_version"))
    days = staged.select("_version").distinct()
    following = F.lead("_version.day").over(Window.partitionBy("_version.key").orderBy(F.col("_version.day").asc_nulls_first()))
    days = days.select(F.col("_version").alias("_of"), following.alias("_following"))
    same_day = Window.partitionBy("_version").orderBy(*(tie_breakers or [F.lit(0)]))
    ordered = staged.withColumn("_last", F.lead(F.lit(False), 1, True).over(same_day))
    return ordered.join(days, F.col("_version") == F.col("_of")).withColumn(
        end, day_before(F.when(F.col("_last"), F.col("_following")).otherwise(F.col(start)))).drop("_version", "_of", "_following", "_last")


def current_rows(end: str | Column) -> Column:
    """Predicate for open-ended (current) versions."""
    return (F.col(end) if isinstance(end, str) else end).isNull()
