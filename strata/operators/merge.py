"""Merging a delivery into a stored table, and comparing two deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import with_stored_key
from strata.session import materialize


def merge_keeping_keys(stored: DataFrame, delivered: DataFrame, surrogate: str, natural: str, is_newer: Column) -> DataFrame | None:
    """``stored`` with the rows of ``delivered`` merged in by their ``natural`` key, or None if nothing changes.

    Known rows keep their ``surrogate`` key, and take the delivered values
    where ``is_newer`` holds; it sees the delivered columns by name and the stored
    ones as ``stored.<name>``.  New rows get the next numbers, without gaps,
    in the order of the natural key.  Both tables hold each natural key once,
    and never NULL.
    """
    columns = [c for c in stored.columns if c != surrogate]
    matched = delivered.select(columns).join(stored.select(F.struct("*").alias("stored")), F.col(natural) == F.col(f"stored.{natural}"), "left")
    changes = materialize(matched.where(F.col("stored").isNull() | is_newer).select(F.col(f"stored.{surrogate}").alias(surrogate), *columns), "changes")
    if changes.isEmpty():
        return None
    last = stored.agg(F.coalesce(F.max(surrogate), F.lit(0)).alias("last")).first()["last"]
    new = with_stored_key(changes.where(F.col(surrogate).isNull()).drop(surrogate), surrogate, [F.col(natural)])
    kept = stored.join(changes.select(natural), natural, "left_anti")
    return (kept.select(surrogate, *columns).unionByName(changes.where(F.col(surrogate).isNotNull()))
            .unionByName(new.withColumn(surrogate, F.col(surrogate) + last)))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row that two tables of the same columns do not hold equally often, with ``copies_before`` and ``copies_after``.

    NULLs are equal to each other and text is compared exactly.  Rows are dealt out
    before they are counted, so a task holds its share of the distinct rows and not all those of a large part of the files.
    """
    counted = lambda df, b, a: df.select("*", F.lit(b).cast("long").alias("_before"), F.lit(a).cast("long").alias("_after"))
    both = counted(before, 1, 0).unionByName(counted(after, 0, 1)).repartition(*before.columns).groupBy(before.columns).agg(
        F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after"))
    return both.where("copies_before <> copies_after")
