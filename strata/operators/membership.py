"""Null-aware ``NOT IN`` that scales to large parent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose key is NOT IN the parent keys, with SQL's three-valued logic.

    * A NULL child key never qualifies, since its membership is unknown.
    * If any parent key is NULL, no row qualifies.
    * If the parent is empty, every child row qualifies, NULL keys included.

    The membership test is an ordinary left anti join on the key, which Spark
    can run as a shuffled hash or sort-merge join when the parent is too large
    to broadcast; the two corner cases are decided by one scalar aggregate
    over the parent (its row count and NULL count), evaluated once before the
    join runs.
    """
    stats = parent.agg(F.struct(F.count(F.lit(1)).alias("n"),
                                F.count_if(F.col(parent_key).isNull()).alias("n_null"))).scalar()
    n_parent, n_null = stats.getField("n"), stats.getField("n_null")
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_ni_key")).distinct()
    unmatched = child.join(keys, F.col(child_key) == F.col("_ni_key"), "left_anti")
    keep = (n_parent == 0) | ((n_null == 0) & F.col(child_key).isNotNull())
    return unmatched.where(keep)
