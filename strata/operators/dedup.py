"""Keep the newest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column],
                tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Drop rows with a NULL key and keep one row per key: the first in ``newest_first`` order.

    ``newest_first`` should order the newest row first (for example
    ``F.col("d").desc_nulls_last()`` so that a NULL date counts as oldest).
    Ties fall to ``tie_breakers`` so the result does not depend on partitioning.

    The filter on the row number lets Spark insert a partial per-key limit
    before the shuffle, so repeated keys are reduced map-side and a key with
    very many records does not ship all of them to one task.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    w = Window.partitionBy(*keys).orderBy(*newest_first, *tie_breakers)
    return (df.where(not_null)
              .withColumn("_latest_rn", F.row_number().over(w))
              .where(F.col("_latest_rn") == 1)
              .drop("_latest_rn"))
