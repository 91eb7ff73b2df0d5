"""How often two items occur in the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_counts(items: DataFrame, group: str, item: str, block: int = 512) -> DataFrame:
    """``item_a``, ``item_b`` (the greater) and ``groups_together`` for every two items that share a group.

    ``items`` has one row per group and item, neither of them NULL.  A group
    of many items is cut into blocks of about ``block``, and each pair of blocks is paired up on
    its own, so one huge group is shared by many tasks.  Pairs are summed up
    before they are shuffled.

    Rows are dealt over all shuffle partitions, which adaptive execution does
    not merge: groups compress so well that it would sort millions of rows in
    one task.
    """
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = items.select(F.col(group).alias("_group"), F.col(item).alias("item_a")).repartition(tasks, "_group").withColumn(
        "_blocks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("_group")) / block).cast("int"))
    own = lambda c: F.pmod(F.xxhash64(c), F.col("_blocks")).cast("int")
    # Two items of different blocks meet once, where their two blocks do.
    met = (sized.withColumn("_own", own("item_a")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
           .select("_group", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"), "item_a", "_own", "_blocks")
           .repartition(tasks, "_group", "_i", "_j"))
    greater = Window.partitionBy("_group", "_i", "_j").orderBy("item_a").rowsBetween(1, Window.unboundedFollowing)
    pairs = met.withColumn("_greater", F.collect_list("item_a").over(greater)).withColumn("item_b", F.explode("_greater"))
    return (pairs.where((F.col("_i") == F.col("_j")) | (F.col("_own") != own("item_b")))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups_together")))
