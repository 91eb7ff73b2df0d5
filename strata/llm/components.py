"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the ``a``-``b`` links.

    Alternates two steps until nothing changes: link every larger neighbour to
    a node's smallest neighbour, then every smaller one.  Paths halve in each
    round, and no node's neighbours are gathered.  Each round is written to
    the shared folder.
    """
    def toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        # Edges run from the larger node ``a`` to the smaller ``b``.
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        joined = around.join(least, F.col("a") == F.col("k"))
        if larger:
            new = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            new = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select(F.col("k").alias("a"), F.col("m").alias("b")))
        return new.where("a <> b").distinct()

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        edges = materialize(toward_smallest(toward_smallest(edges, True), False), "links")
        new = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
