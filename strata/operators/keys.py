"""Dense surrogate keys and natural-to-surrogate key lookup."""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_dense_key(df: DataFrame, key: str, order_by: Sequence[Column], buckets: Sequence[Column],
                   outer: Sequence[Column] = ()) -> DataFrame:
    """Number all rows 1..N without gaps in ``order_by`` order, as a new first column ``key``.

    A global ``row_number`` would move every row into a single task.  Instead
    the rows are cut into buckets by expressions that never decrease along
    ``order_by`` (for example ``id div 16384``, or a date plus a key prefix),
    and each bucket is numbered by its own task with a ``row_number``.  Each
    bucket's offset is the number of rows in all earlier buckets.

    The offsets come from the per-bucket row counts.  With ``outer``, coarser
    expressions that never decrease along ``order_by`` either (for example
    ``id div 2**26``, or the date alone), the offsets are summed in two
    levels: a running total over the few outer buckets, and running totals
    over the buckets inside each outer bucket, one window per outer bucket.
    So no single task handles more than the outer buckets, the buckets of one
    outer bucket, or the rows of one bucket.

    The bucket columns (outer first) are packed into one struct, which is
    never NULL, sorts NULL fields first and compares NULL fields as equal;
    the offsets are joined with a plain left equi-join on that unique key, so
    when a query never reads ``key`` Catalyst removes the numbering.

    ``order_by`` should end with enough tie-breakers to make the order total,
    otherwise tied rows take consecutive numbers in an arbitrary order.
    """
    n_outer = len(outer)
    fields = [c.alias(f"b{i}") for i, c in enumerate([*outer, *buckets])]
    staged = df.select(F.struct(*fields).alias("_bk"), "*")
    counts = staged.groupBy("_bk").agg(F.count(F.lit(1)).alias("_bk_rows"))
    if n_outer:
        outer_key = F.struct(*[F.col(f"_bk.b{i}") for i in range(n_outer)])
        counts = counts.select("*", outer_key.alias("_ob"))
        inner = Window.partitionBy("_ob").orderBy(F.col("_bk").asc()).rowsBetween(Window.unboundedPreceding, -1)
        per_outer = counts.groupBy(F.col("_ob").alias("_ob_o")).agg(F.sum("_bk_rows").alias("_ob_rows"))
        across = Window.orderBy(F.col("_ob_o").asc()).rowsBetween(Window.unboundedPreceding, -1)
        outer_offsets = per_outer.select(
            "_ob_o", F.coalesce(F.sum("_ob_rows").over(across), F.lit(0)).alias("_ob_offset"))
        offsets = (counts.select("_bk", "_ob", F.coalesce(F.sum("_bk_rows").over(inner), F.lit(0)).alias("_in"))
                   .join(outer_offsets, F.col("_ob") == F.col("_ob_o"), "inner")
                   .select(F.col("_bk").alias("_bk_o"), (F.col("_ob_offset") + F.col("_in")).alias("_bk_offset")))
    else:
        running = Window.orderBy(F.col("_bk").asc()).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(F.col("_bk").alias("_bk_o"),
                                F.coalesce(F.sum("_bk_rows").over(running), F.lit(0)).alias("_bk_offset"))
    within = Window.partitionBy("_bk").orderBy(*order_by)
    numbered = (staged.join(offsets, F.col("_bk") == F.col("_bk_o"), "left")
                .withColumn(key, (F.col("_bk_offset") + F.row_number().over(within)).cast("long")))
    return numbered.select(key, *df.columns)


def lookup_key(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column,
               surrogate: str, hashed: bool = False) -> DataFrame:
    """Swap a natural key for the dimension's surrogate key.

    Left join: facts without a match keep NULL; a natural key that occurs in
    several dimension rows yields one fact row per match.

    With ``hashed`` each task holds its share of the keys in a hash table and
    streams the facts past it, so its memory does not depend on the facts.
    That suits a dimension too large to broadcast; a smaller one is better
    left to Spark.
    """
    right = dim.select(dim_key.alias("_lk_natural"), F.col(surrogate).alias(surrogate))
    if hashed:
        right = right.hint("shuffle_hash")
    return facts.join(right, fact_key == F.col("_lk_natural"), "left").drop("_lk_natural")
