"""Ranking of aggregated groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(df: DataFrame, measure: str, n: int, rank_name: str,
               ascending: bool = False) -> DataFrame:
    """Rows whose RANK by ``measure`` is at most ``n`` (ties share a rank, gaps follow).

    A NULL measure ranks lowest: last when descending, first when ascending.
    Spark plans this as a per-partition top-n with ties before the single
    final ranking step, so only a handful of rows per partition move.
    """
    order = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    ranked = df.withColumn(rank_name, F.rank().over(Window.orderBy(order)).cast("long"))
    return ranked.where(F.col(rank_name) <= n)


def lower_count_rank(chosen: DataFrame, population: DataFrame, measure: str, rank_name: str) -> DataFrame:
    """Ascending RANK of each ``chosen`` row's ``measure`` among all ``population`` rows.

    RANK is one plus the number of population rows ordered strictly before the
    row; a NULL measure is lowest, so NULLs rank 1 and every NULL counts as
    lower than any value.  ``chosen`` must be small (a handful of rows): its
    distinct measure values are broadcast and compared with every population
    row, and the matches are counted with a partial aggregate, so the
    population is scanned once and never sorted or gathered into one task.
    """
    probe = chosen.select(F.col(measure).alias("_lc_m")).distinct()
    pop = population.select(F.col(measure).alias("_lc_p"))
    lower: Column = (F.col("_lc_m").isNotNull() &
                     (F.col("_lc_p").isNull() | (F.col("_lc_p") < F.col("_lc_m"))))
    counts = (pop.join(F.broadcast(probe), lower, "inner")
                 .groupBy("_lc_m").agg(F.count(F.lit(1)).alias("_lc_lower")))
    joined = chosen.join(counts, chosen[measure].eqNullSafe(counts["_lc_m"]), "left")
    return (joined.withColumn(rank_name, (F.coalesce(F.col("_lc_lower"), F.lit(0)) + 1).cast("long"))
                  .drop("_lc_m", "_lc_lower"))
