"""Shards that all hold the corpus' mixture of sources: proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import with_position


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17, id_col: str = "doc_id",
                       text_col: str = "text", stratum_col: str = "source") -> DataFrame:
    """Deal all rows into ``shards`` shards of equal row counts and equal mixture.

    Rows are ranked within their source in a seeded random order.  Rank
    divided by the source's size spreads every source evenly over 0 to 1, so
    after a sort by that fraction each stretch of rows holds every source in
    proportion; the sorted rows are cut into ``shards`` stretches whose
    lengths differ by one at most, and each source's count in a shard by a
    row or two from its share.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the gapless place in the
    shard from 0.  NULL text counts as empty, and NULL sources form one
    source.  Rows with equal ids are ordered by their text's checksum.  An
    empty table gives no rows.  Both rankings sort narrow rows by range, so a
    source with a large share of all rows is spread over many tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("doc_id"), F.col(stratum_col).cast("string").alias("_stratum"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    narrow = narrow.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    ranked = with_position(narrow, [F.col(c) for c in ("_stratum", "_draw", "doc_id", "text_crc32")],
                           "_rank", "shard-ranks")
    strata = ranked.groupBy(F.col("_stratum").alias("_s")).agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    spread = (ranked.join(strata, F.col("_stratum").eqNullSafe(F.col("_s")))
              .withColumn("_fraction", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_rows"))
              .select("doc_id", "size", "text_crc32", "_fraction", "_draw"))
    placed = with_position(spread, [F.col(c) for c in ("_fraction", "_draw", "doc_id", "text_crc32")],
                           "_place", "shard-places")
    total = placed.agg(F.count(F.lit(1)).alias("_total"))
    shard = F.expr(f"_place * {shards} div _total")
    start = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    # The total is a single row.
    return (placed.join(F.broadcast(total)).withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_place") - start).alias("slot")))
