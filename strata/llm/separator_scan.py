"""Document boundaries and token counts of flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import file_size, read_range
from strata.session import materialize

# Ids that one task step searches at a time.
BLOCK_TOKENS = 1 << 22


def count_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", path_col: str = "path",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Find the documents of token files by searching for the id that ends each one.

    Files are cut into blocks, and each block is searched on its own, so one
    large file is shared by many tasks.  A block knows where documents end in
    it but not where its first one began, nor how many came before: both
    follow from a running maximum and a running sum over the blocks of a file.

    Returns per document ``path``, ``ordinal`` (place in the file from 0),
    ``start`` (first id's place in the file), ``n_tokens`` with the end id, and
    ``ended``; it is false for ids after the last end id, which count as one
    unfinished document.  An empty file has no documents; two end ids in a row
    enclose a document of one token.  A path given twice counts once, and a
    NULL path is ignored.  A size that is no multiple of an id's width is an error.
    """
    spark, width = files.sparkSession, np.dtype(dtype).itemsize

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [file_size(p) for p in batch[0].to_pylist()]
            if any(n % width for n in lengths):
                raise ValueError(f"a file's size is no multiple of {width} bytes")
            yield pa.record_batch([batch[0], pa.array([n // width for n in lengths], pa.int64())], ["path", "length"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = np.frombuffer(read_range(row["path"], row["at"] * width, row["take"] * width), dtype)
            ends = np.flatnonzero(ids == end_id) + row["at"]
            yield pa.record_batch([pa.array([row["path"]]), pa.array([row["at"]]), pa.array([ends], pa.list_(pa.int64())),
                                   pa.array([row["length"]])], ["path", "at", "ends", "length"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = (files.select(F.col(path_col).alias("path")).where("path is not null").distinct()
              .mapInArrow(sizes, "path string, length long").where("length > 0")
              .select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                             F.lit(block_tokens).cast("long"))).alias("at"))
              .withColumn("take", F.least(F.lit(block_tokens), F.col("length") - F.col("at"))))
    found = materialize(blocks.repartition(tasks).mapInArrow(search, "path string, at long, ends array<long>, length long"),
                        "separators")

    # One row per block here; the ends themselves stay where they are.
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    carried = found.select("path", "at", last.alias("last"), F.size("ends").alias("n")).select(
        "path", "at", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("open_end"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # The last block also closes what follows the last end id.
    final = F.col("at") + F.lit(block_tokens) >= F.col("length")
    tail = F.col("length") - 1
    inside = F.coalesce(last, F.col("open_end"))
    ends = F.when(final & (inside < tail), F.concat("ends", F.array(tail))).otherwise(F.col("ends"))
    docs = found.join(carried, ["path", "at"]).select(
        "path", "earlier", "open_end", ends.alias("ends"), F.size("ends").alias("n"))
    docs = docs.select("*", F.posexplode("ends").alias("i", "end"))
    begin = F.when(F.col("i") == 0, F.col("open_end")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return docs.select("path", (F.col("earlier") + F.col("i")).alias("ordinal"), begin.alias("start"),
                       (F.col("end") - begin + 1).alias("n_tokens"), (F.col("i") < F.col("n")).alias("ended"))
