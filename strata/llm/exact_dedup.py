"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that the second step hashes.
PREFIX_CHARS = 64


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays.

    Text without multi-byte characters takes the faster built-in lower case,
    which changes the same letters there.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Groups of two or more rows with equal text, ignoring the case of A-Z.

    Returns ``text_sha256``, ``keep_id`` (largest id of the group) and
    ``group_size``.  Each step only looks at rows whose group still had
    company after the step before: equal byte lengths, then equal prefix
    hashes, then equal SHA-256 of the whole text.  All groups are counted
    with partial sums before rows move, so a text with very many copies costs
    one row per task.

    NULL text counts as empty text, and empty texts are equal to each other.
    A NULL id is never the kept one unless the whole group has none.  An empty
    table gives no groups.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.octet_length(text).alias("_length")
    prefix = F.xxhash64(fold_ascii(F.substring(text, 1, prefix_chars))).alias("_prefix")
    shared = lambda rows, *keys: rows.groupBy(*keys).count().where("count > 1").drop("count")

    by_length = shared(docs.select(length), "_length")
    by_prefix = shared(docs.select(length, prefix).join(by_length, "_length", "left_semi"), "_length", "_prefix")
    survivors = (docs.select(F.col(id_col).alias("_id"), text.alias("_text"), length, prefix)
                 .join(by_prefix, ["_length", "_prefix"], "left_semi"))
    return (survivors.select("_id", F.sha2(fold_ascii(F.col("_text")), 256).alias("text_sha256"))
            .groupBy("text_sha256")
            .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def label_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per input row: its id, the id that stays, the group's size, and whether the row stays.

    ``text_sha256`` is the digest of the text with A-Z lowered.  A text that
    occurs once is its own group.  Rows that repeat the kept id belong to one
    document and are all marked ``kept``.
    """
    groups = duplicate_groups(docs, id_col, text_col, prefix_chars)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(fold_ascii(text), 256).alias("text_sha256"))
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts, in the same columns.

    The row with the largest id stays; where that id itself is repeated, one
    of its rows.
    """
    groups = duplicate_groups(docs, id_col, text_col, prefix_chars)
    digest = F.sha2(fold_ascii(F.coalesce(F.col(text_col), F.lit(""))), 256).alias("text_sha256")
    ids = docs.select(F.col(id_col).alias("_id"), digest)
    # A struct is never NULL, so rows without an id find each other too.
    own = F.struct("_id", "text_sha256").alias("_own")
    copies = ids.join(groups, "text_sha256").where(~F.col("_id").eqNullSafe(F.col("keep_id"))).select(own)
    # Whole rows move once, by id and text: copies of one text spread over all tasks.
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), digest).select("_row", own)
    return rows.dropDuplicates(["_own"]).join(copies, "_own", "left_anti").select("_row.*")
