"""Token files for training: flat unsigned ids, 64-bit document offsets, read through memory maps."""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import map_numbers, new_file, open_output
from strata.llm.words import WordMemory

# Stands for a NULL id in the files.
NO_ID = np.iinfo("<i8").min


def id_type(vocabulary: int) -> str:
    """The narrowest unsigned type that holds every id of the vocabulary."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@functools.cache
def text_encoder(tokenizer_file: str, dtype: str) -> Callable[[list[str]], list[bytes]]:
    """Texts to packed ids with a byte-level tokenizer; special tokens in a text are ordinary text.

    One encoder serves all tasks of a worker process.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> Iterator[bytes]:
        for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
            yield np.array(e.ids, dtype).tobytes()

    return WordMemory(encode)


def vocabulary_size(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file).get_vocab_size()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids of all documents in ascending id order.

    Each range of ids becomes one file of token ids, one of ``n + 1`` 64-bit
    offsets of its documents, counted from the file's start, and one of the
    ``n`` 64-bit document ids.  Every document ends with ``end_id``.

    Returns the list of files, one row each: ``tokens``, ``offsets`` and
    ``ids`` (paths), ``documents``, ``length`` (ids in the file), ``base``
    (ids in all files before it) and ``dtype``.  The list is stored as
    ``{folder}/files`` and is what makes a file part of the result: files of
    lost task attempts are in no list.

    NULL text counts as empty and gives a document of one id.  A NULL id
    comes first.  Rows with the same id follow each other in any order.  An
    empty table gives an empty list.
    """
    dtype = id_type(max(vocabulary_size(tokenizer_file), end_id + 1))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer_file, dtype), np.array([end_id], dtype).tobytes()
        names = [new_file(folder, kind) for kind in ("tokens", "offsets", "ids")]
        width, at, count, first = len(end), 0, 0, None
        files = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if not files:
                files = [open_output(name) for name in names]
                files[1].write(np.zeros(1, "<i8"))
                first = batch[0][0].as_py()
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed = encode(part[1].to_pylist())
                ends = at + np.cumsum([len(x) // width + 1 for x in packed], dtype="<i8")
                files[0].write(end.join([*packed, b""]))
                files[1].write(ends)
                files[2].write(part[0].fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
                at, count = int(ends[-1]), count + part.num_rows
        for f in files:
            f.close()
        if files:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("tokens", "offsets", "ids"), names), documents=count, length=at, first_id=first)], schema)

    schema = pa.schema([("tokens", pa.string()), ("offsets", pa.string()), ("ids", pa.string()),
                        ("documents", pa.int64()), ("length", pa.int64()), ("first_id", pa.int64())])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(ranges, "id").sortWithinPartitions("id")
     .mapInArrow(write, "tokens string, offsets string, ids string, documents long, length long, first_id long")
     .write.parquet(f"{folder}/files"))
    return token_files(docs.sparkSession, folder).withColumn("dtype", F.lit(dtype))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored list of token files with each file's base, a running sum of the lengths before it."""
    # One row per file: the running sum covers as many rows as there were tasks.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/files")
            .withColumn("base", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("first_id"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` among all ids, ``n_tokens`` with the end id, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            tokens, offsets, ids = (map_numbers(row[k], t) for k, t in
                                    (("tokens", row["dtype"]), ("offsets", "<i8"), ("ids", "<i8")))
            for start in range(0, len(ids), 4096):
                bounds = offsets[start:start + 4097]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:])]
                doc_ids = np.array(ids[start:start + 4096])
                yield pa.record_batch([
                    pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(row["base"] + bounds[:-1]),
                    pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.coalesce(1).repartition(tasks)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
