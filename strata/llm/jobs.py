"""Ready-to-run jobs over a folder of corpus tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import decode_documents, encode_documents
from strata.llm.decontaminate import benchmark_leaks
from strata.llm.exact_dedup import label_duplicates
from strata.llm.jaccard_join import similar_documents
from strata.llm.labelled import remainder
from strata.llm.quality import fit_quality, quality_scores
from strata.llm.sharding import interleaved_shards
from strata.llm.token_alignment import align_tokens, describe_alignments, link_counts
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.toxicity import fit_toxicity, toxicity_scores
from strata.llm.warc import read_archives, write_archives
from strata.session import materialize, new_workspace


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report from the files where each document lies."""
    files = write_token_files(table(spark, folder, "documents"), new_workspace(spark, "token-files"),
                              tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_files(files)


# Scores from here on count as label 1.
DECISION = 0.7


def judged(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Scores with the decision, and whether the document was kept from the training."""
    return scores.select("doc_id", (remainder("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure the model."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"), remainder("doc_id", 3) != 1)
    return judged(toxicity_scores(docs, model), 3, 1)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to measure the model."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels"), remainder("doc_id", 4) != 2)
    return judged(quality_scores(docs, model), 4, 2)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and report each record as read back from them."""
    index = write_archives(table(spark, folder, "pages"), new_workspace(spark, "web-archives"), date="2025-01-01T00:00:00Z")
    return read_archives(index)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded bytes."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    rows = decode_documents(encode_documents(table(spark, folder, "documents"), ranks), ranks)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return label_duplicates(table(spark, folder, "documents"))


def leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item or a long part of one, but for a tenth of edits."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, directly or through others."""
    return similar_documents(table(spark, folder, "documents"), words=3, percent=90)


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight shards with the same mixture of sources.

    Row counts of the shards differ by one at most (``law``).  Adding a shard
    deals all rows anew, so ``grown_shard`` is NULL.
    """
    placed = interleaved_shards(table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align every document's tokens of two tokenizers, and measure the links by how common they are in the corpus."""
    aligned = materialize(align_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                       tokenizer_path("piece_bpe_32k.model")), "token-alignment")
    return describe_alignments(aligned, link_counts(aligned).toArrow().to_pandas())
