"""From raw documents to training tokens: five stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import encode_documents
from strata.llm.decontaminate import without_leaks
from strata.llm.exact_dedup import drop_duplicates
from strata.llm.jaccard_join import one_of_each_component
from strata.llm.jobs import table, tokenizer_path
from strata.llm.labelled import keep_scored, remainder
from strata.llm.quality import fit_quality
from strata.session import materialize

# Documents below this probability of being good are rejected.
LEAST_QUALITY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the compression classifier finds worse than good."""
    model = fit_quality(docs, table(spark, folder, "labels"), remainder("doc_id", 4) != 2)
    return keep_scored(docs, model, LEAST_QUALITY)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by a shingle similarity of 0.8 or more."""
    return one_of_each_component(docs, words=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and their number."""
    encoded = encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; each reads what the one before has written."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
