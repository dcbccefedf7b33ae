"""Prepares a training corpus: from raw documents to token ids.

The stages run one after another. Each gets the documents that the one before it left, and its result
is stored before the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.byte_bpe import encode_documents, read_ranks
from edgewise.llm.decontaminate import find_leaks
from edgewise.llm.language_id import UNKNOWN, identify, train
from edgewise.llm.ngram_join import near_copy_groups
from edgewise.llm.secret_scan import redact_secrets
from edgewise.session import new_work_dir

LEAST_SHARE = 0.5  # of a text's letters, in its main language


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in which no language has LEAST_SHARE of the letters.

    The model learns from the documents that have a language; the others get the predicted one.
    """
    language = F.col("language")
    kept = identify(docs, train(docs)).where((language["lang"] != UNKNOWN) & (language["score"] >= LEAST_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", language["lang"])).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id; of repeated rows, one.

    Rows without an id belong to no group and stay.
    """
    groups = near_copy_groups(docs)
    copies = groups.where("component_id < doc_id").select(F.col("doc_id").alias("copy")).distinct()
    numbered = docs.where("doc_id IS NOT NULL").join(copies, F.col("doc_id") == F.col("copy"), "left_anti")
    return numbered.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, items).where(F.size("leaks") == 0).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and correct their lengths."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, beside the document's id, language and source."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_documents(docs, ranks, keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result is stored in the shared work folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
