"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept, as a table in the shared folder that
the session names in ``spark.checkpoint.dir``, and its own result is written there. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.llm import bpe, mixture, personal_data, quality, similar_documents
from shelfmend.session import checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality.keep_good_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the lowest id, of each group of near copies."""
    return similar_documents.keep_one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from the sources by weight."""
    return mixture.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source`` and the token ids of each text."""
    return bpe.encode_documents(docs, bpe.read_rank_file()).select("row.doc_id", "row.source", "ids")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("source mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
