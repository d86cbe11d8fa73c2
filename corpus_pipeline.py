"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns of ``documents``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduspark.llm.exact_copies import drop_copies
from eduspark.llm.mixing import mix_documents
from eduspark.llm.near_copies import drop_near_copies
from eduspark.llm.packing import pack_documents
from eduspark.llm.quality import quality_score, train_on
from eduspark.llm.queries import GOOD
from eduspark.session import work_root


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    network = train_on(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return docs.where(quality_score(network, F.col("text")) >= GOOD)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document for each class of near copies."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents drawn so that the languages meet tempered shares."""
    return mix_documents(docs, docs.select("text", F.col("lang").alias("domain")))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``base_dir``."""
    folder = f"{work_root(spark)}/eduspark/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
