"""The corpus operators applied to the tables of a dataset folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduspark.session import work_root

from .exact_copies import copy_groups
from .licences import scan_licences
from .mixing import rated_documents
from .near_copies import near_copy_classes
from .packing import pack_documents
from .passages import strip_repeated_passages
from .quality import quality_score, train_on
from .sharding import shard_by_bytes
from .token_counts import count_tokens
from .url_rules import apply_url_rules

#: Pages that the crawl keeps or drops: verdict and rule.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"),
             ("block", "example.com/de/"), ("allow", "org/fr/")]
#: Least probability at which a document counts as good.
GOOD = 0.3
#: Tokens that fit into the context of the model to be trained.
CONTEXT = 4096


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of all documents with equal text stays."""
    return copy_groups(_table(spark, base_dir, "documents"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copy_classes(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    sharded = shard_by_bytes(_table(spark, base_dir, "documents").select("doc_id", "text"), shards=8)
    return sharded.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the crawl's URL rules on every page."""
    return apply_url_rules(_table(spark, base_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 token ids."""
    return pack_documents(_table(spark, base_dir, "documents"))


def domain_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to draw each document so that the languages meet tempered
    shares; the documents with a known language train the classifier."""
    docs = _table(spark, base_dir, "documents")
    return rated_documents(docs, docs.select("text", F.col("lang").alias("domain")))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; one document in five is held out of training."""
    docs, labels = (_table(spark, base_dir, x) for x in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = train_on(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       quality_score(network, F.col("text")).alias("score")).select(
        "*", F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notice that each document carries, if any."""
    return scan_licences(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    docs = _table(spark, base_dir, "documents")
    stripped = strip_repeated_passages(docs)
    return stripped.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                           "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None,
                    cache: str | None = None) -> DataFrame:
    """Tokens of every document and whether they exceed the model's context.

    The tokenizer is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless
    another is named. Name a ``cache`` to keep the counts for later runs;
    otherwise the run fills a new one."""
    counts = count_tokens(
        _table(spark, base_dir, "documents"),
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
        cache or f"{work_root(spark)}/eduspark/token-counts-{uuid.uuid4().hex[:12]}")
    return counts.select("*", (F.col("n_tokens") > CONTEXT).alias("over_limit"))
