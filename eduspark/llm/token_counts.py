"""Token counts of documents, kept in a cache between runs.

A text's tokens are counted once for each version of a tokenizer. The cache is a
table of digests: one of the text in its normal form, one of the tokenizer's file.
Documents are joined to it by both; the distinct texts that it lacks are encoded
and appended."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import stored

CACHE = "tokenizer string, content binary, n_tokens long"
#: Characters encoded at a time, unless a single text is longer.
BLOCK = 1 << 18


def as_given(text: Column) -> Column:
    """The normal form of a text that suits every tokenizer: null is empty."""
    return F.coalesce(text, F.lit(""))


@lru_cache(maxsize=2)
def _counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Function from texts to their numbers of tokens."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_proto=model).encode
        return lambda texts: [len(ids) for ids in encode(texts, num_threads=1)]

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of about BLOCK characters in all."""
    block, size = [], 0
    for value in texts:
        block.append(value.as_py())
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def _encoded(texts: DataFrame, model: bytes, kind: str) -> DataFrame:
    """content and n_tokens of ``texts`` (content, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = _counter(model, kind)
        for batch in batches:
            counts = [n for block in _blocks(batch["text"]) for n in counted(block)]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, "content binary, n_tokens long")


def _cached(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """content and n_tokens of all texts counted with ``tokenizer``. Runs that
    counted a text at the same time have each appended it."""
    try:
        found = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE)
    return found.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str,
                 normal: Callable[[Column], Column] = as_given) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens.

    ``tokenizer_path`` names a sentencepiece ``.model`` or a tokenizers ``.json``
    file. Whole texts are encoded, without begin, end or added special tokens;
    a null text counts as empty. ``n_bytes`` is the text's size in UTF-8.
    ``cache`` names the folder of stored counts, made by the first run; later runs
    encode only texts that it lacks. ``normal`` may map texts to a common form if
    the tokenizer gives all texts of one form the same tokens. Repeated rows and
    null ids are counted like any other; an empty table gives an empty result."""
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    tokenizer = hashlib.sha256(model).hexdigest()
    text = normal(F.col("text"))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    rows = stored(docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                              content), "contents")
    # One row is picked for each missing text, so copies of a text are spread over tasks.
    pick = F.xxhash64("doc_id").alias("pick")
    wanted = stored(rows.select("content", pick).groupBy("content").agg(F.min("pick").alias("pick"))
                    .join(_cached(docs.sparkSession, cache, tokenizer), "content", "left_anti"), "uncounted")
    missing = (docs.select(content, pick, text.alias("text")).join(wanted, ["content", "pick"], "left_semi")
               .dropDuplicates(["content", "pick"]))
    (_encoded(missing, model, os.path.splitext(tokenizer_path)[1])
     .select(F.lit(tokenizer).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache))
    known = stored(_cached(docs.sparkSession, cache, tokenizer), "counts")
    return rows.join(known, "content").select("doc_id", "n_bytes", "n_tokens")
