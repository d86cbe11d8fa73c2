"""Sharding by histogram sort.

Rows are ordered by a 64-bit key whose upper half comes from the text and whose
lower half from the row's id, so equal texts lie side by side while a text with
very many copies can still be split. The splitters between output ranges are
found before anything moves: each round counts the exact bytes below a set of
candidate keys in every partition, and narrows each splitter's bracket to the
two candidates around its target, until the miss is within the tolerance. Then
the rows are exchanged once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidate keys tried inside each splitter's bracket in one round.
PROBES = 63
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _counts(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows whose key is below each of the sorted probes."""
    def histogram(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(probes) + 1, "i8"), np.zeros(len(probes) + 1, "i8")
        for part in parts:
            at = np.searchsorted(probes, part["key"].to_numpy(), side="right")
            np.add.at(size, at, part["size"].to_numpy())
            np.add.at(rows, at, 1)
        full = np.flatnonzero(rows)
        yield pd.DataFrame({"slot": full, "size": size[full], "n": rows[full]})

    found = (keys.mapInPandas(histogram, "slot long, size long, n long")
             .groupBy("slot").agg(F.sum("size"), F.sum("n")).collect())
    table = np.zeros((2, len(probes) + 1), "i8")
    for slot, size, n in found:
        table[:, slot] = size, n
    below = table.cumsum(axis=1)[:, :-1]
    return below[0], below[1]


def find_splitters(keys: DataFrame, ranges: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut ``keys`` (key, size) into ``ranges`` runs of near equal
    bytes, and the rows below each. A splitter is final when it misses its
    target by at most ``tolerance`` of a run's bytes, or when its bracket holds
    a single key."""
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    target = np.array([total * k // ranges for k in range(1, ranges)], "i8")
    low = [LOWEST] * len(target)
    high = [HIGHEST] * len(target)
    best = np.full(len(target), LOWEST, "i8")
    rows = np.zeros(len(target), "i8")
    miss = np.where(target > 0, target, 0)
    while len(open_ := [k for k in range(len(target))
                        if miss[k] > tolerance * total / ranges and high[k] - low[k] > 1]):
        tried = np.array(sorted({low[k] + (high[k] - low[k]) * j // (PROBES + 1)
                                 for k in open_ for j in range(1, PROBES + 1)} | {HIGHEST}), "i8")
        size, n = _counts(keys, tried)
        for k in open_:
            at = int(np.abs(size - target[k]).argmin())
            if abs(int(size[at]) - target[k]) < miss[k]:
                miss[k], best[k], rows[k] = abs(int(size[at]) - target[k]), tried[at], n[at]
            over = int(np.searchsorted(size, target[k], side="right"))
            high[k] = min(high[k], int(tried[over]) if over < len(tried) else HIGHEST)
            low[k] = max(low[k], int(tried[over - 1]) if over else LOWEST)
    order = np.argsort(best, kind="stable")
    return best[order], rows[order]


def shard_by_bytes(docs: DataFrame, shards: int = 8, ranges_per_shard: int | None = None,
                   tolerance: float = 0.001) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``size``, ``shard`` and ``slot``.

    The shards hold near equal numbers of bytes (UTF-8 text plus one byte for
    each row; a null text has none). ``slot`` numbers the rows of a shard
    without gaps from 0. Each shard is cut into ``ranges_per_shard`` runs, by
    default as many as keep all shuffle partitions busy, so no task sorts a
    whole shard. Equal texts are neighbours, in one shard unless a boundary
    falls among them. Rows alike in both id and text share a key and stay in
    one run. Columns of these three names are replaced; an empty table stays
    empty."""
    spark = docs.sparkSession
    if ranges_per_shard is None:
        ranges_per_shard = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    upper = F.xxhash64("text").bitwiseAND(F.lit(-(1 << 32)))
    lower = F.xxhash64("doc_id", F.lit(7)).bitwiseAND(F.lit((1 << 32) - 1))
    keyed = docs.withColumns({"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
                              "_key": upper.bitwiseOR(lower)})
    keys = keyed.select(F.col("_key").alias("key"), "size").persist()
    splitters, below = find_splitters(keys, shards * ranges_per_shard, tolerance)
    keys.unpersist()

    @F.pandas_udf("int")
    def run_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype("i4"))

    starts = np.concatenate([[0], below])
    offsets = [int(starts[k] - starts[k - k % ranges_per_shard]) for k in range(len(starts))]
    in_run = Window.partitionBy("_run").orderBy("_key", "doc_id")
    offset = F.element_at(F.lit(offsets), F.col("_run") + 1)
    return (keyed.withColumn("_run", run_of("_key"))
            .withColumn("slot", F.row_number().over(in_run) - 1 + offset)
            .withColumns({"slot": F.col("slot").cast("long"),
                          "shard": F.expr(f"cast(_run div {ranges_per_shard} as int)")})
            .drop("_run", "_key"))
