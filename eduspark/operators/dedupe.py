"""Keep the current version of each key.

``row_number() = 1`` over a key window is planned by Spark as a per-key
top-1: a partial group limit runs before the shuffle, so only one candidate
per key and map task crosses the network, and the shuffle is hashed on the key
(ids are high-cardinality, so no single key can hold a large share)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nth_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The ``n``-th row of each of ``keys`` under ``order``, counted from 1; keys with
    fewer rows have none. Only the first ``n`` rows of a key leave a task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
              .filter((F.col("_pick") <= n) & (F.col("_pick") == n))
              .drop("_pick"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (write the newest
    first, e.g. ``F.col('updated_at').desc()``, then tie-breakers)."""
    return nth_per_key(df, keys, order, 1)


def false_null_true(c: Column) -> Column:
    """Sort key that puts false first, then null, then true."""
    return F.when(c == F.lit(False), 0).when(c.isNull(), 1).otherwise(2)


def true_false_null(c: Column) -> Column:
    """Sort key that puts true first, then false, then null."""
    return F.when(c, 0).when(c == F.lit(False), 1).otherwise(2)
