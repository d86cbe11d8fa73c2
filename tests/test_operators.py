import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from eduspark.operators.rules import Rule, failed
from eduspark.plans.etl import upsert


def _data(n=400, seed=7):
    rnd = random.Random(seed)
    # Few distinct values per group so ties are common; one group dominates.
    return [("a" if rnd.random() < 0.7 else "b", float(rnd.randint(0, 30)) if rnd.random() > 0.05 else None)
            for _ in range(n)]


def test_failed_rules_keep_order_and_skip_nulls(spark):
    df = spark.createDataFrame([(None, 5), ("x", -1), ("y", None)], "a string, b int")
    rules = [Rule("no_a", F.col("a").isNull()), Rule("neg_b", F.col("b") < 0)]
    assert [r.f for r in df.select(failed(rules).alias("f")).collect()] == [["no_a"], ["neg_b"], []]


def test_upsert_modes(spark):
    target = spark.createDataFrame([("1", "t1"), ("2", "t2")], "k string, v string")
    batch = spark.createDataFrame([("2", "b2"), ("3", "b3"), (None, "bad")], "k string, v string")
    upd = {r.k: (r.v, r.origin) for r in upsert(target, batch, "k", "update").collect()}
    assert upd == {"1": ("t1", "target"), "2": ("b2", "both_batch_won"), "3": ("b3", "batch")}
    ign = {r.k: (r.v, r.origin) for r in upsert(target, batch, "k", "ignore").collect()}
    assert ign["2"] == ("t2", "both_target_kept")
    with pytest.raises(ValueError):
        upsert(target, batch, "k", "error")
    assert upsert(target, batch.filter("k = '3'"), "k", "error").count() == 3
