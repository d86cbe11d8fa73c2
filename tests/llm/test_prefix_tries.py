"""The prefix trie against brute force, on conversations made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from eduspark.llm import prefix_tries

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth string"


def made_turns(rng, conversations, longest=5):
    """Few distinct turns, so that conversations share beginnings and repeat."""
    said = [("user", "hej"), ("user", "hallå"), ("user", None), (None, "hej"), ("assistant", "漢字"), ("userh", "ej")]
    return [(c, t or None, *rng.choice(said), "x", "y")
            for c in conversations for t in range(rng.randint(1, longest))]


def brute_force(rows, extra=()):
    conversations = {c: [] for c in extra}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, found in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = sorted(c for c in found if len(conversations[c]) == len(node))
        out.append((
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
            sum(len(x) == len(node) + 1 for x in below),
            sum(not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, extra=None):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    named = None if extra is None else spark.createDataFrame([(c, "z") for c in extra], "conv_id long, turn string")
    return sorted(map(tuple, prefix_tries.prefix_trie(turns, named).collect()), key=str)


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_all_nodes(spark, batch):
    rng = random.Random(batch)
    rows = made_turns(rng, range(-3, 60))
    rows += [(100, t, "user", "long" * 50, None, None) for t in range(300)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        assert found(spark, rows) == brute_force(rows)
        extra = {r[0] for r in rows} | {200, 201}
        assert found(spark, rows, extra) == brute_force(rows, extra)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_few_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, 1, "user", "lost", None, None)]) == []
    assert found(spark, [], [7]) == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]
    repeated = [(1, 0, "user", "a", None, None)] * 2
    assert found(spark, repeated) == brute_force(repeated)


def test_shards_add_up_wherever_they_are_cut():
    """BASE and CHECK lead to every beginning and to no other."""
    rng = np.random.default_rng(1)
    for _ in range(200):
        rows = sorted({tuple(rng.integers(1, 9, rng.integers(0, 7)).tolist()) for _ in range(rng.integers(1, 40))})
        starts = np.cumsum([0, *map(len, rows)])
        base, check = prefix_tries.pack(np.array([x for row in rows for x in row], "i8"), starts)
        known, reached = {row[:d] for row in rows for d in range(len(row) + 1)}, {(): 0}
        for beginning in sorted(known, key=len):
            for c in range(1, 9):
                t = base[reached[beginning]] + c
                if 0 <= t < len(check) and check[t] == reached[beginning]:
                    reached[*beginning, c] = int(t)
        assert set(reached) == known and len(set(reached.values())) == len(known)
