"""Periodic runs against brute force, on word sequences made up for the tests."""

import hashlib
import random

import numpy as np

from eduspark.llm import periodic_runs as runs


def brute_force(words):
    """start, length and period of all runs, by trying every period."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                continue
            stretch = words[start:i + q]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q))
            if len(stretch) >= max(12, 2 * q) and not smaller:
                found.append((start, len(stretch), q))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    repeats = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def made_words(rng):
    """Words of few kinds with planted loops, some with a loop of loops or an error."""
    words = rng.choices("abcdefghij"[:rng.randint(1, 10)], k=rng.randint(0, 60))
    for _ in range(rng.randint(0, 3)):
        root = rng.choices("abc", k=rng.randint(1, 9)) * rng.randint(1, 4) + rng.choices("ab", k=rng.randint(0, 2))
        loop = (root * rng.randint(2, 9))[:rng.randint(5, 90)]
        at = rng.randint(0, len(words))
        words[at:at] = loop
        if rng.random() < 0.3 and words:
            words[rng.randrange(len(words))] = "x"
    return words


def test_runs_of_many_texts(spark):
    rng = random.Random(5)
    texts = [made_words(rng) for _ in range(1200)]
    rows = [(k, " \n".join(words), "x", "y") for k, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    n = 0
    for row in runs.find_runs(docs).collect():
        want = brute_force(texts[row.doc_id])
        n += len(want)
        assert [tuple(r) for r in row.runs] == want, texts[row.doc_id]
        assert row.collapsed == collapsed(texts[row.doc_id], want)
    assert n > 1000


def test_blocks_do_not_change_the_runs(monkeypatch):
    rng = random.Random(6)
    texts = [[w.encode() for w in made_words(rng)] for _ in range(60)]
    together = list(runs._searched(texts))
    assert together == [x for words in texts for x in runs._searched([words])]


def test_one_word_very_often():
    n = 200_000
    assert runs.periodic_runs(np.array([0] * n + [n])).tolist() == [[0, n, 1]]
    words = np.concatenate([np.tile(np.arange(700), 300), [10 ** 6]])
    assert runs.periodic_runs(words).tolist() == [[0, 210_000, 700]]


def test_digests_and_odd_texts(spark):
    loop = "go on " * 6 + "漢字 " * 12
    rows = [(1, None), (2, ""), (3, " \t\r\n"), (None, loop), (None, loop), (4, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in runs.run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for k in (1, 2, 3):
        assert found[k][1:] == (0, None, None, None, None, sha(""), sha(""))
    assert found[4].collapsed_sha256 == sha("a b c")
    assert found[None][1:] == (2, 0, 12, 2, 6000, sha("0,12,2\n12,12,1\n"), sha("go on 漢字"))
    assert runs.run_digests(docs).count() == 6
    assert runs.run_digests(docs.limit(0)).collect() == []
