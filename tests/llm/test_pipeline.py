"""The whole corpus pipeline, on small tables made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, rate double, key string"


def made_documents(rng):
    """Good prose, junk, copies, near copies, odd rows; the last columns clash with
    names that the stages use."""
    good = lambda n: " ".join(rng.choice(["the", "river", "rises", "after", "heavy", "rain", "and", "people", "walk"])
                              + rng.choice(["", "", "s", "ed"]) for _ in range(n))
    junk = lambda n: "".join(rng.choice("#$%&*@!~^0123456789") for _ in range(6 * n))
    rows = [(good(80), 1) for _ in range(60)] + [(junk(80), 0) for _ in range(60)]
    rows += [rows[0]] * 3 + [(rows[1][0] + " indeed", 1), ("", None), (None, None), (good(4000), 1)]
    docs = [(k, t, rng.choice(["en", "sv", None]), "web", len(t or ""), 0.5, None, "x") for k, (t, _) in enumerate(rows)]
    labels = [(k, label) for k, (_, label) in enumerate(rows) if label is not None]
    return [*docs, docs[2], (None, good(50), None, None, None, None, None, None)], labels


def tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    docs, labels = made_documents(random.Random(3))
    folder = tables(spark, tmp_path, docs, labels)
    quality = dict(labels)
    now, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, now, folder).write.parquet(f"{tmp_path}/stage{k}")
        now = spark.read.parquet(f"{tmp_path}/stage{k}")
        kept[name] = [r.doc_id for r in now.collect()]
        if name != "packing":
            assert now.columns == SCHEMA.replace(",", "").split()[::2]
    good = [k for k, label in quality.items() if label]
    assert sum(k in set(kept["quality"]) for k in good) > 0.9 * len(good)
    assert not any(quality.get(k) == 0 for k in kept["quality"])
    assert len({0, 120, 121, 122} & set(kept["exact copies"])) == 1 and kept["exact copies"].count(2) == 1
    assert {1, 123} <= set(kept["exact copies"]) and len({1, 123} & set(kept["near copies"])) == 1
    assert set(kept["mixing"]) == set(kept["near copies"]) == set(kept["packing"])


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "")] * 3])
def test_hardly_any_documents(spark, tmp_path, rows):
    folder = tables(spark, tmp_path, [(*r, None, None, None, None, None, None) for r in rows], [])
    assert corpus_pipeline.run(spark, folder).count() <= 1
