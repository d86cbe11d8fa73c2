"""Token counts against the tokenizers themselves, on small rows made up for the tests."""

import os

import pytest

from eduspark.llm import token_counts

SCHEMA = "doc_id long, text string, content string, n_tokens string"
TEXTS = ["Ein Haus am See.", "", None, " \n\t ", "<s> a </s> <|endoftext|> b", "漢字 ünï 🙂", "ab " * 30_000, "Ein Haus am See.",
         "Ein  Haus am See."]


@pytest.fixture(params=["piece_bpe_32k.model", "byte_bpe_50k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def count(tokenizer, text):
    if tokenizer.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return len(SentencePieceProcessor(model_file=tokenizer).encode(text or ""))
    from tokenizers import Tokenizer
    return len(Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids)


def counted(docs, tokenizer, cache):
    return sorted((str(r.doc_id), r.n_bytes, r.n_tokens)
                  for r in token_counts.count_tokens(docs, tokenizer, cache).collect())


def test_counts_and_cache(spark, tmp_path, tokenizer, monkeypatch):
    cache = str(tmp_path / "counts")
    rows = [(k, t, "x", "y") for k, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "no id", None, None), (None, "no id", None, None), (4, "repeated id", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = sorted((str(d), len((t or "").encode()), count(tokenizer, t)) for d, t, *_ in rows)
    assert counted(docs, tokenizer, cache) == want
    assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})

    encoded = []
    encode = token_counts._encoded
    monkeypatch.setattr(token_counts, "_encoded",
                        lambda texts, *rest: encoded.append(sorted(r.text for r in texts.collect())) or encode(texts, *rest))
    more = docs.unionByName(spark.createDataFrame([(90, "new text", "x", "y")] * 2, SCHEMA))
    assert counted(more, tokenizer, cache) == sorted([*want, *[("90", 8, count(tokenizer, "new text"))] * 2])
    assert encoded == [["new text"]]


def test_versions_share_a_cache(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Haus und Hof", "x", "y")], SCHEMA)
    for name in ("piece_bpe_32k.model", "byte_bpe_50k.json", "piece_bpe_32k.model"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        assert counted(docs, path, str(tmp_path / "counts")) == [("1", 12, count(path, "Haus und Hof"))]
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2


def test_empty_table(spark, tmp_path, tokenizer):
    assert counted(spark.createDataFrame([], SCHEMA), tokenizer, str(tmp_path / "counts")) == []
