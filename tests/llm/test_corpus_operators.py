"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eduspark.llm import exact_copies, licences, mixing, near_copies, packing, passages, quality, sharding, url_rules
from eduspark.llm.fingerprints import WORST, difference, digest, fingerprint, likeness
from eduspark.llm.suffixes import suffix_order
from eduspark.llm.words import hashed_words

SCHEMA = "doc_id long, text string, lang string, row string, size long"


def words(rng, n):
    return [rng.choice(["ka", "lo", "mi", "ta", "re", "su"]) + rng.choice(["n", "rt", "ss", "l"]) +
            rng.choice("aeiou") + str(rng.randint(0, 40)) for _ in range(n)]


def made_rows():
    """Copies, near copies, a shared passage, blanks, nulls, a repeated row and a
    repeated id; ``row`` and ``size`` clash with names that operators use."""
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.randint(1, 120))) for _ in range(40)]
    base = words(rng, 150)
    near = []
    for _ in range(6):
        copy = list(base)
        copy[rng.randrange(150)] = "changed"
        near.append(" ".join(copy))
    passage = " ".join(words(rng, 30))
    rows = texts + texts[:5] + near + [" ".join(base)]
    rows += [f"{texts[k][:50]} {passage} {texts[-k][:60]}" for k in range(4)]
    rows += ["", None, " \n\t", "  " + texts[0].replace(" ", "\n"), "ünï © 漢字", "a" * 5000, "ab " * 900]
    rows = [(k, t, "en", "x", 3) for k, t in enumerate(rows)]
    return rows + [rows[3], (4, "other text of a repeated id", "en", "x", 3), (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def stripped(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies(docs, empty):
    got = exact_copies.copy_groups(docs).collect()
    groups = {}
    for doc_id, text, *_ in made_rows():
        groups.setdefault(stripped(text), []).append((-len(text or ""), doc_id))
    want = sorted((str(d), str(min(g)[1]), len(g), hashlib.sha256(key.encode()).hexdigest())
                  for key, g in groups.items() for _, d in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(stripped(r.text) for r in left.collect()) == sorted(groups)
    assert exact_copies.copy_groups(empty).count() == exact_copies.drop_copies(empty).count() == 0


def common_words(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for k, y in enumerate(b):
            row.append(last[k] + 1 if x == y else max(last[k + 1], row[k]))
    return row[-1]


def words_of(text):
    return re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())


def test_near_copies(docs, empty, monkeypatch):
    sets = [(d, words_of(t)) for d, t, *_ in made_rows()]
    root = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            common = common_words(a, b) if root[i] != root[j] and min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) else -1
            if common >= 0.8 * (len(a) + len(b) - common):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    classes = {}
    for r, (d, _) in zip(root, sets, strict=True):
        classes.setdefault(r, []).append(d)
    want = sorted((str(d), str(min((x for x in c if x is not None), default=None)), len(c))
                  for c in classes.values() for d in c)
    for paired in (near_copies.PAIRED, 1):
        monkeypatch.setattr(near_copies, "PAIRED", paired)
        got = near_copies.near_copy_classes(docs).collect()
        assert sorted((str(r.doc_id), str(r.class_id), r.class_size) for r in got) == want
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() == len(classes)
    assert near_copies.near_copy_classes(empty).count() == 0


def test_near_copies_in_large_groups_keep_their_links(spark, monkeypatch):
    """Made-up beginnings of three texts with one changed word each: every one is near
    those of similar length, but not near all."""
    monkeypatch.setattr(near_copies, "PAIRED", 1)
    rows = []
    for text in (0, 3, 6):
        rng = random.Random(text)
        for k, n in enumerate(2 * list(range(40, 81))):
            beginning = [f"s{text}w{i}" for i in range(n)]
            beginning[rng.randrange(n)] = f"s{text}c{k}"
            rows.append((text * 1000 + k, " ".join(beginning)))
    got = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {d: d // 1000 * 1000 for d, _ in rows}


def test_alignment_of_words():
    rng = random.Random(15)
    for _ in range(300):
        a = [rng.randrange(60) for _ in range(rng.randint(1, 150))]
        b = [x for x in a if rng.random() > 0.08]
        for _ in range(rng.randint(0, 8)):
            b.insert(rng.randint(0, len(b)), rng.randrange(60))
        common = common_words(a, b)
        found = near_copies.alignment_distance(np.array(a, "u8"), np.array(b, "u8"))
        assert abs(found - (1 - common / (len(a) + len(b) - common))) <= 0.03


def test_edited_copies_are_found_among_real_texts(spark, data_root, monkeypatch):
    """Pairs of different texts with nine tenths of their words in common, however
    they are found, also where all groups count as large."""
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = {tuple(words_of(r.text)): r.doc_id for r in documents.orderBy("doc_id").collect()}
    counts = [(Counter(w), len(w), d) for w, d in texts.items() if len(w) >= 12]
    pairs = [(a[2], b[2]) for i, a in enumerate(counts) for b in counts[:i]
             if min(a[1], b[1]) >= 0.9 * max(a[1], b[1]) and (a[0] & b[0]).total() >= 0.9 * max(a[1], b[1])]
    assert len(pairs) > 40
    words = {d: w for w, d in texts.items()}
    for paired in (near_copies.PAIRED, 1):
        monkeypatch.setattr(near_copies, "PAIRED", paired)
        of = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(documents).collect()}
        assert sum(of[a] == of[b] for a, b in pairs) >= 0.95 * len(pairs)
        members = {}
        for d in words:
            members.setdefault(of[d], []).append(words[d])
        for group in members.values():
            for a in group if len(group) > 1 else ():
                assert any(common_words(a, b) >= 0.44 * (len(a) + len(b)) for b in group if b is not a)


def test_near_copies_in_any_script(spark):
    rng = random.Random(14)
    han = [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200)]
    plain = [x + "é" for x in words(rng, 60)]
    rows = ["".join(han), "".join([*han[:90], "。", "一", *han[91:]]), "".join(reversed(han)),
            " ".join(plain), "\u00a0".join(f"“{x.upper()}”—" for x in plain), " ".join(reversed(plain))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = near_copies.near_copy_classes(docs).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == [0, 0, 2, 3, 3, 5]


def test_words_of_a_text():
    texts = ["Straße, ÉTÉ x", "", "straße—«été»\u3000X", None, "漢字かな", "漢 字 か な", "ab", "ΟΔΟΣ", "οδος", "🙂é"]
    (found, starts), = hashed_words(pa.array(texts))
    got = [found[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
    assert [len(x) for x in got] == [3, 0, 3, 0, 4, 4, 1, 1, 1, 1]
    assert got[0] == got[2] and got[4] == got[5] and got[7] == got[8] and len(set(found.tolist())) == 10


@pytest.mark.parametrize("wide", [passages.WIDE, 0])
def test_repeated_passages(docs, empty, wide):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    want, seen = {}, set()
    for r in sorted(rows.collect(), key=lambda r: r.doc_id):
        text = (r.text or "").encode()
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 99):
            gone[k:k + 100] |= text[k:k + 100] in seen
            seen.add(text[k:k + 100])
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        want[r.doc_id] = (int(gone.sum()), spans, bytes(np.frombuffer(text, "u1")[~gone]))
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept))
           for r in passages.strip_repeated_passages(rows, wide).collect()}
    assert got == want
    assert passages.strip_repeated_passages(docs).count() == docs.count()
    assert passages.strip_repeated_passages(empty).count() == 0


def test_passages_of_rows_that_share_an_id(spark):
    rng = random.Random(16)
    own = [" ".join(words(rng, 60)) for _ in range(5)]
    rows = [(7, own[0]), (7, own[1] + own[1]), (None, own[2]), (None, own[3]), (9, own[4]), (9, own[4]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((str(r.doc_id), bytes(r.kept).decode()) for r in passages.strip_repeated_passages(docs).collect())
    assert got == sorted([("7", own[0]), ("7", own[1]), ("None", own[2]), ("None", own[3]), ("9", own[4]), ("9", ""),
                          ("None", "")])


def test_suffix_order():
    rng = np.random.default_rng(0)
    for _ in range(100):
        text = rng.integers(1, 4, rng.integers(1, 50))
        raw, depth = text.astype("u1").tobytes(), int(rng.integers(1, 60))
        cut = [raw[k:k + depth] for k in range(len(raw))]
        assert [cut[k] for k in suffix_order(text, depth)] == sorted(cut)


def test_shards(docs, empty):
    rows = sharding.shard_by_bytes(docs, shards=4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    sizes = [sum(r["size"] for r in rows if r.shard == k) for k in range(4)]
    assert sum(sizes) == sum(len((t or "").encode()) + 1 for _, t, *_ in made_rows())
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert sharding.shard_by_bytes(empty, shards=4).count() == 0


def test_url_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    urls = {"http://a.b.net/x": "net/", "https://M.Example.NET/en/1?q#f": "example.net/en/", "http://net/": "net/",
            "http://example.com/de/9": "example.com/de/", "http://example.com/den/9": None, "http://notnet/x": None,
            "http://xexample.com/de/": None, "http://w.org/fr/": "org/fr/", "no scheme.net/": None, "": None, None: None}
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate([*urls, "http://a.b.net/x"])],
                                  "page_id long, url string, host string")
    got = {r.page_id: r for r in url_rules.apply_url_rules(pages, rules).collect()}
    assert [got[k].rule for k in range(len(urls) + 1)] == [*urls.values(), "net/"]
    assert got[1].host == "m.example.net" and got[1].path == "/en/1" and got[1].verdict == "allow"
    assert (got[9].host, got[10].path, got[10].verdict) == ("", "", "allow")


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = 100
    rows = packing.pack_documents(docs, size=size).collect()
    want = []
    for doc_id, text, *_ in made_rows():
        ids = [*vocabulary.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
        want += [(str(doc_id), k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= size
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / size + 1
    assert packing.pack_documents(empty).count() == 0


def test_quality_network_learns(spark):
    rng = random.Random(3)
    texts = [" ".join(w + ("!!" if k % 3 == 0 else "") for w in words(rng, rng.randint(5, 60))) for k in range(300)]
    labels = [int(k % 3 != 0) for k in range(300)]
    network = quality.train([t.encode() for t in texts[:240]], labels[:240])
    right = [(network.score(t.encode()) >= 0.5) == bool(y) for t, y in zip(texts[240:], labels[240:])]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(network, F.col("text"))).collect())
    assert 0 < quality.train([], []).score(b"") < 1


def test_mixing_meets_targets(spark, empty):
    rng = random.Random(4)
    rows = [(k, " ".join(words(rng, 30)) if k % 4 else " ".join(rng.choice(["zxq", "qqz", "xzz"]) for _ in range(30)),
             "a" if k % 4 else "b") for k in range(400)] + [(None, None, None), (1, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    got = mixing.rated_documents(docs, docs.select("text", "domain"), {"a": 0.5, "b": 0.5}).collect()
    assert len(got) == len(rows) and min(r.rate for r in got) >= 0
    drawn = {d: sum(r.rate * r.tokens for r in got if r.domain == d) for d in "ab"}
    assert abs(drawn["a"] - drawn["b"]) < 0.1 * sum(drawn.values())
    mixed = mixing.mix_documents(docs, docs.select("text", "domain"), {"a": 0.5, "b": 0.5})
    assert mixed.columns == docs.columns and mixed.distinct().count() == len(rows)
    shares = {r.domain: r["count"] for r in mixed.groupBy("domain").count().collect()}
    assert 0.8 < shares["a"] / shares["b"] < 1.25
    assert mixing.mix_documents(empty, empty.select("text", F.col("lang").alias("domain"))).count() == 0


def test_rare_domains_are_mixed(spark):
    rng = random.Random(12)
    rows = [(k, " ".join(words(rng, 20)), "a") for k in range(3000)]
    rows += [(3000 + k, " ".join(rng.choice(["zxq", "qqz", "xzz"]) for _ in range(20)), "b") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.train_domains(docs, sample=20, least=5)
    assert model.names == ["a", "b"]
    assert [np.argmax(model.posterior(text.encode())) for _, text, _ in rows[-6:]] == [0, 0, 0, 1, 1, 1]
    with pytest.raises(ValueError, match="'c'"):
        mixing.rated_documents(docs, docs, {"a": 0.5, "c": 0.5})


def test_licences(spark, docs):
    rng = random.Random(6)
    filler = " ".join(words(rng, 40))
    rows = [f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}",
            f"{filler} released under THE mit license", "all rights are not reserved here", filler, "", None]
    texts = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(texts).collect()}
    assert [got[k].licence for k in range(6)] == ["Apache-2.0", "MIT", None, None, None, None]
    assert (got[0].coverage, got[0].first_word, got[0].n_words) == (1.0, 40, 8)
    assert licences.patience([1, 2, 9, 3, 4], [1, 2, 3, 8, 4]) == [(0, 0), (1, 1), (3, 2), (4, 4)]
    assert licences.scan_licences(docs).count() == docs.count()


def licences_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r for r in licences.scan_licences(docs).orderBy("doc_id").collect()]


@pytest.mark.parametrize("times", [1, 2, 3])
def test_notices_repeated_in_a_row(spark, times):
    filler = " ".join(words(random.Random(9), 60))
    notices = {"MIT": "Released under the MIT License. ", "Apache-2.0": "Licensed under the Apache License, Version 2.0. ",
               "proprietary": "All rights reserved. "}
    got = licences_of(spark, [f"{filler} {x * times} {filler}" for x in notices.values()])
    assert [(r.licence, r.coverage, r.first_word) for r in got] == [(x, 1.0, 60) for x in notices]


def test_short_notices(spark):
    filler = " ".join(words(random.Random(17), 30))
    notices = {"MIT License": "MIT", "MIT licensed": "MIT", "Apache 2.0 license": "Apache-2.0", "CC0 1.0 Universal": "CC0-1.0",
               "ISC License": "ISC", "Eclipse Public License v2.0": "EPL-2.0", "GPLv3": "GPL-3.0", "GNU GPL version 3": "GPL-3.0",
               "LGPLv2.1": "LGPL-2.1", "Eclipse Public License v 2.0": "EPL-2.0",
               "Boost Software License - Version 1.0": "BSL-1.0", "Eclipse Public License v 1.0": None, "a public license": None}
    assert [r.licence for r in licences_of(spark, [f"{filler} {x} {filler}" for x in notices])] == list(notices.values())


def test_notices_are_told_apart_by_their_names(spark):
    notices = {
        "Released under the BSD License": "BSD", "Released under the MIT License": "MIT",
        "Released under the XYZ License": None,
        "Licensed by Someone under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Licensed under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License":
            "CC-BY-SA-4.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    }
    assert [r.licence for r in licences_of(spark, [f"ka lo. {x}. mi ta" for x in notices])] == [*notices.values()]


def test_standard_headers_are_notices(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version.")
    headers = {
        gpl.format("", 3): "GPL-3.0", gpl.format("", 2): "GPL-2.0", gpl.format("Lesser ", "2.1"): "LGPL-2.1",
        gpl.format("Affero ", 3): "AGPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0",
        "Apache License\nVersion 2.0, January 2004": "Apache-2.0", "MIT License\n\nCopyright (c) 2020 A B": "MIT",
        "BSD 3-Clause License": "BSD", "Mozilla Public License Version 2.0": "MPL-2.0",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License": "CC-BY-NC-4.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "CC-BY-SA-4.0",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    }
    assert [r.licence for r in licences_of(spark, [f"ka lo. {x} mi ta" for x in headers])] == [*headers.values()]


def test_every_notice_is_returned(spark):
    filler = " ".join(words(random.Random(9), 30))
    got, none = licences_of(spark, [
        f"Licensed under the Apache License, Version 2.0. {filler} Licensed under CC BY-NC 4.0. {filler} "
        f"All rights reserved. GNU Lesser General Public License, version 2.1. All rights reserved.", filler])
    assert (got.licence, got.first_word, got.n_words) == ("Apache-2.0", 0, 8)
    assert sorted((x.first_word, x.licence) for x in got.notices) == [
        (0, "Apache-2.0"), (38, "CC-BY-NC-4.0"), (75, "proprietary"), (78, "LGPL-2.1"), (86, "proprietary")]
    assert (none.licence, none.coverage, none.notices) == (None, 0.0, [])


def test_fingerprints(spark, docs, empty):
    rng = random.Random(8)
    a, b = (" ".join(words(rng, 400)).encode() for _ in range(2))
    edited = a[:len(a) * 9 // 10] + b[:len(a) // 10]
    assert digest(a) == digest(bytes(a)) and difference(digest(a), digest(a)) == 0
    assert 0 < difference(digest(a), digest(edited)) < difference(digest(a), digest(b)) <= WORST
    marked = docs.select("text", fingerprint("text").alias("f"))
    assert marked.where("f is null").count() == 0 and fingerprint("text") is not None
    assert marked.where("coalesce(text, '') = ''").select("f").distinct().count() == 1
    assert {r[0] for r in marked.select(likeness("f", "f")).collect()} == {1.0}
    assert empty.select(fingerprint("text")).count() == 0


def test_a_missed_target_is_reported(spark):
    """No rates give a domain more than its only texts hold, if these belong half to another."""
    found = spark.createDataFrame([(100, [0.5, 0.5])] * 4, "tokens long, domains array<double>")
    with pytest.warns(UserWarning, match="misses its target"):
        mixing.fit_rates(found, np.array([0.9, 0.1]))
