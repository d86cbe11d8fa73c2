"""Removal of long passages that also occur earlier in the corpus.

Sorting every suffix of a corpus would shuffle it many times over, so only text
that can repeat is sorted. Every window of LENGTH bytes is named by the smallest
hash of the short strings inside it; equal windows have equal names, wherever
they are, and neighbouring windows mostly share theirs, so a document becomes a
list of runs. Runs whose name occurs once are unique and drop out. Runs with
equal text collapse to the earliest one. The runs that remain are dealt to tasks
by name, and each task sorts the suffixes of its runs by the difference-cover
method and compares neighbours: windows that agree stand together, and all but
the earliest are repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .stored import stored
from .suffixes import suffix_order
from .words import _power_tables, mix

#: Bytes of a repeated string, and of the short strings that name windows.
LENGTH, NAMING = 100, 40
WINDOWS = LENGTH - NAMING + 1
#: Bits of the filter that holds the repeated names (16 MB); names that pass it
#: by chance are told apart later.
FILTER_BITS = 1 << 27
#: Bytes of text whose suffixes one task sorts together, and of one name's runs
#: above which its windows are compared by their digests instead.
SORTED, WIDE = 2 << 20, 32 << 20
#: Bytes scanned at a time, and the bits that a place in such a block needs.
BLOCK, PLACE_BITS = 1 << 19, 20
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, "u8")
_STRIPPED = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                          T.StructField("kept", T.BinaryType())])
_PASSES = "pmod({0}, %dL)" % FILTER_BITS


def _string_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every place."""
    up, down = _power_tables(len(text) + 1)
    total = np.concatenate([np.zeros(1, "u8"), np.cumsum(_VALUES[text] * up[:len(text)])])
    return mix((total[size:] - total[:-size]) * down[:len(text) - size + 1])


def runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the runs of windows, their first window and their windows.

    A run is all windows in a row whose smallest hash is that of the same place,
    the leftmost of equal ones; so no run has more than WINDOWS windows."""
    hashes = _string_hashes(text, NAMING)
    bits = np.uint64(PLACE_BITS)
    least = hashes >> bits << bits | np.arange(len(hashes), dtype="u8")
    width = 1
    while 2 * width <= WINDOWS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < WINDOWS:
        least = np.minimum(least[:width - WINDOWS], least[WINDOWS - width:])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return hashes[least[first] & (np.uint64(1) << bits) - np.uint64(1)], first, np.diff(first, append=len(least))


def _runs_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """doc_id, bytes, and the runs of each text that has a window, a block at a
    time; where a block ends a run is only split in two."""
    for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
        text = np.frombuffer(value.as_buffer(), "u1") if value.is_valid else np.zeros(0, "u1")
        for at in range(0, len(text) - LENGTH + 1, BLOCK):
            names, first, count = runs(text[at:at + BLOCK + LENGTH - 1])
            yield doc_id, text, names, first + at, count


def _filter_of(keys: DataFrame) -> np.ndarray:
    """Bit filter of the column ``key``, of fixed size."""
    at = _PASSES.format("key")
    words = (keys.select(F.expr(f"cast({at} div 64 as int)").alias("word"),
                         F.expr(f"shiftleft(1L, cast({at} % 64 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, "u8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view("u8")
    return bits


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _names(docs: DataFrame) -> DataFrame:
    """name and n: how many runs have each name."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [names for _, _, names, _, _ in _runs_of(batch)]
            if found:
                names, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names.view("i8")), pa.array(n)], ["name", "n"])

    return docs.mapInArrow(scan, "name long, n long")


def _repeating_runs(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """name, doc_id, first, size and text digest of the runs whose name may repeat.
    Only runs of one name are compared by their digests, so 64 bits tell them apart."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], [], []]
            for doc_id, text, names, first, count in _runs_of(batch):
                may = _passes(bits, names)
                first, size = first[may], count[may] + LENGTH - 1
                out[0].append(names[may].view("i8"))
                out[1].append(np.full(len(first), doc_id, "i8"))
                out[2].append(first)
                out[3].append(size)
                out[4] += [hashlib.blake2b(text[a:a + n], digest_size=8).digest()
                           for a, n in zip(first.tolist(), size.tolist())]
            if out[4]:
                yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(x)) for x in out[:4]),
                                                  pa.array(np.frombuffer(b"".join(out[4]), "i8"))],
                                                 ["name", "doc_id", "first", "size", "digest"])

    return docs.mapInArrow(scan, "name long, doc_id long, first long, size long, digest long")


def _run_texts(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """name, doc_id, first and text of the runs that the filter names by place.
    One that passes by chance is a true run as well and does no harm."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, names, first, count in _runs_of(batch):
                key = np.uint64((doc_id ^ doc_id << 13) & 0xFFFFFFFFFFFFFFFF)
                for k in np.flatnonzero(_passes(bits, names ^ first.astype("u8") ^ key)).tolist():
                    a = int(first[k])
                    out.append((int(names[k].view("i8")), doc_id, a, text[a:a + int(count[k]) + LENGTH - 1].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["name", "doc_id", "first", "text"])

    return docs.mapInArrow(scan, "name long, doc_id long, first long, text binary")


def repeated_windows(texts: list[bytes], doc_ids: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans (doc_id, start, end) covered by windows that also start earlier in
    one of ``texts``, by sorting all their suffixes."""
    sizes = np.array([len(x) for x in texts])
    joined = np.frombuffer(b"".join(texts) + b"\0" * 8, "u1")
    order = suffix_order(joined[:-8].astype("i8") + 1, LENGTH + 2)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
    order = order[left[order] >= LENGTH]
    words = np.ndarray(len(joined) - 7, "u8", joined, strides=(1,))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = words[order + at]
        new[1:] |= word[1:] != word[:-1]
    ids, doc = np.unique(doc_ids, return_inverse=True)
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = (np.repeat(doc, sizes) << 40) + np.repeat(firsts, sizes) + np.arange(sizes.sum()) - begin
    place = place[order]
    earliest = np.minimum.reduceat(place, np.flatnonzero(new)) if len(place) else place
    again = np.sort(place[place > earliest[np.cumsum(new) - 1]])
    if len(again):
        cut = np.flatnonzero(np.diff(again) > 1) + 1
        for a, b in zip(again[np.concatenate([[0], cut])].tolist(),
                        again[np.concatenate([cut - 1, [len(again) - 1]])].tolist()):
            yield int(ids[a >> 40]), a & (1 << 40) - 1, (b & (1 << 40) - 1) + LENGTH


def _sorted_spans(texts: DataFrame) -> DataFrame:
    """Repeated spans among runs of the same name; whole names are sorted together."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: list[tuple]) -> pa.RecordBatch:
            _, ids, firsts, text = zip(*rows, strict=True)
            found = list(repeated_windows(list(text), np.array(ids), np.array(firsts)))
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)],
                                              ["doc_id", "start", "end"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SORTED and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield spans(rows)

    return texts.repartition("name").sortWithinPartitions("name").mapInArrow(scan, "doc_id long, start long, end long")


def _digested_spans(texts: DataFrame) -> DataFrame:
    """The same for names with too much text for one task: every window becomes
    a row with its digest, and the earliest row of each digest is found by a
    grouped minimum."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, doc_id, first, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n = len(text) - LENGTH + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashlib.blake2b(text[k:k + LENGTH], digest_size=16).digest() for k in range(n)],
                              pa.binary()), pa.array(np.full(n, doc_id)), pa.array(np.arange(first, first + n))],
                    ["digest", "doc_id", "start"])

    windows = stored(texts.mapInArrow(scan, "digest binary, doc_id long, start long"), "windows")
    earliest = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("e"))
    return (windows.join(earliest, "digest").where("struct(doc_id, start) > e")
            .select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))


def _repeated_spans(docs: DataFrame, wide: int) -> DataFrame:
    """doc_id, start, end of text that is covered by repeated windows."""
    names = _names(docs).groupBy("name").agg(F.sum("n").alias("n")).where("n > 1")
    found = stored(_repeating_runs(docs, _filter_of(names.select(F.col("name").alias("key")))), "runs")
    earliest = stored(found.groupBy("name", "digest").agg(
        F.min(F.struct("doc_id", "first")).alias("e"), F.first("size").alias("size"), F.count("*").alias("n")),
        "earliest")
    copies = (found.join(earliest.where("n > 1").select("name", "digest", "e"), ["name", "digest"])
              .where("struct(doc_id, first) > e")
              .select("doc_id", F.col("first").alias("start"), F.expr("first + size").alias("end")))

    # Different runs of one name may still share windows.
    mixed = stored(earliest.groupBy("name").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
                   .where("n > 1"), "names")
    key = "name ^ e.first ^ e.doc_id ^ shiftleft(e.doc_id, 13)"
    texts = stored(_run_texts(docs, _filter_of(earliest.join(mixed.select("name"), "name")
                                               .select(F.expr(key).alias("key")))), "run-texts")
    heavy = mixed.where(f"bytes > {wide}").select("name")
    spans = copies.unionByName(_sorted_spans(texts.join(heavy, "name", "left_anti")))
    if not heavy.isEmpty():
        spans = spans.unionByName(_digested_spans(texts.join(heavy, "name", "left_semi").select(texts.columns)))
    return spans


@F.arrow_udf(_STRIPPED)
def _strip(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed, count, kept = [], [], []
    for value, cuts in zip(texts.cast(pa.large_binary()), spans.to_pylist(), strict=True):
        text = value.as_buffer().to_pybytes() if value.is_valid else b""
        parts, at, n = [], 0, 0
        for cut in sorted((c["start"], c["end"]) for c in cuts or []):
            if cut[0] > at or not n:
                parts.append(text[at:cut[0]])
                n += 1
            at = max(at, cut[1])
        kept.append(b"".join([*parts, text[at:]]))
        removed.append(len(text) - len(kept[-1]))
        count.append(n)
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                                       pa.array(kept, pa.binary())], _STRIPPED.names)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with a key that no other row has, in the order of doc_id.

    An id serves as its own key unless some row lacks one or shares it. Then all rows
    are sorted by id and text, null first, and numbered."""
    docs = docs.select("doc_id", "text")
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("key", F.col("doc_id"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    return stored(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("key", F.monotonically_increasing_id()), "numbered")


def strip_repeated_passages(docs: DataFrame, wide: int = WIDE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_removed, n_spans, kept.

    Every byte is removed that lies in a string of LENGTH bytes which also
    starts earlier: in a document with a smaller doc_id, or before it in the same
    one. All strings are judged on the texts as given. ``kept`` holds the bytes
    that remain; a cut may fall inside a character. Null counts as empty, texts
    under LENGTH bytes stay whole. A null id comes before all others. Rows of one id
    follow each other in a fixed order, so of a repeated row the first stays whole.
    ``wide`` is the most text that one task sorts for a single name."""
    keyed = _keyed(docs)
    spans = (_repeated_spans(keyed.select(F.col("key").alias("doc_id"), "text"), wide)
             .groupBy(F.col("doc_id").alias("key")).agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return keyed.join(spans, "key", "left").select("doc_id", _strip("text", "spans").alias("s")).select("doc_id", "s.*")
