"""Near-duplicate documents by order-preserving min-hash.

A text is its sequence of five-word shingles, repeated ones labelled with their
occurrence. Each sketch takes the few shingles that a random order puts first
and keeps them in text order, so texts share a sketch when they share those
shingles in the same order: likely for small edits, unlikely for a reshuffled
text. Texts that share a sketch are candidates, and a banded alignment of their
words decides: aligned words over all distinct places must reach the threshold.

Equal word sequences are collapsed first. A sketch shared by very many texts
makes no list of pairs: each text is aligned with the most typical one. Where that
leaves several classes, blocks of the texts are compared within tasks: the words
that two texts have in common, in any order, bound what an alignment can find, so
only pairs of different classes that may be near copies are aligned."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components
from .stored import stored
from .words import hashed_words, mix, shingles

WORDS, THRESHOLD = 5, 0.8
#: Sketches for each text, and shingles in each: texts that differ in one word of
#: twelve share at least one with a probability of 0.98.
SKETCHES, PICKED = 16, 2
#: Most texts of a shared sketch that are compared in pairs.
PAIRED = 32
#: Words of the texts that a task holds against others at once, unless one text is longer.
BLOCK = 1 << 20
#: Words between two common shingles that are aligned at once.
GAP = 1 << 14
_SALTS = mix(np.arange(1, SKETCHES + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15))
_SKETCH = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("n", T.IntegerType()),
                        T.StructField("sketches", T.ArrayType(T.LongType()))])


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Shingles in text order; the k-th occurrence of one differs from the others."""
    found = shingles(words, WORDS)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return found
    first = np.flatnonzero(new)
    occurrence = np.arange(len(found)) - first[np.cumsum(new) - 1]
    label = np.empty(len(found), "u8")
    label[order] = occurrence
    return np.where(label > 0, mix(found + label * np.uint64(0xD6E8FEB86659FD93)), found)


def sequence_key(words: np.ndarray) -> bytes:
    """128 bits that name a sequence of words."""
    place = np.arange(1, len(words) + 1, dtype="u8")
    return b"".join(int(mix(words + place * salt).sum(dtype="u8")).to_bytes(8, "big") for salt in _SALTS[:2])


def sketches(sequence: np.ndarray) -> np.ndarray:
    """For each random order the hash of its first shingles, kept in text order."""
    picked = min(PICKED, len(sequence))
    places = np.empty((SKETCHES, picked), "i8")
    for k, salt in enumerate(_SALTS):
        order = (sequence ^ salt) * np.uint64(0x9FB21C651E98DF25)
        order ^= order >> np.uint64(32)
        places[k] = np.argpartition(order, picked - 1)[:picked]
    places.sort(1)
    value = np.arange(SKETCHES, dtype="u8")
    for column in sequence[places].T:
        value = value * np.uint64(0x100000001B3) ^ column
    return mix(value)


def _rising(places: np.ndarray) -> np.ndarray:
    """Which of ``places`` make up a longest rising run."""
    if (np.diff(places) > 0).all():
        return np.arange(len(places))
    tails, ends, before = [], [], []
    for i, x in enumerate(places.tolist()):
        k = bisect_left(tails, x)
        tails[k:k + 1], ends[k:k + 1] = [x], [i]
        before.append(ends[k - 1] if k else -1)
    chain, i = [], ends[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return np.array(chain[::-1])


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    if len(a) > GAP or len(b) > GAP:
        return sum(_common(a[k:k + GAP], b[k:k + GAP]) for k in range(0, min(len(a), len(b)), GAP))
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = rest = (1 << len(a)) - 1
    for word in b:
        if found := rest & places.get(word, 0):
            rest = (rest + found | rest - found) & every
    return len(a) - rest.bit_count()


def alignment_distance(a: np.ndarray, b: np.ndarray, band: float = 0.4) -> float:
    """1 minus aligned words over all distinct places of two sequences of words.

    Common shingles are aligned first, then the words between them. Matches further
    from the diagonal than any alignment within the distance ``band`` can hold are
    not used, so larger distances may come out too large."""
    if not len(a) or not len(b):
        return float(len(a) != len(b))
    width = int(band / (2 - band) * (len(a) + len(b))) + 1
    left, right = labelled_shingles(a), labelled_shingles(b)
    order = np.argsort(right)
    place = order[np.minimum(np.searchsorted(right, left, sorter=order), len(right) - 1)]
    at = np.flatnonzero((right[place] == left) & (np.abs(place - np.arange(len(left))) <= width))
    at = at[_rising(place[at])] if len(at) else at
    size = min(WORDS, len(a), len(b))
    # Edges stand for common shingles before the first word and after the last.
    i, j = (np.concatenate([[-size], x, [n]]) for x, n in ((at, len(a)), (place[at], len(b))))
    common = int(np.minimum(np.minimum(np.diff(i), np.diff(j)), size)[1:].sum())
    between = np.flatnonzero((np.diff(i) > size) & (np.diff(j) > size))
    for k in between.tolist():
        common += _common(a[i[k] + size:i[k + 1]].tolist(), b[j[k] + size:j[k + 1]].tolist())
    return 1 - common / (len(a) + len(b) - common)


def _texts(texts: pa.Array):
    for words, starts in hashed_words(texts):
        for lo, hi in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield words[lo:hi]


@F.arrow_udf(_SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    keys, sizes, found = [], np.empty(len(texts), "i4"), np.empty((len(texts), SKETCHES), "u8")
    for k, words in enumerate(_texts(texts)):
        keys.append(sequence_key(words))
        sizes[k], found[k] = len(words), sketches(labelled_shingles(words))
    ends = np.arange(len(texts) + 1, dtype="i4") * SKETCHES
    return pa.StructArray.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(sizes),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view("i8").ravel()))], ["key", "n", "sketches"])


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _words(texts: pa.Array) -> pa.Array:
    return pa.array([own.astype("u4").view("i4") for own in _texts(texts)], pa.list_(pa.int32()))


def _numbers(words: pa.ListScalar) -> np.ndarray:
    return words.values.to_numpy().view("u4").astype("u8")


@F.arrow_udf(T.DoubleType())
def _distance(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([alignment_distance(_numbers(a), _numbers(b)) for a, b in zip(left, right, strict=True)],
                    pa.float64())


def _bags(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words of many texts, sorted by ``owner`` and labelled with their occurrence:
    what two texts have in common are then equal values."""
    order = np.lexsort((words, owner))
    ranked = words[order]
    new = np.concatenate([[True], (ranked[1:] != ranked[:-1]) | (owner[order][1:] != owner[order][:-1])])
    first = np.flatnonzero(new)
    return ranked.astype("u8") << np.uint64(32) | (np.arange(len(words)) - first[np.cumsum(new) - 1]).astype("u8")


def _block_links(block: pa.Table) -> pa.Table:
    """Links (a, b) that join the classes of a block (id, class, outer, asks, words).

    Each text that ``asks`` is held against those that do not, the likeliest first.
    A link makes two classes one, and texts of one class are not aligned. Two outer
    texts both ask, and the one with the smaller id is heard."""
    apart = 1 - THRESHOLD
    lists = block["words"].combine_chunks()
    flat, starts = lists.values.to_numpy().view("u4"), lists.offsets.to_numpy()
    ids, classes, outer, asks = (block[c].to_numpy() for c in ("id", "class", "outer", "asks"))
    classes, sizes, held = classes.copy(), np.diff(starts), np.flatnonzero(~asks)
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, bags = np.unique(_bags(flat[starts[0]:starts[-1]], owner), return_inverse=True)

    # For each word the held texts that have it, one word after the other.
    of_held = ~asks[owner]
    holders = np.searchsorted(held, owner[of_held][np.argsort(bags[of_held], kind="stable")])
    held_by = np.bincount(bags[of_held], minlength=int(bags.max(initial=-1)) + 1)
    ends = np.cumsum(held_by)

    def in_common(bag: np.ndarray) -> np.ndarray:
        """How many words of ``bag`` each held text has."""
        count = held_by[bag]
        at = np.arange(count.sum()) + np.repeat(ends[bag] - np.cumsum(count), count)
        return np.bincount(holders[at], minlength=len(held))

    links = []
    for u in np.flatnonzero(asks).tolist():
        bag = bags[starts[u] - starts[0]:starts[u + 1] - starts[0]]
        wanted = (classes[held] != classes[u]) & (~outer[held] | (ids[held] > ids[u]))
        # A near copy lacks at most so many words, so it has some of the rarest.
        lacking = int(np.ceil(apart * len(bag)))
        rare = bag[np.argsort(held_by[bag])[:2 * lacking + 1]]
        if not (wanted & (in_common(rare) >= len(rare) - lacking)).any():
            continue
        common = in_common(bag)
        distance = 1 - common / np.maximum(sizes[u] + sizes[held] - common, 1)
        near = np.flatnonzero(wanted & (distance <= apart))
        near = held[near[np.argsort(distance[near], kind="stable")]]
        while len(near):
            x = near[0]
            if alignment_distance(*(flat[starts[k]:starts[k + 1]].astype("u8") for k in (u, x))) <= apart:
                links.append((ids[u], ids[x]))
                classes[classes == classes[x]] = classes[u]
            near = near[1:][classes[near[1:]] != classes[u]]
    return pa.table({c: pa.array([link[k] for link in links], pa.int64()) for k, c in enumerate(("a", "b"))})


def _with_words(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with a_words and b_words."""
    for c in ("a", "b"):
        pairs = pairs.join(sequences.select(F.col("id").alias(c), F.col("words").alias(f"{c}_words")), c)
    return pairs


def _aligned(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their distance."""
    return stored(_with_words(pairs, sequences).select("a", "b", _distance("a_words", "b_words").alias("distance")),
                  "distances")


def _centred(members: DataFrame) -> DataFrame:
    """``members`` (id, n, sketch) of the sketches that several texts share, with the
    number of sharers and the centre: the text that shares its sketches with most
    others."""
    shared = members.groupBy("sketch").agg(F.count("*").alias("sharers")).where("sharers > 1")
    members = stored(members.join(shared, "sketch"), "sharing")
    renown = members.groupBy("id").agg(F.sum("sharers").alias("renown"))
    centres = (members.join(renown, "id").groupBy("sketch").agg(F.max(F.struct("renown", "id", "n")).alias("c"))
               .select("sketch", F.col("c.id").alias("centre"), F.col("c.n").alias("centre_n")))
    return stored(members.join(centres, "sketch"), "sharing")


def _crowd_links(crowds: DataFrame, sequences: DataFrame) -> DataFrame:
    """Links (a, b) that join the classes of large groups (centre, id, n, class).

    Each text outside the class of its centre is held against all texts of the
    group. Both sides are dealt into parts, and each task takes one part of each."""
    rows = crowds.select("centre", "id", "n", "class").distinct()
    home = rows.where("id = centre").select("centre", F.col("class").alias("home"))
    rows = stored(rows.join(home, "centre").withColumn("outer", F.expr("class != home")).drop("home"), "crowds")
    parts = rows.groupBy("centre").agg(F.ceil(F.sum("n") * 2 / BLOCK).alias("parts"),
                                       F.ceil(F.sum(F.expr("if(outer, n, 0)")) * 2 / BLOCK).alias("outer_parts"))
    rows = rows.join(parts.where("outer_parts > 0"), "centre")
    held = rows.select("centre", "id", "class", "outer", F.lit(False).alias("asks"),
                       F.expr("pmod(xxhash64(id), parts)").alias("part"),
                       F.expr("explode(sequence(0, outer_parts - 1))").alias("outer_part"))
    asking = rows.where("outer").select("centre", "id", "class", "outer", F.lit(True).alias("asks"),
                                        F.expr("explode(sequence(0, parts - 1))").alias("part"),
                                        F.expr("pmod(xxhash64(id), outer_parts)").alias("outer_part"))
    return stored(held.unionByName(asking).join(sequences, "id").groupBy("centre", "part", "outer_part")
                  .applyInArrow(_block_links, "a long, b long"), "links")


def _near_links(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of different texts that are near copies.

    ``texts`` has id, doc_id, text_hash, n and sketches of every distinct text.
    In each group of texts that share a sketch, all are aligned with the centre.
    A text within the threshold of the centre is linked. The others may be linked
    among each other or with a linked one. In small groups the triangle inequality
    leaves few such pairs; large ones with several classes are compared in blocks."""
    apart = 1 - THRESHOLD
    members = _centred(texts.select("id", "n", F.explode("sketches").alias("sketch")))

    wanted = members.select("id").distinct().join(texts, "id").select("id", "doc_id", "text_hash")
    same = F.expr("d.doc_id <=> w.doc_id and xxhash64(d.text) = w.text_hash")
    sequences = stored(docs.select("doc_id", "text").alias("d").join(wanted.alias("w"), same)
                       .select("id", _words("text").alias("words")).dropDuplicates(["id"]), "sequences")
    # Only sizes that allow twice the distance: small groups need those, too.
    reachable = f"least(n, centre_n) >= greatest(n, centre_n) * {1 - 2 * apart}"
    spokes = _aligned(members.where("id != centre").where(reachable)
                      .select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), sequences)
    near = spokes.where(F.col("distance") <= apart).select("a", "b")
    roots = components(near)
    placed = stored(members.join(spokes, F.expr("id = a and centre = b"), "left")
                    .join(roots, F.col("id") == F.col("node"), "left")
                    .select("sketch", "sharers", "centre", "id", "n", F.coalesce("root", "id").alias("class"),
                            F.expr("if(id = centre, 0, coalesce(distance, 1))").alias("d")), "placed")

    few = placed.where(F.col("sharers") <= PAIRED)
    rest = few.where(F.col("d") > apart).alias("u").join(few.alias("x"), F.expr(f"""
        u.sketch = x.sketch and u.class != x.class
        and least(u.n, x.n) >= greatest(u.n, x.n) * {THRESHOLD}
        and if(x.d > {apart}, u.id < x.id, u.d - x.d <= {apart})"""))
    rest = _aligned(rest.select(F.expr("u.id").alias("a"), F.expr("x.id").alias("b")).distinct(), sequences)
    links = near.unionByName(rest.where(F.col("distance") <= apart).select("a", "b"))
    return links.unionByName(_crowd_links(placed.where(F.col("sharers") > PAIRED), sequences))


def _classes(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, class_id, class_size for every row."""
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketch("text").alias("s"))
                  .select("doc_id", "text_hash", "s.*"), "sketches")
    texts = stored(rows.groupBy("key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("r"),
        F.first("n").alias("n"), F.first("sketches").alias("sketches"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("id"), "key", "r.doc_id", "r.text_hash", "n", "sketches", "copies"),
        "texts")
    roots = components(_near_links(docs, texts))
    rooted = texts.join(roots, F.col("id") == F.col("node"), "left").select(
        "key", "doc_id", "copies", F.coalesce("root", "id").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    keyed = rooted.select("key", "root").join(classes, "root").drop("root")
    return rows.select("doc_id", "text_hash", "key").join(keyed, "key").drop("key")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, class_size, kept.

    ``class_id`` is the smallest doc_id of all documents linked with this one,
    directly or through others; that document is the one kept. Two texts are linked
    if they have four fifths of their distinct places in common, word by word in
    order. Case, punctuation and white space do not count. Texts under five words
    only match when equal; null, empty and wordless texts are equal. A class
    of rows with null ids has a null class_id."""
    return _classes(docs).select(
        "doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest doc_id, and
    all columns unchanged. Rows that repeat both its id and text leave one."""
    kept = stored(_classes(docs).where("doc_id <=> class_id")
                  .groupBy("doc_id", "text_hash").count(), "kept")
    hashed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.expr("d.doc_id <=> k.doc_id and d.text_hash = k.text_hash")
    left = hashed.alias("d").join(kept.alias("k"), same, "left_semi")
    if not kept.where("count > 1").isEmpty():
        left = left.dropDuplicates(["doc_id", "text_hash"])
    return left.select("row.*")
