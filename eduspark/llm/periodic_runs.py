"""Stretches of a text that go round in circles, and their periods.

A stretch of period q and at least 2q words holds an aligned block of some
power-of-two size whose next copy starts q words later. So every aligned block is
looked up in the windows behind it: the copies of a block are neighbours in the
suffix array of the text, and a wavelet tree over that array gives those that
start within a window. Copies that overlap form a progression, whose step and ends
leave few periods to try; each is extended both ways as far as it holds. Many
texts are handled at once, with words numbered anew for each, so that no block
has a copy in another text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fewest words of a stretch.
SHORTEST = 12
#: Words handled at a time, unless a single text is longer.
BLOCK = 1 << 17
_RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
_FOUND = T.StructType().add("runs", T.ArrayType(_RUN)).add("collapsed", "string")


class Blocks(NamedTuple):
    """Aligned blocks that have copies: their size and place, and where the
    copies stand in the suffix array."""
    size: int
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[Blocks]]:
    """Suffixes of ``words`` in order, ranks of all blocks of 1, 2, 4, ... words
    (equal for equal blocks), and the blocks that occur again.

    Each step sorts the blocks that still have copies by their two halves. The
    last word must occur once, so no block with a copy reaches the end."""
    order = np.argsort(words, kind="stable")
    places, at, keys = np.arange(len(words)), order, words[order]
    rank, ranks, repeated, size = np.empty(len(words), "i4"), [], [], 1
    while len(at):
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        copies = np.diff(first, append=len(keys))
        low, copies = np.repeat(places[first], copies), np.repeat(copies, copies)
        rank[at] = low
        ranks.append(rank.copy())
        again = copies > 1
        places, at = places[again], at[again]
        aligned = at % size == 0
        repeated.append(Blocks(size, at[aligned], low[again][aligned], (low + copies)[again][aligned]))
        keys = rank[at].astype("i8") * len(words) + rank[at + size]
        resorted = np.argsort(keys)
        at, keys = at[resorted], keys[resorted]
        order[places] = at
        size *= 2
    return order, ranks, repeated


class WaveletTree:
    """Answers for many ranges of an array at once how many values lie below a
    bound, and which is the k-th smallest."""

    def __init__(self, values: np.ndarray):
        self.bits = range(int(values.max(initial=0)).bit_length(), -1, -1)
        self.zeros = []
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(low), "i8")
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b, one = zeros[low], zeros[high], (bound >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        value = np.zeros(len(low), "i8")
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            value |= one.astype("i8") << bit
            k = k - np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _extent(ranks: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around the words ``at`` in which
    words ``period`` apart are equal."""
    after, before = at.copy(), at.copy()
    for k in range(len(ranks) - 1, -1, -1):
        after += (ranks[k][after] == ranks[k][after + period]).astype("i8") << k
        left = before - (1 << k)
        inside = np.maximum(left, 0)
        before = np.where((left >= 0) & (ranks[k][inside] == ranks[k][inside + period]), left, before)
    return before, after + period


def _candidates(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Ranks of all blocks, and places with periods that may hold around them."""
    order, ranks, repeated = suffix_array(words)
    asked = []
    for size, at, low, high in repeated[1:]:
        # Periods of up to 6 words have 12 words at least, so blocks of two find them.
        for near in (1, 3, 5) if size == 2 else (2 * size - 1, 3 * size - 1):
            asked.append((at, low, high, at + near, np.minimum(at + near + size, len(words))))
    if not asked:
        return ranks, np.zeros(0, "i8"), np.zeros(0, "i8")
    at, low, high, begin, end = (np.concatenate(x) for x in zip(*asked, strict=True))
    # The tree holds only suffixes whose first two words occur again.
    again = np.zeros(len(order) + 1, "i8")
    np.add.at(again, low, 1)
    np.add.at(again, high, -1)
    again = np.cumsum(again)[:-1] > 0
    packed = np.concatenate([[0], np.cumsum(again)])
    low, high = packed[low], packed[high]
    tree = WaveletTree(order[again])
    known = begin < end
    at, low, high, begin, end = (x[known] for x in (at, low, high, begin, end))
    skipped = tree.below(low, high, begin)
    copies = tree.below(low, high, end) - skipped
    at, low, high, skipped, copies = (x[copies > 0] for x in (at, low, high, skipped, copies))
    first = tree.smallest(low, high, skipped)
    more = copies > 1
    second = tree.smallest(low[more], high[more], skipped[more] + 1)
    found = [(at, first - at), (at[more], second - at[more])]

    # Three copies or more: the block has the step as its period. Either both
    # stretches of that period begin or end alike, or they touch.
    many = copies[more] > 2
    at, first, second, copies = at[more][many], first[more][many], second[many], copies[more][many]
    step = second - first
    (a, b), (c, d) = _extent(ranks, at, step), _extent(ranks, first, step)
    found += [(at[a < c], (c - a)[a < c]), (at[b < d], (d - b)[b < d])]
    touching = (a < c) & (c <= b)
    count = copies[touching]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found.append((np.repeat(at[touching], count),
                  np.repeat((first - at)[touching], count) + nth * np.repeat(step[touching], count)))
    at, period = (np.concatenate(x) for x in zip(*found, strict=True))
    inside = at + period < len(words)
    return ranks, at[inside], period[inside]


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, end and period of all runs in ``words`` (numbers; the last
    one must occur once), by start, then period."""
    ranks, at, period = _candidates(words)
    start, end = _extent(ranks, at, period)
    long = end - start >= np.maximum(SHORTEST, 2 * period)
    runs = np.unique(np.stack([start[long], end[long], period[long]], 1), axis=0)
    # A multiple of a period holds in the same stretch.
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(1)])[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """Runs of each text, and its words without the repeats."""
    numbers, starts = [], [0]
    for words in texts:
        own = {}
        base = starts[-1]
        # A word's number is the place where it first occurs.
        numbers += [own.setdefault(word, k) for k, word in enumerate(words, base)]
        numbers.append(base + len(words))
        starts.append(len(numbers))
    runs = periodic_runs(np.array(numbers, "i8"))
    repeats = np.zeros(len(numbers) + 1, "i8")
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    of = np.searchsorted(runs[:, 0], starts)
    for k, words in enumerate(texts):
        own = runs[of[k]:of[k + 1]]
        if len(own):
            words = [words[i] for i in np.flatnonzero(kept[starts[k]:starts[k + 1] - 1]).tolist()]
        yield [{"start": a - starts[k], "length": b - a, "period": q} for a, b, q in own.tolist()], b" ".join(words)


@F.arrow_udf(_FOUND)
def _runs(texts: pa.Array) -> pa.Array:
    runs, collapsed, held, size = [], [], [], 0

    def search() -> None:
        for found, rest in _searched(held):
            runs.append(found)
            collapsed.append(rest)

    for text in texts.cast(pa.large_binary()):
        # Without an argument, bytes are split at ASCII white space.
        held.append((text.as_py() or b"").split())
        size += len(held[-1])
        if size >= BLOCK:
            search()
            held, size = [], 0
    search()
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in _RUN.names]))
    return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                      _FOUND.names)


def find_runs(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, runs, collapsed, one row per row.

    Words are what ASCII white space separates, numbered from 0. A run is a stretch
    of consecutive words with a smallest period q: words q apart are identical. It
    has at least SHORTEST words and two periods, and no neighbouring word extends
    it. ``runs`` holds start, length and period of each, by start, then period;
    runs may overlap. ``collapsed`` is the text with one space between words and
    without the words that follow the first period of a run. Null and empty texts
    have no runs and an empty ``collapsed``; repeated rows and null ids stay."""
    return docs.select("doc_id", _runs(text).alias("r")).select("doc_id", "r.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the number of runs, the longest one, and
    digests of all runs and of the collapsed text, to compare corpora by.

    Of equally long runs the earliest counts, then the one of smallest period; its
    columns are null where a text has no run. ``exponent_milli`` is how often the
    period fits into it, in thousandths, rounded down."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as s, -r.period as q)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = find_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"),
                                   F.sha2(lines, 256).alias("runs_sha256"),
                                   F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.selectExpr("doc_id", "n_runs", "-top.s as start", "top.length as length", "-top.q as period",
                            "1000 * top.length div -top.q as exponent_milli", "runs_sha256", "collapsed_sha256")
