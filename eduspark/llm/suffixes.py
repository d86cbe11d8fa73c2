"""Suffix order by the difference-cover method, in numpy."""

from __future__ import annotations

import numpy as np


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in ascending order, ties by place. Where both fit into 64
    bits, place and key are sorted as one number, which is several times as fast."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> 63 - bits:
        return np.argsort(keys, kind="stable")
    packed = keys << bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << bits) - 1


def _named(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Names 1, 2, ... of ``keys`` in their order, the order, and how many there are."""
    order = _order(keys)
    ranked = keys[order]
    names = np.empty(len(keys), "i8")
    names[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(keys)])
    return names, order, int(names.max(initial=0))


def _joined(first: np.ndarray, second: np.ndarray, room: int = 1) -> np.ndarray:
    """One number for each pair, in the order of the pairs, that may still be
    multiplied by ``room``."""
    size = int(second.max(initial=0)) + 1
    if (int(first.max(initial=0)) + 1) * size * room >> 63:
        first = _named(first)[0]
    both = first * size + second
    return _named(both)[0] if (int(both.max(initial=0)) + 1) * room >> 63 else both


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (integers above 0), sorted.

    Suffixes that agree in their first ``depth`` symbols stand together, in any
    order. The suffixes at two of every three places are sampled: their first
    triples are sorted and named, and the names are sorted in the same way, a
    third as deep, unless they already differ. The sampled order then sorts the
    remaining suffixes and merges them in."""
    n = len(text)
    s = np.concatenate([text.astype("i8"), np.zeros(4, "i8")])
    places = np.arange(n + 1)
    sample = np.concatenate([places[1::3], places[2::3]])
    names, order, distinct = _named(_joined(_joined(s[sample], s[sample + 1]), s[sample + 2]))
    if distinct < len(sample) and depth > 3:
        order = suffix_order(names, -(-depth // 3) + 1)
    rank = np.zeros(n + 4, "i8")
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]

    rest, two = places[0::3], _joined(s[:-1], s[1:], n + 5)
    by_one = lambda at: s[at] * (n + 5) + rank[at + 1]
    by_two = lambda at: two[at] * (n + 5) + rank[at + 2]
    rest = rest[_order(by_one(rest))]
    before = (np.searchsorted(by_one(sample[sample % 3 == 1]), by_one(rest))
              + np.searchsorted(by_two(sample[sample % 3 == 2]), by_two(rest)))
    merged, free = np.empty(n + 1, "i8"), np.ones(n + 1, bool)
    at = np.maximum.accumulate(before) + np.arange(len(rest))
    merged[at], free[at] = rest, False
    merged[free] = sample
    return merged[merged < n]
