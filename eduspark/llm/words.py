"""Hashed words of many texts at once, in numpy.

A word is a run of letters and digits, whatever their case, and of characters above
ASCII that are neither white space nor punctuation. In scripts written without
spaces each character is a word. All texts of a block are hashed together from their
shared byte buffer, so no Python string is made for a word."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, unless a single text is longer.
BLOCK = 1 << 18
PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(PRIME, -1, 1 << 64)

#: Thai and Lao, Myanmar, Khmer, Tai scripts, Balinese, kana, Han, Javanese.
_UNSPACED = [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
             (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
             (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F),
             (0x20000, 0x3FFFF)]
_powers = [np.ones(0, "u8"), np.ones(0, "u8")]


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point, the value of a character (0 between words, equal for both
    cases) and whether it is a word of its own."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 0x110000, "u8")
    values[:128] *= np.array([chr(c).isalnum() for c in range(128)])
    values[65:91] = values[97:123]
    # The ranges left out hold Han, Hangul, private and pictorial characters only.
    for code in chain(range(0x80, 0x3400), range(0xA000, 0xAC00), range(0xF900, 0x1F000)):
        char = chr(code)
        if unicodedata.category(char) in ("Cc", "Cf", "Pc", "Pd", "Pe", "Pf", "Pi", "Po", "Ps", "Zl", "Zp", "Zs"):
            values[code] = 0
        elif (folded := char.casefold()) != char:
            values[code] = values[ord(folded if len(folded) == 1 else char.lower()[0])]
    alone = np.zeros(0x110000, bool)
    for low, high in _UNSPACED:
        alone[low:high + 1] = True
    return values, alone


def _code_points(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and where each begins."""
    at = np.flatnonzero((text & 0xC0) != 0x80)
    points = text[at].astype("u4")
    wide = np.flatnonzero(points > 127)
    lead, padded = points[wide], np.append(text, np.zeros(3, "u1"))
    b, c, d = (padded[at[wide] + k].astype("u4") & 63 for k in (1, 2, 3))
    points[wide] = np.select([lead < 0xE0, lead < 0xF0], [(lead & 31) << 6 | b, (lead & 15) << 12 | b << 6 | c],
                             (lead & 7) << 18 | b << 12 | c << 6 | d)
    return np.minimum(points, 0x10FFFF), at


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of PRIME and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((PRIME, _INVERSE)):
            steps = np.full(max(n, BLOCK), base, "u8")
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts: the hashes of all their words, and where each
    text's words begin (one entry more than texts). Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "i8", len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, "u1") if data else np.zeros(0, "u1")
    values, alone = _characters()
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK, side="right")) - 1)
        text, ends = data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        ascii_only = text.max(initial=0) < 128
        if not ascii_only:
            text, places = _code_points(text)
            ends = np.searchsorted(places, ends)
        value = values[text]
        inside = value != 0
        first = inside.copy()
        if ascii_only:
            first[1:] &= ~inside[:-1]
        else:
            single = alone[text]
            first[1:] &= ~inside[:-1] | single[1:] | single[:-1]
        edge = ends[:-1][ends[:-1] < len(text)]
        first[edge] = inside[edge]
        starts = np.flatnonzero(first)
        if len(starts):
            up, down = _power_tables(len(text))
            words = mix(np.add.reduceat(value * up[:len(text)], starts) * down[starts])
        else:
            words = np.zeros(0, "u8")
        yield words, np.searchsorted(starts, ends)
        at = to


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words; a shorter text is one run of all it has."""
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, "u8")
    for k in range(n):
        total = total * np.uint64(PRIME) + words[k:len(words) - n + 1 + k]
    return mix(total + np.uint64(n))
