"""Licence notices found by patience alignment.

Text and template are word sequences. Words that occur once in both anchor the
alignment; the longest run of anchors in the same order stays, and the gaps
between them are aligned in the same way. The coverage is the share of aligned
words in the template, or in its place in the text where that is longer."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import hashed_words

#: Common notices, by licence. A star marks the words that tell a licence from
#: others: all of them must be aligned, and no such word (but for numbers) may stand between.
NOTICES = {
    "Apache-2.0": ["Licensed under the *Apache License, Version *2.*0", "*Apache License, Version *2.*0",
                   "*Apache *2.*0 License"],
    "BSL-1.0": ["*Boost Software License Version *1.*0"],
    "CC0-1.0": ["*CC0 *1.*0 Universal"],
    "EPL-2.0": ["*Eclipse Public License v *2.*0", "*Eclipse Public License Version *2.*0",
                "*Eclipse Public License *v2.*0"],
    "ISC": ["*ISC License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Released under the *BSD License", "The *BSD License", "*BSD 2-Clause License", "*BSD 3-Clause License"],
    "MIT": ["Released under the *MIT License", "The *MIT License", "*MIT License Copyright (c)", "*MIT License",
            "*MIT licensed"],
    "MIT-text": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files"],
    "MPL-1.1": ["*Mozilla Public License Version *1.*1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla Public License, v. *2.*0",
                "*Mozilla Public License Version *2.*0"],
    "proprietary": ["All rights reserved"],
}
for _kind, _name in {"GPL": "General", "LGPL": "*Lesser General", "AGPL": "*Affero General"}.items():
    for _version in ("2", "2.1", "3"):
        _number, _title = _version.replace(".", ".*"), f"*GNU {_name} Public License"
        NOTICES[f"{_kind}-{_version if '.' in _version else _version + '.0'}"] = [
            f"This work is licensed under the {_title}, version *{_number}",
            f"under the terms of the {_title} as published by the Free Software Foundation, either version *{_number} "
            "of the License, or (at your option) any later version",
            f"{_title}, version *{_number}", f"{_title} *v{_number}", f"*{_kind}v{_number}", f"*{_kind} version *{_number}"]
for _kind, _name in {"BY": "", "BY-SA": "-*ShareAlike", "BY-ND": "-*NoDerivatives", "BY-NC": "-*NonCommercial",
                     "BY-NC-SA": "-*NonCommercial-*ShareAlike", "BY-NC-ND": "-*NonCommercial-*NoDerivatives"}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _number = "*" + _version.replace(".", ".*")
        NOTICES[f"CC-{_kind}-{_version}"] = [
            f"Licensed under *CC {_kind.replace('-', '-*')} {_number}",
            f"This work is licensed under a *Creative Commons *Attribution{_name} {_number} International License",
            f"*Creative Commons *Attribution{_name} {_number}",
            f"*creativecommons.org/licenses/{_kind.replace('-', '-*')}/{_number}"]
for _licence in set(NOTICES) - {"MIT-text", "proprietary"}:
    NOTICES[_licence].append("*SPDX-License-Identifier: *" + _licence.replace("-", "-*").replace(".", ".*")
                             .replace("*BY", "BY"))
#: Further words that tell a licence from those above.
OTHER_WORDS = "Library Documentation Font organization Share Alike Non Commercial NoDerivs Derivatives Derivative"
#: Least coverage of a notice that counts as found.
COVERED = 0.8
_FOUND = T.ArrayType(T.StructType([
    T.StructField("licence", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("first_word", T.IntegerType()), T.StructField("n_words", T.IntegerType())]))


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places of two word lists, in order. Where a gap has no common
    unique word, only equal words at its two ends are aligned."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: k for k, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        anchors = [(k, place[x]) for k, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in place]
        tails: list[int] = []
        ends: list[int] = []
        back = []
        for k, (_, y) in enumerate(anchors):
            at = bisect_left(tails, y)
            tails[at:at + 1], ends[at:at + 1] = [y], [k]
            back.append(ends[at - 1] if at else -1)
        k, chain = ends[-1] if ends else -1, []
        while k >= 0:
            chain.append(anchors[k])
            k = back[k]
        if chain:
            pairs += chain
            edges = [(a0 - 1, b0 - 1), *reversed(chain), (a1, b1)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(pairs)


class Template(NamedTuple):
    """Words of a notice, and the places of its marked ones. Any text that is
    covered enough holds one of the words at ``pins``."""

    licence: str
    words: list[int]
    marks: set[int]
    pins: list[int]


def _hashes(text: str) -> list[int]:
    (words, _), = hashed_words(pa.array([text]))
    return words.tolist()


def _template(licence: str, text: str) -> Template:
    found = re.findall(r"(\*?)([A-Za-z0-9]+)", text)
    marks = [k for k, (star, _) in enumerate(found) if star]
    missing = int(len(found) * (1 - COVERED) + 1e-9)
    longest = sorted(range(len(found)), key=lambda k: -len(found[k][1]))
    return Template(licence, _hashes(text), set(marks), marks[:1] or longest[:missing + 1])


def _place(text: list[int], at: int, template: Template, pin: int, telling: set[int]) -> tuple | None:
    """Number of aligned words, coverage, first and last word of the notice that
    has its word ``pin`` at ``at``. Words aligned far off at either end are left
    out where that covers the rest better. None if a marked word is missing or
    one of the ``telling`` words stands between the aligned ones."""
    if not {template.words[k] for k in template.marks} <= set(text):
        return None
    before = patience(text[:at][::-1], template.words[:pin][::-1])
    after = patience(text[at + 1:], template.words[pin + 1:])
    pairs = [*((at - 1 - a, pin - 1 - b) for a, b in reversed(before)), (at, pin),
             *((at + 1 + a, pin + 1 + b) for a, b in after)]
    size, best = len(template.words), None
    for i in range(len(before) + 1):
        for k in range(len(before), len(pairs)):
            first, last, n = pairs[i][0], pairs[k][0], k - i + 1
            coverage = n / max(size, last - first + 1)
            if coverage < COVERED or best and (coverage, n) <= (best[1], best[0]):
                continue
            between = set(range(first, last + 1)) - {a for a, _ in pairs[i:k + 1]}
            if template.marks <= {b for _, b in pairs[i:k + 1]} and not any(text[a] in telling for a in between):
                best = n, coverage, first, last
    return best


def _notices(words: np.ndarray, starts: np.ndarray, templates: list[Template],
             telling: set[int]) -> dict[int, list[tuple]]:
    """By text, the notices found in a block of texts: number of aligned words,
    coverage, first word, number of words and licence. Only the surroundings of
    pinned words are aligned, as far as a covered notice can reach."""
    found: dict[int, list[tuple]] = {}
    known, pinned = (np.unique(np.array(x, "u8")) for x in (
        [w for t in templates for w in t.words], [t.words[k] for t in templates for k in t.pins]))
    hits = np.concatenate([[0], np.cumsum(np.isin(words, known))])
    at = np.flatnonzero(np.isin(words, pinned))
    text = np.searchsorted(starts, at, side="right") - 1
    for template in templates:
        size = len(template.words)
        for pin in template.pins:
            mine = words[at] == np.uint64(template.words[pin])
            low = np.maximum(starts[text[mine]], at[mine] - pin - size // 4)
            high = np.minimum(starts[text[mine] + 1], at[mine] + size - pin + size // 4)
            full = hits[high] - hits[low] >= COVERED * size - 1e-9
            for k, place, lo, hi in zip(*(x[full].tolist() for x in (text[mine], at[mine], low, high))):
                notice = _place(words[lo:hi].tolist(), place - lo, template, pin, telling)
                if notice:
                    n, coverage, first, last = notice
                    found.setdefault(k, []).append(
                        (n, coverage, first + lo - int(starts[k]), last - first + 1, template.licence))
    return found


def _apart(found: list[tuple]) -> list[tuple]:
    """Notices, best first: most aligned words, then better covered, then the
    first. One that has half of its words or more in a better one is left out."""
    kept: list[tuple] = []
    taken: set[int] = set()
    for notice in sorted(found, key=lambda x: (-x[0], -x[1], x[2])):
        place = range(notice[2], notice[2] + notice[3])
        if 2 * len(taken.intersection(place)) < len(place):
            kept.append(notice)
            taken.update(place)
    return kept


def scan_licences(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, licence, coverage,
    first_word and n_words of the notice's place in the text, and ``notices``, an
    array of the same four for every notice in the text, best first.

    The single columns give the notice with most aligned words, then the better
    covered, then the first. Without a notice, as in null and empty texts,
    licence is null, coverage 0, the place null and the array empty."""
    templates = [_template(licence, text) for licence, texts in (notices or NOTICES).items() for text in texts]
    telling = set(_hashes(" ".join([OTHER_WORDS, *(word for texts in (notices or NOTICES).values() for text in texts
                                                   for word in re.findall(r"\*([A-Za-z]+)", text))])))

    @F.arrow_udf(_FOUND)
    def scan(column: pa.Array) -> pa.Array:
        rows, ends = [], [0]
        for words, starts in hashed_words(column):
            found = _notices(words, starts, templates, telling)
            for k in range(len(starts) - 1):
                rows += [(x[4], *x[1:4]) for x in _apart(found.get(k, []))]
                ends.append(len(rows))
        notices = pa.StructArray.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            (pa.string(), pa.float64(), pa.int32(), pa.int32()))], _FOUND.elementType.names)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), notices)

    best = F.get("notices", F.lit(0))
    return docs.select("doc_id", scan("text").alias("notices")).select(
        "doc_id", best["licence"].alias("licence"), F.coalesce(best["coverage"], F.lit(0.0)).alias("coverage"),
        best["first_word"].alias("first_word"), best["n_words"].alias("n_words"), "notices")
