"""Quartile bucket digests of documents.

The bytes of a text are read through a window of five; six triplets of each
window are hashed into 128 buckets. A fingerprint holds the length class, the
quartiles' ratios and, for each bucket, which quarter of all bucket counts its
own count falls in. Two fingerprints are compared by a difference score that has
an upper bound, so a likeness between 0 and 1 follows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 128
#: Offsets of the second and third byte of each triplet from its first.
TRIPLETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
#: Bytes hashed at a time, which bounds the memory of a very long text.
BLOCK = 1 << 20
#: A bucket that moves by three quarters counts twice as much as its distance.
STEP = np.array([0, 1, 2, 6], "i4")
LENGTH_LIMIT, RATIO_LIMIT = 24, 15
WORST = 3 * LENGTH_LIMIT + 2 * RATIO_LIMIT + int(STEP[3]) * BUCKETS
#: Difference from which two texts count as unrelated: independent texts of one
#: language and length mostly reach it, texts that share half do not.
UNRELATED = 250


def _bucket_counts(text: np.ndarray) -> np.ndarray:
    counts = np.zeros(BUCKETS, "i8")
    for at in range(0, max(1, len(text) - 4), BLOCK):
        part = text[at:at + BLOCK + 4].astype("u4")
        n = len(part) - 4
        first = part[:n] * np.uint32(0x9E3779B1)
        for salt, (i, j) in enumerate(TRIPLETS, 1):
            mixed = first + part[i:n + i] * np.uint32(0x85EBCA77) + part[j:n + j] * np.uint32(
                0xC2B2AE3D) + np.uint32(salt * 0x27D4EB2F & 0xFFFFFFFF)
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(25), minlength=BUCKETS)
    return counts


def digest(text: bytes) -> str:
    """72 hexadecimal digits: length class (2), two quartile ratios (1 each),
    spare zeros (4) and two bits for each bucket (64). Texts under five bytes are
    filled up with zero bytes."""
    raw = np.frombuffer(text.ljust(5, b"\0"), "u1")
    counts = _bucket_counts(raw)
    low, middle, high = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    quarter = (counts > low).astype("u1") + (counts > middle) + (counts > high)
    packed = (quarter.reshape(-1, 4) << np.array([6, 4, 2, 0], "u1")).sum(axis=1).astype("u1")
    length = min(255, round(4 * np.log2(1 + len(text))))
    ratios = [int(x * 15 // max(high, 1)) for x in (low, middle)]
    return f"{length:02x}{ratios[0]:x}{ratios[1]:x}0000{packed.tobytes().hex()}"


def difference(left: str, right: str) -> int:
    """Bounded difference score: 0 for equal fingerprints, at most ``WORST``."""
    a, b = bytes.fromhex(left), bytes.fromhex(right)
    score = 3 * min(LENGTH_LIMIT, abs(a[0] - b[0]))
    score += abs((a[1] >> 4) - (b[1] >> 4)) + abs((a[1] & 15) - (b[1] & 15))
    quarters = [np.frombuffer(x[4:], "u1")[:, None] >> np.array([6, 4, 2, 0], "u1") & 3 for x in (a, b)]
    return score + int(STEP[np.abs(quarters[0].astype("i4") - quarters[1])].sum())


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of a text's UTF-8 bytes; null counts as empty."""
    return pa.array([digest(x.as_buffer().to_pybytes() if x.is_valid else b"")
                     for x in text.cast(pa.large_binary())], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """1 for equal fingerprints, 0 from the difference of unrelated texts on;
    null where either fingerprint is null."""
    return pa.array([None if a is None or b is None
                     else max(0.0, 1 - difference(a, b) / UNRELATED)
                     for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())
