"""Quality classifier: a small byte-level convolutional network in numpy.

A text's UTF-8 bytes are embedded and cut into overlapping chunks that cover the
whole document; learned filters score every chunk, each filter keeps its maximum
over the document, and a logistic unit combines the maxima into one
probability. The network is trained on a bounded sample of labelled documents;
scoring reads every text whole, a block at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A chunk is two steps long, and one chunk starts at every step.
STEP, EMBEDDED, FILTERS = 16, 6, 24
#: Steps embedded at a time, which bounds the memory of a very long text.
BLOCK_STEPS = 1 << 13
#: Labelled documents used for training at most.
SAMPLE = 3000
EPOCHS, BATCH, RATE = 12, 32, 0.01


def _steps(text: bytes) -> np.ndarray:
    """The bytes in rows of STEP, zero-filled, with at least two rows."""
    raw = np.frombuffer(text, "u1")
    rows = max(2, -(-len(raw) // STEP))
    return np.pad(raw, (0, rows * STEP - len(raw))).reshape(rows, STEP)


@dataclass
class ByteNetwork:
    embedding: np.ndarray  # 256 x EMBEDDED
    filters: np.ndarray    # (2 * STEP * EMBEDDED) x FILTERS
    bias: np.ndarray       # FILTERS
    combine: np.ndarray    # FILTERS + 1, the last for the constant

    @classmethod
    def fresh(cls, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        width = 2 * STEP * EMBEDDED
        return cls(rng.normal(0, 0.5, (256, EMBEDDED)).astype("f4"),
                   rng.normal(0, 1 / np.sqrt(width), (width, FILTERS)).astype("f4"),
                   np.zeros(FILTERS, "f4"), rng.normal(0, 0.1, FILTERS + 1).astype("f4"))

    def maxima(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Per filter its largest response over all chunks, and that chunk."""
        steps = _steps(text)
        half = STEP * EMBEDDED
        sides = np.hstack([self.filters[:half], self.filters[half:]])
        best, where = np.full(FILTERS, -np.inf, "f4"), np.zeros(FILTERS, "i8")
        for at in range(0, len(steps) - 1, BLOCK_STEPS):
            block = steps[at:at + BLOCK_STEPS + 1]
            scores = self.embedding[block].reshape(len(block), half) @ sides
            scores = scores[:-1, :FILTERS] + scores[1:, FILTERS:]
            chunk = scores.argmax(axis=0)
            value = scores[chunk, np.arange(FILTERS)]
            where = np.where(value > best, chunk + at, where)
            best = np.maximum(value, best)
        return best + self.bias, where

    def score(self, text: bytes) -> float:
        pooled = np.maximum(self.maxima(text)[0], 0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.combine[:-1] + self.combine[-1], -30, 30))))

    def gradients(self, text: bytes, label: int) -> list[np.ndarray]:
        """Of the log loss; only the chunks that hold a maximum carry any."""
        best, where = self.maxima(text)
        pooled = np.maximum(best, 0)
        error = 1 / (1 + np.exp(-np.clip(pooled @ self.combine[:-1] + self.combine[-1], -30, 30))) - label
        back = (error * self.combine[:-1] * (best > 0)).astype("f4")
        steps = _steps(text)
        chunks = np.hstack([steps[where], steps[where + 1]])
        inputs = self.embedding[chunks]
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, chunks, self.filters.T.reshape(FILTERS, 2 * STEP, EMBEDDED) * back[:, None, None])
        return [embedding, inputs.reshape(FILTERS, -1).T * back, back, np.append(error * pooled, error).astype("f4")]


def train(texts: list[bytes], labels: list[int], seed: int = 0) -> ByteNetwork:
    """Fit a network with Adam. Without any row, or with one label only, the
    network still gives a score: the share of that label, smoothed."""
    network, rng = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    share = (sum(labels) + 1) / (len(labels) + 2)
    network.combine[-1] = np.log(share / (1 - share))
    if len(set(labels)) < 2:
        network.combine[:-1] = 0
        return network
    weights = [network.embedding, network.filters, network.bias, network.combine]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    turn, turns = 0, EPOCHS * -(-len(texts) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            batch, turn = order[at:at + BATCH], turn + 1
            rate = RATE * (1 - (turn - 1) / turns)
            summed = [sum(g) / len(batch) for g in zip(*(network.gradients(texts[k], labels[k]) for k in batch))]
            for w, g, m, v in zip(weights, summed, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.999 ** turn)) + 1e-7)
    return network


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ByteNetwork:
    """Train on at most ``sample`` rows of ``labels`` (doc_id, label), drawn by
    the hash of their id, with the whole texts of ``docs``. Rows with a null id
    or label, or without a document, are left out."""
    drawn = (labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(drawn), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    return train([x.encode() for x in rows["text"]], rows["label"].tolist())


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Probability of label 1 for every text; null counts as empty."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(x.as_buffer().to_pybytes() if x.is_valid else b"")
                         for x in texts.cast(pa.large_binary())], pa.float64())

    return score(text)
