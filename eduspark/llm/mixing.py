"""Mixing of text domains to target weights with soft membership.

A classifier trained on a table of labelled texts gives every document a
probability for each domain. Each document then gets a non-negative rate (how
often it is drawn) such that the expected tokens of every domain meet their
targets: least squares by projected gradient, where one step is one distributed
sum per domain and only the step vectors stay in the session."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .stored import stored
from .words import hashed_words

#: Buckets for hashed byte pairs, labelled texts used for training, and how many of
#: them each domain may give however many domains there are.
FEATURES, SAMPLE, LEAST = 4096, 2000, 200
#: Gradient steps at most, and the relative miss at which the fit is final.
MAX_STEPS, TOLERANCE = 25, 1e-4
#: Least share of all tokens whose miss is reported.
WARNED = 0.005
_ESTIMATE = T.StructType([T.StructField("tokens", T.LongType()),
                          T.StructField("domains", T.ArrayType(T.DoubleType()))])


def _features(text: bytes) -> np.ndarray:
    """Root of the share of each hashed byte pair."""
    raw = np.frombuffer(text.ljust(2, b" "), "u1")
    counts = np.zeros(FEATURES, "i8")
    for at in range(0, len(raw) - 1, 1 << 20):
        part = raw[at:at + (1 << 20) + 1].astype("u2")
        counts += np.bincount((part[:-1] * np.uint16(40503) + part[1:] * np.uint16(30011)) >> np.uint16(4),
                              minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype("f4")


@dataclass
class DomainModel:
    """Softmax regression on byte pairs."""

    names: list[str]
    weights: np.ndarray  # FEATURES x domains
    prior: np.ndarray

    def posterior(self, text: bytes) -> list[float]:
        score = _features(text) @ self.weights + self.prior
        score = np.exp(score - score.max())
        return (score / score.sum()).tolist()


def train_domains(labelled: DataFrame, sample: int = SAMPLE, least: int = LEAST) -> DomainModel:
    """Train on texts of every domain in ``labelled`` (text, domain).

    ``sample`` texts are shared equally by the domains, but each may give
    ``least``. They are drawn by their hash, and copies within a domain count once.
    The prior makes up for the drawing, so it follows the domains' shares of all
    texts. Rows with a null text or domain are left out; without any row there is a
    single domain named ``all``."""
    known = labelled.select("text", F.col("domain").cast("string").alias("domain"),
                            F.xxhash64("text").alias("h")).dropna()
    sizes = dict(sorted(map(tuple, known.select("domain", "h").distinct().groupBy("domain").count().collect())))
    if not sizes:
        return DomainModel(["all"], np.zeros((FEATURES, 1), "f4"), np.zeros(1, "f4"))
    names, each = list(sizes), max(least, sample // len(sizes))
    # So many more are read that a domain never has too few; the surplus is cut off here.
    limits = {d: min(1.0, (each + 8 * each ** 0.5 + 32) / n) * (1 << 32) for d, n in sizes.items()}
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("domain")]
    draw = F.pmod("h", F.lit(1 << 32))
    rows = known.where(draw < limit).groupBy("domain", "h").agg(
        F.min("text").alias("text"), F.min(draw).alias("draw")).toPandas()
    rows = rows.sort_values(["domain", "draw", "h"]).groupby("domain").head(each)
    x = np.array([_features(t.encode()) for t in rows["text"]], "f4").reshape(len(rows), FEATURES)
    y = (rows["domain"].to_numpy()[:, None] == np.array(names)).astype("f4")
    weights, prior = np.zeros((FEATURES, len(names)), "f4"), np.zeros(len(names), "f4")
    for _ in range(200 if len(names) > 1 else 0):
        score = np.exp(x @ weights + prior)
        error = (y - score / score.sum(axis=1, keepdims=True)) / len(x)
        weights += 40 * (x.T @ error - 1e-5 * weights)
        prior += error.sum(axis=0)
    drawn = rows["domain"].value_counts()
    prior += np.log([sizes[d] / drawn[d] for d in names]).astype("f4")
    return DomainModel(names, weights, prior)


def estimates(model: DomainModel, text: Column) -> Column:
    """Struct of a text's tokens (its words, in scripts without spaces its
    characters) and its probability of each domain."""
    @F.arrow_udf(_ESTIMATE)
    def estimate(texts: pa.Array) -> pa.Array:
        raw = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in texts.cast(pa.large_binary())]
        tokens = np.concatenate([np.diff(starts) for _, starts in hashed_words(texts)] or [[]])
        return pa.StructArray.from_arrays(
            [pa.array(tokens.astype("i8")),
             pa.array([model.posterior(x) for x in raw], pa.list_(pa.float64()))], ["tokens", "domains"])

    return estimate(text)


def _rate(domains: Column, steps: list[np.ndarray], lowest: float) -> Column:
    """The rate after all steps: each moves it and projects it to the bound."""
    rate = F.lit(1.0)
    for step in steps:
        moved = rate
        for k, size in enumerate(step.tolist()):
            moved = moved + domains[k] * size
        rate = F.greatest(F.lit(float(lowest)), moved)
    return rate


def fit_rates(found: DataFrame, weights: np.ndarray, lowest: float = 0.0) -> list[np.ndarray]:
    """Steps of the projected gradient for ``found`` (tokens, domains).

    Targets are ``weights`` times all tokens; with a ``lowest`` rate above 0 they
    grow together until every domain may keep at least that much. Each step is
    scaled by the domains' second moments, which makes a step length of 1 safe.
    Targets that no rates can meet, as when every text of a domain may belong to
    another, are met as nearly as they can be; a warning names the largest miss."""
    n = len(weights)
    p = [F.col("domains")[k] for k in range(n)]
    moments = found.agg(*(F.coalesce(F.sum(F.col("tokens") * p[a] * p[b]), F.lit(0.0))
                          for a in range(n) for b in range(n))).first()
    second = np.array(moments, "f8").reshape(n, n)
    now = second.sum(axis=1)
    wanted = weights > 0
    total = max([now.sum(), *(lowest * now[wanted] / weights[wanted])])
    target, back, steps = weights * total, np.linalg.pinv(second), []
    while len(steps) < MAX_STEPS and np.abs(target - now).max() > TOLERANCE * max(total, 1e-9):
        steps.append(back @ (target - now))
        drawn = _rate(F.col("domains"), steps, lowest) * F.col("tokens")
        now = np.array(found.agg(*(F.sum(drawn * x) for x in p)).first(), "f8")
    if (miss := np.abs(target - now).max() / max(total, 1e-9)) > WARNED:
        warnings.warn(f"after {len(steps)} steps a domain misses its target by {miss:.1%} of all tokens", stacklevel=2)
    return steps


def tempered(shares: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Weights between the natural shares (power 1) and equal ones (power 0)."""
    weights = np.power(shares, power)
    return weights / weights.sum()


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
                 lowest: float = 0.0) -> tuple[DomainModel, DataFrame, list[np.ndarray]]:
    """Train on ``labelled``, estimate every row of ``docs`` and fit the rates.

    ``weights`` gives the target share of each domain (missing ones get 0, unknown
    ones are an error); without it the natural shares are tempered, so small domains
    gain. Returns the model, the stored estimates (doc_id, tokens, domains) and the
    steps."""
    model = train_domains(labelled)
    if unknown := sorted(set(weights or ()) - set(model.names)):
        raise ValueError(f"no labelled text of the domains {unknown}, which have a weight")
    found = stored(docs.select("doc_id", estimates(model, F.col("text")).alias("e"))
                   .select("doc_id", "e.*"), "domains")
    if weights is None:
        sums = found.agg(*(F.coalesce(F.sum(F.col("tokens") * F.col("domains")[k]), F.lit(0.0))
                           for k in range(len(model.names)))).first()
        shares = tempered(np.maximum(np.array(sums, "f8"), 1e-9))
    else:
        shares = np.array([weights.get(x, 0.0) for x in model.names])
        shares = shares / max(shares.sum(), 1e-9)
    return model, found, fit_rates(found, shares, lowest)


def rated_documents(docs: DataFrame, labelled: DataFrame,
                    weights: dict[str, float] | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, tokens, domain (the likeliest),
    probability (its posterior) and rate. Null and empty texts have no tokens."""
    model, found, steps = mixing_rates(docs, labelled, weights)
    top = F.array_max("domains")
    return found.select(
        "doc_id", "tokens",
        F.element_at(F.lit(model.names), F.array_position("domains", top).cast("int")).alias("domain"),
        top.alias("probability"), _rate(F.col("domains"), steps, 0.0).alias("rate"))


def mix_documents(docs: DataFrame, labelled: DataFrame,
                  weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` drawn by their rates, columns unchanged: every row stays at least
    once, and a row of a domain that is to gain is repeated as often as its rate
    says (its fraction decides by the hash of id and text)."""
    model, _, steps = mixing_rates(docs, labelled, weights, lowest=1.0)
    rate = _rate(estimates(model, F.col("text"))["domains"], steps, 1.0)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    drawn = docs.select(F.struct("*").alias("row"), rate.alias("rate"), part.alias("part"))
    times = F.expr("cast(floor(rate) + if(part < rate - floor(rate), 1, 0) as int)")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")
