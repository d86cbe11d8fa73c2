"""Tail probabilities of the normal, Student t, F and chi-square laws, for
turning test statistics into p-values.

They run as a vectorised pandas UDF over the small table of test statistics
(one row per test), after all heavy aggregation has been done by Spark."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(1000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def p_value(kind: str, stat: float, df1: float, df2: float) -> float:
    """Two-sided p for 'z' and 't', upper tail for 'f' and 'chi2'."""
    if stat is None or (isinstance(stat, float) and math.isnan(stat)):
        return float("nan")
    if kind == "z":
        return math.erfc(abs(stat) / math.sqrt(2.0))
    if kind == "t":
        if not df1 or df1 <= 0:
            return float("nan")
        return betainc(df1 / 2.0, 0.5, df1 / (df1 + stat * stat))
    if kind == "f":
        if stat <= 0:
            return 1.0
        return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * stat))
    if kind == "chi2":
        return gammaincc(df1 / 2.0, stat / 2.0)
    raise ValueError(kind)


@F.pandas_udf(T.DoubleType())
def _p_value_udf(kind: pd.Series, stat: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    out = [p_value(k, s, a, b) if s is not None and not pd.isna(s) else np.nan
           for k, s, a, b in zip(kind, stat, df1.fillna(0), df2.fillna(0))]
    return pd.Series(out, dtype="float64")


def p_value_col(kind: Column | str, stat: Column, df1: Column, df2: Column | None = None) -> Column:
    """p-value column for a statistic of the given law ('z', 't', 'f', 'chi2')."""
    k = F.lit(kind) if isinstance(kind, str) else kind
    d2 = df2 if df2 is not None else F.lit(0.0)
    return _p_value_udf(k, stat.cast("double"), df1.cast("double"), d2.cast("double"))
