"""Declarative row rules.

A rule is a name, a severity and a ``Column`` that is true when a row fails.
All rules of a set are evaluated in one projection: each row carries the
names of the rules it failed, in the order the rules are listed, so a batch
is split into loadable and rejected rows in a single pass with no per-row
Python and no driver loop."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Column
    severity: str = "error"


def failed(rules: Sequence[Rule]) -> Column:
    """Names of the failed rules, in listed order (empty array when none)."""
    flags = [F.when(F.coalesce(r.fails, F.lit(False)), F.lit(r.name)) for r in rules]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_by_severity(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``errors`` and ``warnings`` arrays and ``blocked`` (any error)."""
    errors = [r for r in rules if r.severity == "error"]
    warnings = [r for r in rules if r.severity == "warning"]
    return (df.withColumn("errors", failed(errors))
              .withColumn("warnings", failed(warnings))
              .withColumn("blocked", F.size("errors") > 0))


def blank(c: Column) -> Column:
    """Null or only spaces."""
    return c.isNull() | (F.trim(c) == "")


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Fail before any work when a source lacks required columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class BatchRule:
    """A user's own check: ``fails`` takes a pandas DataFrame with any number of a
    table's rows and returns for each whether it breaks the rule."""
    name: str
    fails: Callable[[pd.DataFrame], pd.Series]


def failed_functions(df: DataFrame, rules: Sequence[BatchRule]) -> Column:
    """Names of the user's rules that a row of ``df`` breaks, in listed order. All of
    them run in one pass; an error in one names it."""
    def check(rows: pd.DataFrame) -> pd.Series:
        found = [[] for _ in range(len(rows))]
        for rule in rules:
            try:
                fails = np.asarray(rule.fails(rows), bool)
                if fails.shape != (len(rows),):
                    raise ValueError(f"{len(rows)} rows gave {fails.shape} answers")
            except Exception as error:
                raise RuntimeError(f"rule {rule.name}: {type(error).__name__}: {error}") from error
            for k in np.flatnonzero(fails):
                found[k].append(rule.name)
        return pd.Series(found)

    check.__annotations__ = {"rows": pd.DataFrame, "return": pd.Series}
    return F.pandas_udf(check, "array<string>")(F.struct(*df.columns))
