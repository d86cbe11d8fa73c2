"""Optional filters and paging for interactive queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comparison operators accepted by ``condition``.
OPERATORS = {
    "eq": lambda c, v: c == v, "ne": lambda c, v: c != v, "gt": lambda c, v: c > v,
    "lt": lambda c, v: c < v, "ge": lambda c, v: c >= v, "le": lambda c, v: c <= v,
    "in": lambda c, v: c.isin(*v), "like": lambda c, v: c.like(v), "ilike": lambda c, v: c.ilike(v),
    "is_null": lambda c, v: c.isNull(), "not_null": lambda c, v: c.isNotNull(),
}


def condition(filters: Sequence[tuple[str, str, object]]) -> Column:
    """AND of (column, operator, value) filters."""
    cond = F.lit(True)
    for col, op, value in filters:
        cond = cond & OPERATORS[op](F.col(col), value)
    return cond


def apply_equal_filters(df: DataFrame, filters: Mapping[str, object | None], trim: bool = True) -> DataFrame:
    """Keep rows equal to every set filter (after trimming both sides);
    unset filters (None or 'all') are skipped."""
    for col, value in filters.items():
        if value is None or (isinstance(value, str) and value.lower() == "all"):
            continue
        c = F.trim(F.col(col)) if trim else F.col(col)
        v = value.strip() if (trim and isinstance(value, str)) else value
        df = df.filter(c == F.lit(v))
    return df


def page(df: DataFrame, order: Sequence[str | Column], offset: int = 0, limit: int = 100) -> DataFrame:
    """Rows ``offset`` .. ``offset + limit`` in ``order``, each with ``total``
    (all matching rows). The ordered slice is a top-k, not a full sort."""
    total = df.agg(F.count(F.lit(1)).alias("total"))
    rows = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    return rows.crossJoin(total)
