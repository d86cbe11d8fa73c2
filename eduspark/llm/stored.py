"""Intermediate tables that several jobs of one operator read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eduspark.session import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared checkpoint folder and
    read it back: later jobs start from files that outlive any executor."""
    path = f"{work_root(df.sparkSession)}/eduspark/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
