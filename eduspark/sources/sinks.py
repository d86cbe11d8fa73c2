"""Writers for warehouse tables.

* Month-partitioned facts are catalog tables: a first load creates the table
  partitioned by ``month``; later loads replace only the partitions present in
  the new data (dynamic partition overwrite), and retention drops partitions
  through the catalog.
* Snapshot tables (targets that readers must see either before or after a
  load, never half-written) are written as numbered versions below a base
  folder; a version is visible once Spark has committed it (``_SUCCESS``), and
  readers take the newest committed version.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# ---------------------------------------------------------------- catalog facts

def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def save_partitioned(df: DataFrame, table: str, partition_col: str = "month") -> None:
    """Create or replace partitions of a partitioned catalog table.

    Only the partitions that occur in ``df`` are rewritten; the others are
    left as they are. Rows are clustered by partition before the write so each
    task writes few files; adaptive execution splits a large partition."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ordered = df.hint("rebalance", partition_col)
    if not table_exists(spark, table):
        ordered.write.format("parquet").partitionBy(partition_col).saveAsTable(table)
    else:
        cols = spark.table(table).columns
        ordered.select(*cols).write.insertInto(table, overwrite=True)


def upsert_partitions(spark: SparkSession, table: str, updates: DataFrame, key: str,
                      partition_col: str = "month", stage_dir: str | None = None) -> DataFrame:
    """Merge ``updates`` into a partitioned fact by ``key``: an update replaces
    the stored row of its key, wherever that row's partition is.

    Only affected partitions are read and rewritten: the partitions of the
    updates and the partitions that hold their keys today. The merged
    partitions are staged (written out) before they replace the originals, so
    the table is never read and overwritten by the same job. Rows without a
    partition value form a partition of their own, and a partition that loses
    its last row is dropped. Returns the affected partition values."""
    if not table_exists(spark, table):
        save_partitioned(updates, table, partition_col)
        return updates.select(partition_col).distinct()
    current = spark.table(table)
    moved = (current.join(updates.select(key).distinct(), key, "left_semi")
                    .select(partition_col).distinct())
    affected = updates.select(partition_col).distinct().union(moved).distinct()
    affected = affected.checkpoint(eager=True)
    same = current[partition_col].eqNullSafe(affected[partition_col])
    keep = (current.join(affected, same, "left_semi")
                   .join(updates.select(key), key, "left_anti"))
    merged = keep.unionByName(updates.select(*current.columns))
    if stage_dir is None:
        merged = merged.checkpoint(eager=True)
    else:
        merged.write.mode("error").parquet(stage_dir)
        merged = spark.read.parquet(stage_dir)
    filled = {r[0] for r in merged.select(partition_col).distinct().collect()}
    save_partitioned(merged, table, partition_col)
    for value, in affected.collect():
        if value not in filled:
            spec = "null" if value is None else f"'{value}'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_col} = {spec})")
    return affected


def drop_partitions_before(spark: SparkSession, table: str, cutoff, partition_col: str = "month") -> list[str]:
    """Drop every partition whose value is before ``cutoff`` or missing through the
    catalog (metadata and files). Returns the dropped partition values."""
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    dropped = []
    for p in parts:
        m = re.fullmatch(rf"{partition_col}=(.*)", p)
        missing = bool(m) and m.group(1) in ("null", "__HIVE_DEFAULT_PARTITION__")
        if m and (missing or m.group(1) < str(cutoff)):
            value = "null" if missing else f"DATE'{m.group(1)}'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_col} = {value})")
            dropped.append(m.group(1))
    return dropped


# ----------------------------------------------------------- versioned snapshots

def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers below ``base`` whose write has been committed."""
    fs, root = file_system(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        m = re.fullmatch(r"v=(\d+)", st.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def write_snapshot(df: DataFrame, base: str) -> str:
    """Write ``df`` as the next version below ``base``; readers switch to it
    only once the write has committed. Returns the version path."""
    versions = committed_versions(df.sparkSession, base)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{base.rstrip('/')}/v={nxt:08d}"
    df.write.mode("error").parquet(path)
    return path


def read_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    """Newest committed version below ``base`` (None when there is none)."""
    versions = committed_versions(spark, base)
    if not versions:
        return None
    return spark.read.parquet(f"{base.rstrip('/')}/v={versions[-1]:08d}")


def _batch_path(path: str, batch_col: str, batch_value) -> str:
    return f"{path}/{batch_col}={quote(str(batch_value), safe='')}"


def append_batch(df: DataFrame, path: str, batch_col: str, batch_value) -> None:
    """Add one batch to a table partitioned by ``batch_col``. A rerun of the
    same batch replaces that batch's partition instead of adding rows twice."""
    df.write.mode("overwrite").parquet(_batch_path(path, batch_col, batch_value))


def has_batch(spark: SparkSession, path: str, batch_col: str, batch_value) -> bool:
    """Whether the batch has been written to its end."""
    fs, done = file_system(spark, f"{_batch_path(path, batch_col, batch_value)}/_SUCCESS")
    return fs.exists(done)


def read_batch(spark: SparkSession, path: str, batch_col: str, batch_value) -> DataFrame:
    """Rows of one batch, without ``batch_col``."""
    return spark.read.parquet(_batch_path(path, batch_col, batch_value))
