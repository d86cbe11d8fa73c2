"""Structure of delivered files, judged by their headers and footers before any row
is loaded."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import sha256
from multiprocessing.pool import ThreadPool

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sinks import file_system

#: Files opened side by side.
SIDE_BY_SIDE = 16
#: Bytes of the largest file that is looked at within a task. Larger ones are opened one
#: by one: they are few for the size of a delivery.
WHOLE = 1 << 25
#: Spark's shares of a folder that one task looks through. Opening a file counts there like
#: reading 4 MB, so a share has few files if they are small, and tasks would mostly start and end.
SHARES = 16
#: The footer of a Parquet file, whose length stands before the last four bytes, lowest
#: byte first; of other files the first lines.
_STRUCTURAL = f"""if(endswith(path, '.parquet'),
    substring(content, -8 - int(conv(concat({", ".join(f"hex(substring(content, {k}, 1))" for k in (-5, -6, -7, -8))}), 16, 10))),
    cast(substring_index(cast(content as string), '\n', 3) as binary))"""


@dataclass
class DeliveredFile:
    path: str
    name: str
    #: Names and types; the types of a CSV file are None.
    columns: list[tuple[str, str | None]]
    empty: bool
    #: Column and what is wrong with it.
    findings: list[tuple[str, str]] = field(default_factory=list)


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, length and content of all CSV (.csv, .txt) and Parquet files in ``folder``
    and the folders below it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.where(F.col("path").rlike(r"\.(csv|txt|parquet)$"))


@F.udf(T.StructType([T.StructField("kind", T.BinaryType()), T.StructField("empty", T.BooleanType())]))
def _structure(path, part):
    """A key that files with the same columns share, and whether there are no rows."""
    if path.endswith(".parquet"):
        footer = pq.read_metadata(pa.BufferReader(part))
        # The first line of a printed schema names the object, not the columns.
        columns = str(footer.schema).split("\n", 1)[1] + str((footer.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata"))
        return sha256(f"parquet {columns}".encode()).digest(), footer.num_rows == 0
    lines = io.TextIOWrapper(io.BytesIO(part), "utf-8", "replace")
    return sha256(f"csv {lines.readline()}".encode()).digest(), not lines.readline()


def _look_at(spark: SparkSession, path: str, name: str) -> DeliveredFile:
    if path.endswith(".parquet"):
        rows = spark.read.parquet(path)
        return DeliveredFile(path, name, rows.dtypes, rows.isEmpty())
    jvm = spark.sparkContext._jvm
    fs, file = file_system(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
    try:
        header, first = reader.readLine(), reader.readLine()
    finally:
        reader.close()
    names = next(csv.reader([(header or "").lstrip("﻿")]), [])
    return DeliveredFile(path, name, [(c, None) for c in names], first is None)


def compare_columns(columns: list[tuple[str, str | None]], expected: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Column and finding for each difference: missing, extra, repeated or retyped.
    Order doesn't matter; a type of None fits any."""
    times, types, wanted = Counter(c for c, _ in columns), dict(columns), dict(expected)
    findings = [(c, "missing") for c in wanted if c not in types] + [(c, "extra") for c in types if c not in wanted]
    findings += [(c, "repeated") for c, n in times.items() if n > 1]
    return findings + [(c, "retyped") for c, kind in types.items() if kind and kind != wanted.get(c, kind)]


def judge_delivery(spark: SparkSession, folder: str, expected: list[tuple[str, str]],
                   name_of: Callable[[str], str] = lambda path: path.rsplit("/", 1)[-1]) -> list[DeliveredFile]:
    """Every file of ``folder`` with what differs from the ``expected`` names and
    types. ``name_of`` gives a file's name from its path."""
    files = delivered_files(spark, folder)
    tasks = max(spark.sparkContext.defaultParallelism, files.select("path").rdd.getNumPartitions() // SHARES)
    parts = files.where(F.col("length") <= WHOLE).select("path", F.expr(_STRUCTURAL).alias("part")).coalesce(tasks)
    small = parts.select("path", _structure("path", "part").alias("s")).select("path", "s.*").collect()
    kinds = {bytes(f.kind): f.path for f in small}
    large = [f.path for f in files.where(F.col("length") > WHOLE).select("path").coalesce(tasks).collect()]
    # One file of each kind tells the columns of all.
    with ThreadPool(SIDE_BY_SIDE) as pool:
        opened = pool.map(lambda path: _look_at(spark, path, name_of(path)), [*kinds.values(), *large])
    for file in opened:
        file.findings = compare_columns(file.columns, expected)
    known = dict(zip(kinds, opened))
    judged = [DeliveredFile(f.path, name_of(f.path), known[bytes(f.kind)].columns, f.empty, known[bytes(f.kind)].findings)
              for f in small]
    return sorted(judged + opened[len(kinds):], key=lambda file: file.path)


def structure_findings(spark: SparkSession, files: list[DeliveredFile]) -> DataFrame:
    """One row per file, column and finding; right files have none."""
    return spark.createDataFrame([(f.name, *x) for f in files for x in f.findings],
                                 "file string, column string, finding string")


def load_delivery(spark: SparkSession, files: list[DeliveredFile], schema: str) -> DataFrame:
    """Rows of the judged files by column name, missing columns as null. Files with a
    repeated column are left out: which of its values count is unknown."""
    usable = [f for f in files if not any(finding == "repeated" for _, finding in f.findings)]
    wanted = spark.createDataFrame([], schema)
    kinds: dict[tuple, list[str]] = {}
    for f in usable:
        kinds.setdefault((f.path.endswith(".parquet"), *f.columns), []).append(f.path)
    rows = wanted
    for (parquet, *columns), paths in kinds.items():
        part = spark.read.parquet(*paths) if parquet else spark.read.csv(
            paths, header=True, schema=", ".join(f"`{c}` string" for c, _ in columns), escape='"')
        known = {c for c, _ in columns}
        rows = rows.unionByName(part.selectExpr(*(
            f"try_cast({f'`{c}`' if c in known else 'null'} as {kind}) as {c}" for c, kind in wanted.dtypes)))
    return rows
