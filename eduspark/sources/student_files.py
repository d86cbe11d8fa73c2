"""Student exports as a folder of CSV files with differing headers."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import REQUIRED_COLUMNS, schema_of
from .sinks import file_system

#: Other names that sources give to the columns of students.
ALIASES = {"name": "full_name", "dob": "date_of_birth", "birth_date": "date_of_birth", "sex": "gender"}


def _reader(spark: SparkSession):
    # With a fixed line separator, line breaks inside quotes stay as they are.
    return spark.read.options(header=True, multiLine=True, escape='"', lineSep="\n")


def _column_of(name: str) -> str:
    name = name.strip().lstrip("\ufeff").lower()
    return ALIASES.get(name, name)


def read_student_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, str]]:
    """All rows of the usable ``*.csv`` files of ``folder`` with the columns of
    students, and the skipped files with the reason.

    Values go by header name; case, order and the names in ``ALIASES`` don't
    matter. When two headers of a file name one column, the first filled value
    counts. A column that a file lacks and empty text are null, all other text is
    unchanged, but for one carriage return at the end of a line. A file that can't be read or lacks a required column is skipped;
    with no usable file the call raises. Files with equal headers are read
    together, so the plan grows with the kinds of header only."""
    files, root = file_system(spark, folder)
    listed = [entry.getPath().toString() for entry in files.listStatus(root)]
    kinds: dict[tuple[str, ...], list[str]] = {}
    skipped: dict[str, str] = {}
    for path in sorted(path for path in listed if path.endswith(".csv")):
        try:
            header = tuple(_reader(spark).csv(path).columns)
        except (PySparkException, Py4JJavaError) as error:
            skipped[path] = f"can't be read: {error}"
            continue
        missing = [c for c in REQUIRED_COLUMNS["students"] if c not in map(_column_of, header)]
        if missing:
            skipped[path] = f"lacks {', '.join(missing)}"
        else:
            kinds.setdefault(header, []).append(path)
    if not kinds:
        raise ValueError(f"no usable student file in {folder}: {skipped}")
    wanted = spark.createDataFrame([], schema_of("students")).dtypes
    parts = []
    for header, paths in kinds.items():
        # Read by position within one kind of header, so odd names need no quoting.
        rows = _reader(spark).schema(", ".join(f"c{k} string" for k in range(len(header)))).csv(paths)
        last = f"c{len(header) - 1}"  # in files from Windows it keeps half of the line's end
        rows = rows.withColumn(last, F.regexp_replace(last, r"\r\z", ""))
        columns = []
        for name, kind in wanted:
            found = [F.when(F.col(f"c{k}") != "", F.col(f"c{k}")) for k, h in enumerate(header) if _column_of(h) == name]
            value = F.coalesce(*found) if found else F.lit(None).cast("string")
            if kind == "timestamp_ntz":  # an offset in the text counts
                value = value.try_cast("timestamp")
            columns.append(value.cast(kind).alias(name))
        parts.append(rows.select(*columns))
    return reduce(DataFrame.unionByName, parts), skipped
