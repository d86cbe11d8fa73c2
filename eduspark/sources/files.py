"""File and database extractors for raw exports.

All readers take a declared schema so a drifted export fails loudly instead of
being inferred differently per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: str, *, sep: str = ",", encoding: str = "UTF-8",
             header: bool = True, skip_rows: int = 0) -> DataFrame:
    """CSV file(s) or a folder of CSV files, read with a declared schema. Malformed
    rows keep nulls in the bad fields.

    ``skip_rows`` leaves out that many lines at the top of every file, before the
    header if there is one. The lines of such files are then read one by one, so
    they are UTF-8 and no value goes over several lines."""
    if not skip_rows:
        return (spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
                .option("mode", "PERMISSIVE").schema(schema).csv(path))
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start",
                                         F.monotonically_increasing_id().alias("at"))
    # Only the first block of a file holds its top.
    top = Window.partitionBy("file_path").orderBy("at")
    below = (lines.filter("file_block_start = 0").withColumn("n", F.row_number().over(top))
             .filter(F.col("n") <= skip_rows + header).select("file_path", "at"))
    left = lines.join(F.broadcast(below), ["file_path", "at"], "left_anti").filter(F.trim("value") != "")
    return left.select(F.from_csv("value", schema, {"sep": sep}).alias("r")).select("r.*")


def read_json_envelope(spark: SparkSession, path: str, record_schema: str) -> DataFrame:
    """Landed API payloads: a JSON list of records, an object with the records
    under ``data`` or ``results``, or a single record object per file."""
    record = T.StructType.fromDDL(record_schema)
    records = T.ArrayType(record)
    envelope = T.StructType([T.StructField("data", records), T.StructField("results", records)])
    wrapped = F.from_json("value", envelope)
    listed = F.when(F.ltrim("value").startswith("["), F.from_json("value", records))
    found = F.coalesce(listed, wrapped["data"], wrapped["results"], F.array(F.from_json("value", record)))
    return spark.read.text(path, wholetext=True).select(F.inline(found))


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, *, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              fetch_size: int = 10000, properties: dict | None = None) -> DataFrame:
    """A table or a ``(SELECT ...) q`` query over JDBC, split into
    ``num_partitions`` range reads on ``partition_column`` when given."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
              .option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()
