"""Streaming jobs and the window functions they share with batch runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.warehouse.facts import attendance_status
from ..operators.dedupe import false_null_true, latest_per_key, true_false_null
from ..session import new_work_dir
from ..sources.schemas import schema_of
from ..sources.sinks import path_exists
from ..sources.tables import Tables, table_path

ACCESS_LINE = r"^(GET|POST|PUT|PATCH|DELETE|HEAD|OPTIONS) (\S+) (\d{3}) (\d+)ms$"
APP_LINE = r"^(\d{4}-\d{2}-\d{2}T\S+)\s+([A-Za-z]+)\s+(\S+)\s+(.*)$"
DB_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) UTC \[(\d+)\] ([A-Za-z]+):\s*(.*)$"
#: How late log lines may arrive before the alert streams forget their windows.
LOG_LATENESS = "1 day"
ERROR_LEVELS = ["ERROR", "CRITICAL", "FATAL"]
#: Attendance rows that a task compares at once.
ROWS_OF_A_TASK = 500_000


def read_stream(spark: SparkSession, base_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A raw table (folder or file of Parquet) read as a file stream."""
    path = table_path(base_dir, table)
    if os.path.isfile(path):
        # A single file is matched through a one-file glob.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ----------------------------------------------------------------------- alerts

def with_lateness(rows: DataFrame, column: str, watermark: str | None) -> DataFrame:
    """Bound the state of later steps by a watermark on ``column``, if one is
    given. Watermarks need a time with a zone; the session's counts."""
    if watermark is None:
        return rows
    return rows.withColumn(column, F.col(column).cast("timestamp")).withWatermark(column, watermark)


def _alerting(windows: DataFrame, condition, every: bool) -> DataFrame:
    """Windows that meet ``condition``, or every one with a column ``stands``."""
    return windows.withColumn("stands", F.coalesce(condition, F.lit(False))) if every else windows.filter(condition)


def run_alert_stream(spark: SparkSession, base_dir: str, work: str, table: str, windows_fn, severity: str,
                     watermark: str | None = None) -> str:
    """Read ``table`` as a stream, find its alert windows and keep them in the
    alert sink below ``work``, which is returned; a later run goes on from there.

    The sink holds each alert once, by its window and subject, with ``severity``.
    A window that changes replaces its alert; one that no longer meets the condition
    keeps its row with ``stands`` false. Each batch touches only the days of its
    windows. Without a watermark no late row is dropped."""
    sink = f"{work}/alerts"
    changed = windows_fn(read_stream(spark, base_dir, table), watermark=watermark, every=True)
    changed = changed.withColumn("window_start", F.col("window_start").cast("timestamp_ntz"))
    keys = [c for c in changed.columns if c in ("window_start", "ip_address", "pod")]

    def write(batch: DataFrame, batch_id: int):
        # A batch that is run again replaces what its first run left.
        new = f"{work}/changes/{batch_id}"
        (batch.withColumn("severity", F.lit(severity)).withColumn("day", F.to_date("window_start"))
         .write.mode("overwrite").parquet(new))
        new = spark.read.parquet(new)
        if path_exists(spark, sink):
            days = [r[0] for r in new.select("day").distinct().collect()]
            held = spark.read.schema(new.schema).parquet(sink).filter(F.col("day").isin(days))
            known = new.join(held.select(*keys, F.lit(True).alias("known")), keys, "left")
            merged = held.join(new, keys, "left_anti").unionByName(known.filter("stands or known").drop("known"))
        else:
            merged = new.filter("stands")
        merged.write.mode("overwrite").parquet(f"{work}/merged/{batch_id}")
        (spark.read.schema(new.schema).parquet(f"{work}/merged/{batch_id}").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(sink))

    _run(changed.writeStream.outputMode("update").foreachBatch(write), f"{work}/checkpoint")
    return sink


def alerts(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Alerts of a sink that stand."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], f"{schema}, severity string")
    stored = spark.read.schema(f"{schema}, severity string, stands boolean, day date").parquet(sink)
    return stored.filter("stands").drop("stands", "day")


def _alerts(spark: SparkSession, base_dir: str, table: str, windows_fn, severity: str, watermark: str | None,
            schema: str) -> DataFrame:
    """Alerts in the sink of a new run."""
    sink = run_alert_stream(spark, base_dir, new_work_dir(spark, "alerts"), table, windows_fn, severity, watermark)
    return alerts(spark, sink, schema).drop("severity")


# ----------------------------------------------------------------- audit alerts

def failed_logins(events: DataFrame) -> DataFrame:
    return events.filter((F.col("event_type") == "authentication") & (F.col("action") == "login_failed")
                         & (F.col("success") == F.lit(False)) & F.col("ip_address").isNotNull())


def login_failure_windows(events: DataFrame, threshold: int = 5, watermark: str | None = None,
                          every: bool = False) -> DataFrame:
    """Addresses with ``threshold`` or more failed logins in a one-hour window
    sliding by five minutes (works on batch and streaming input)."""
    windows = (with_lateness(failed_logins(events), "timestamp", watermark)
               .groupBy("ip_address", F.window("timestamp", "1 hour", "5 minutes").alias("w"))
               .agg(F.count(F.lit(1)).alias("failures"))
               .select("ip_address", F.col("w.start").alias("window_start"), "failures"))
    return _alerting(windows, F.col("failures") >= threshold, every)


def mfa_failure_windows(events: DataFrame, threshold: int = 10, watermark: str | None = None,
                        every: bool = False) -> DataFrame:
    """One-hour windows sliding by five minutes with ``threshold`` or more
    failed second-factor events."""
    mfa = events.filter((F.col("event_type") == "security") & F.col("action").like("%mfa%failed%"))
    windows = (with_lateness(mfa, "timestamp", watermark).groupBy(F.window("timestamp", "1 hour", "5 minutes").alias("w"))
               .agg(F.count(F.lit(1)).alias("failures")).select(F.col("w.start").alias("window_start"), "failures"))
    return _alerting(windows, F.col("failures") >= threshold, every)


def failed_login_alert(spark: SparkSession, base_dir: str, watermark: str | None = None) -> DataFrame:
    """Stream audit events and alert on addresses with five or more failed
    logins in any one-hour window sliding by five minutes."""
    return _alerts(spark, base_dir, "audit_events", login_failure_windows, "high", watermark,
                   "ip_address string, window_start timestamp_ntz, failures bigint")


def mfa_failure_alert(spark: SparkSession, base_dir: str, watermark: str | None = None) -> DataFrame:
    """Stream audit events and alert on one-hour windows (sliding by five
    minutes) holding ten or more failed second-factor events."""
    return _alerts(spark, base_dir, "audit_events", mfa_failure_windows, "high", watermark,
                   "window_start timestamp_ntz, failures bigint")


# ------------------------------------------------------------------------- logs

def parse_log_lines(logs: DataFrame) -> DataFrame:
    """Time, level, logger and message of application and database log
    lines; lines of neither shape keep the whole line as message."""
    line = F.col("line")
    app_time = F.regexp_extract(line, APP_LINE, 1)
    is_app = line.rlike(APP_LINE)
    is_db = line.rlike(DB_LINE)
    app_ts = F.try_to_timestamp(app_time).cast("timestamp_ntz")
    db_ts = F.try_to_timestamp(F.regexp_extract(line, DB_LINE, 1), F.lit("yyyy-MM-dd HH:mm:ss.SSS")).cast(
        "timestamp_ntz")
    event_time = F.when(is_app, app_ts).when(is_db, db_ts)
    level = F.when(is_app, F.upper(F.regexp_extract(line, APP_LINE, 2))).when(
        is_db, F.upper(F.regexp_extract(line, DB_LINE, 3)))
    logger = F.when(is_app, F.regexp_extract(line, APP_LINE, 3))
    message = (F.when(is_app, F.trim(F.regexp_extract(line, APP_LINE, 4)))
                .when(is_db, F.trim(F.regexp_extract(line, DB_LINE, 4))).otherwise(line))
    parsed = logs.select("log_id", "received_at", "pod", event_time.alias("event_time"), level.alias("level"),
                         logger.alias("logger"), message.alias("message"))
    return (parsed.withColumn("is_error", F.coalesce(F.col("level").isin(*ERROR_LEVELS), F.lit(False)))
                  .withColumn("log_date", F.to_date(F.coalesce("event_time", "received_at"))))


PARSED_COLUMNS = ["log_id", "event_time", "level", "logger", "message", "is_error", "log_date"]


def _new_rows_only(spark: SparkSession, batch: DataFrame, out: str, key: str, part: str) -> DataFrame:
    """Rows of a batch whose key is not yet stored in the touched partitions
    of ``out`` (the partitions are pruned to those of the batch)."""
    fresh = batch.dropDuplicates([key])
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return fresh
    parts = [r[0] for r in fresh.select(part).distinct().collect()]
    stored = spark.read.schema(batch.schema).parquet(out).filter(F.col(part).isin(parts)).select(key)
    return fresh.join(stored, key, "left_anti")


def run_log_parse_stream(spark: SparkSession, base_dir: str, work: str) -> dict:
    """Parse container log lines from a stream into a day-partitioned table,
    routing error lines to an alert table as well. Lines already stored (a
    line delivered twice, or a replayed batch) are not written again; each table
    is checked on its own, so a stop between the two writes loses nothing."""
    out, alerts = f"{work}/parsed", f"{work}/error_alerts"

    def write(batch: DataFrame, batch_id: int):
        rows = parse_log_lines(batch).select(*PARSED_COLUMNS).checkpoint(eager=True)
        for part, path in ((rows.filter("is_error"), alerts), (rows, out)):
            new = _new_rows_only(spark, part, path, "log_id", "log_date")
            new.hint("rebalance", "log_date").write.mode("append").partitionBy("log_date").parquet(path)

    _run(read_stream(spark, base_dir, "app_logs").writeStream.foreachBatch(write), f"{work}/checkpoint")
    return {"parsed": out, "alerts": alerts}


def log_parse_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed container log lines, one per log id, as written by the stream."""
    work = new_work_dir(spark, "log-parse")
    paths = run_log_parse_stream(spark, base_dir, work)
    return spark.read.parquet(paths["parsed"]).select(*PARSED_COLUMNS)


def _timed_once(lines: DataFrame, watermark: str | None) -> DataFrame:
    """Parsed lines with an event time, one per log id. In a stream with a
    watermark only ids within it are remembered."""
    lines = with_lateness(lines.filter(F.col("event_time").isNotNull()), "event_time", watermark)
    return lines.dropDuplicatesWithinWatermark(["log_id"]) if watermark else lines.dropDuplicates(["log_id"])


def access_lines(logs: DataFrame, watermark: str | None = None) -> DataFrame:
    """Timed access log lines (METHOD path status Nms), one per log id."""
    m = F.col("message")
    lines = parse_log_lines(logs).filter(F.col("logger").isNotNull() & m.rlike(ACCESS_LINE)).select(
        "log_id", "event_time", F.regexp_extract(m, ACCESS_LINE, 3).cast("int").alias("status"),
        F.regexp_extract(m, ACCESS_LINE, 4).cast("bigint").alias("latency_ms"))
    return _timed_once(lines, watermark)


def error_rate_windows(logs: DataFrame, threshold: float = 0.1, watermark: str | None = None,
                       every: bool = False) -> DataFrame:
    agg = access_lines(logs, watermark).groupBy(F.window("event_time", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("errors"))
    rates = agg.select(F.col("w.start").alias("window_start"), "requests", "errors",
                       (F.col("errors") / F.col("requests")).alias("error_rate"))
    return _alerting(rates, F.col("error_rate") > threshold, every)


def latency_windows(logs: DataFrame, limit_ms: int = 1000, accuracy: int = 1000,
                    watermark: str | None = None, every: bool = False) -> DataFrame:
    agg = access_lines(logs, watermark).groupBy(F.window("event_time", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_ms", 0.95, accuracy).cast("bigint").alias("p95_ms"))
    return _alerting(agg.select(F.col("w.start").alias("window_start"), "requests", "p95_ms"),
                     F.col("p95_ms") > limit_ms, every)


def restart_windows(logs: DataFrame, watermark: str | None = None, every: bool = False) -> DataFrame:
    warnings = parse_log_lines(logs).filter(
        (F.col("logger") == "kubelet.container") & F.lower("message").contains("restart"))
    windows = (_timed_once(warnings.select("log_id", "event_time", "pod"), watermark)
               .groupBy("pod", F.window("event_time", "15 minutes").alias("w"))
               .agg(F.count(F.lit(1)).alias("restarts"))
               .select("pod", F.col("w.start").alias("window_start"), "restarts"))
    return _alerting(windows, F.col("restarts") > 0, every)


def error_rate_alert(spark: SparkSession, base_dir: str, watermark: str | None = LOG_LATENESS) -> DataFrame:
    """Stream log lines and alert on five-minute windows where more than ten
    percent of access requests answered 5xx."""
    return _alerts(spark, base_dir, "app_logs", error_rate_windows, "critical", watermark,
                   "window_start timestamp_ntz, requests bigint, errors bigint, error_rate double")


def latency_p95_alert(spark: SparkSession, base_dir: str, watermark: str | None = LOG_LATENESS) -> DataFrame:
    """Stream log lines and alert on five-minute windows whose approximate 95th
    percentile latency exceeds one second."""
    return _alerts(spark, base_dir, "app_logs", latency_windows, "warning", watermark,
                   "window_start timestamp_ntz, requests bigint, p95_ms bigint")


def restart_alert(spark: SparkSession, base_dir: str, watermark: str | None = LOG_LATENESS) -> DataFrame:
    """Stream log lines and alert on fifteen-minute windows per pod with
    container restart warnings."""
    return _alerts(spark, base_dir, "app_logs", restart_windows, "critical", watermark,
                   "pod string, window_start timestamp_ntz, restarts bigint")


# ---------------------------------------------------------------- attendances

FACT_STATE_COLUMNS = ["attendance_id", "student_id", "school_id", "attendance_date", "is_present",
                      "is_excused", "recorded_at", "attendance_status", "month"]


def _latest_attendance_rows(rows: DataFrame) -> DataFrame:
    latest = latest_per_key(rows, ["attendance_id"],
                            [F.col("recorded_at").desc(), false_null_true(F.col("is_present")),
                             true_false_null(F.col("is_excused"))])
    return latest.withColumn("attendance_status", attendance_status(F.col("is_present"), F.col("is_excused")))


def run_attendance_upsert_stream(spark: SparkSession, base_dir: str, work: str,
                                 max_files: int | None = None) -> str:
    """Upsert streamed attendance records (late and corrected ones included)
    into the month-partitioned attendance fact: each batch merges with the
    stored rows of its ids and rewrites only the affected months."""
    fact = f"{work}/fct_attendances"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def write(batch: DataFrame, batch_id: int):
        new = (batch.filter(F.col("attendance_date").isNotNull())
                    .withColumn("month", F.trunc("attendance_date", "month"))
                    .withColumn("attendance_status", F.lit(None).cast("string"))
                    .select(*FACT_STATE_COLUMNS))
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(fact)
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            stored = spark.read.parquet(fact).filter(F.col("attendance_id").isNotNull())
            ids = new.select("attendance_id").distinct()
            old = stored.join(ids, "attendance_id", "left_semi").select(*FACT_STATE_COLUMNS)
            months = new.select("month").union(old.select("month")).distinct()
            untouched = (stored.join(months, "month", "left_semi")
                         .join(ids, "attendance_id", "left_anti").select(*FACT_STATE_COLUMNS))
            merged = _latest_attendance_rows(new.unionByName(old)).select(*FACT_STATE_COLUMNS)
            result = untouched.unionByName(merged)
            # A month that lost its last row is overwritten with a row without id.
            emptied = months.join(result.select("month").distinct(), "month", "left_anti")
            result = result.unionByName(emptied, allowMissingColumns=True).select(*FACT_STATE_COLUMNS)
        else:
            result = _latest_attendance_rows(new).select(*FACT_STATE_COLUMNS)
        # Stage before overwriting partitions that the batch also reads.
        staged = result.checkpoint(eager=True)
        staged.write.mode("overwrite").partitionBy("month").parquet(fact)

    _run(read_stream(spark, base_dir, "attendances", max_files).writeStream.foreachBatch(write),
         f"{work}/checkpoint")
    return fact


def late_attendance_reprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance fact after streaming every record through the upsert job."""
    work = new_work_dir(spark, "attendance-upsert")
    fact = run_attendance_upsert_stream(spark, base_dir, work)
    return (spark.read.parquet(fact).filter(F.col("attendance_id").isNotNull())
                 .select("attendance_id", "attendance_date", "attendance_status", "month"))


def run_attendance_dedupe_stream(spark: SparkSession, base_dir: str, work: str,
                                 max_files: int | None = None) -> str:
    """Append each distinct full attendance row once. Copies share every
    value, so a batch is checked only against the stored rows of its own
    record months (a pruned read), and replays add nothing."""
    out = f"{work}/attendances_distinct"

    def write(batch: DataFrame, batch_id: int):
        columns = batch.columns
        rows = batch.withColumn("recorded_month", F.trunc("recorded_at", "month")).withColumn("new", F.lit(True))
        if path_exists(spark, out):
            months = [r[0] for r in rows.select("recorded_month").distinct().collect()]
            stored = spark.read.parquet(out).filter(F.col("recorded_month").isin(months))
            rows = rows.unionByName(stored.withColumn("new", F.lit(False)))
        # Equal rows share month and hash. However many arrive, a task gets about
        # ROWS_OF_A_TASK of them, from few months, and so writes few files.
        place = ["recorded_month", "hash"]
        dealt = rows.withColumn("hash", F.xxhash64(*columns)).repartitionByRange(1 + rows.count() // ROWS_OF_A_TASK, *place)
        fresh = dealt.groupBy(*columns, *place).agg(F.min("new").alias("new")).filter("new")
        fresh.drop("new", "hash").write.mode("append").partitionBy("recorded_month").parquet(out)

    _run(read_stream(spark, base_dir, "attendances", max_files).writeStream.foreachBatch(write),
         f"{work}/checkpoint")
    return out


def attendance_stream_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct attendance rows after streaming the table through the
    de-duplicating append job."""
    work = new_work_dir(spark, "attendance-dedupe")
    out = run_attendance_dedupe_stream(spark, base_dir, work)
    return spark.read.parquet(out).select("attendance_id", "recorded_at", "is_present")
