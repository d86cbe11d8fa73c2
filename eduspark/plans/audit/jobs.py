"""Jobs over the audit event log."""

from __future__ import annotations

import hashlib
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions import text
from ...operators.filters import page
from ...session import new_work_dir
from ...sources import sinks
from ...sources.tables import Tables

# Key-name fragments that mark a value as sensitive (case ignored).
SENSITIVE_TERMS = ["password", "token", "secret", "key", "authorization", "ssn", "credit_card"]
# Script, markup and SQL-injection fragments (case ignored), in reporting order.
MALICIOUS_PATTERNS = ["<script", "javascript:", "onerror=", " or 1=1", "union select", "--", ";drop ", "sleep("]


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).audit_events


def audit_statistics(spark: SparkSession, base_dir: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Counts by event type and by severity, totals of events, failures,
    distinct users and addresses over ``start <= timestamp < end``, with the
    first and last time of the range on every row. One scan with grouping
    sets."""
    e = _events(spark, base_dir)
    if start:
        e = e.filter(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end:
        e = e.filter(F.col("timestamp") < F.lit(end).cast("timestamp_ntz"))
    g = e.groupingSets([["event_type"], ["severity"], []], "event_type", "severity").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("success") == F.lit(False)).alias("failed"),
        F.countDistinct("user_id").alias("users"), F.countDistinct("ip_address").alias("ips"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.grouping_id().alias("gid"))
    overall = g.filter(F.col("gid") == 3)
    by_type = g.filter(F.col("gid") == 1).select(F.lit("event_type").alias("metric"),
                                                 F.col("event_type").alias("value"), F.col("n").alias("count"))
    by_sev = g.filter(F.col("gid") == 2).select(F.lit("severity").alias("metric"),
                                                F.col("severity").alias("value"), F.col("n").alias("count"))
    totals = overall.select(F.explode(F.array(
        F.struct(F.lit("total").alias("metric"), F.col("n").alias("count")),
        F.struct(F.lit("failed").alias("metric"), F.col("failed").alias("count")),
        F.struct(F.lit("distinct_users").alias("metric"), F.col("users").alias("count")),
        F.struct(F.lit("distinct_ips").alias("metric"), F.col("ips").alias("count")))).alias("x")
    ).select("x.metric", F.lit(None).cast("string").alias("value"), "x.count")
    span = overall.select("first_ts", "last_ts")
    return by_type.unionByName(by_sev).unionByName(totals).crossJoin(span)


def audit_search(spark: SparkSession, base_dir: str, event_type: str | None = None, action: str | None = None,
                 severity: str | None = None, user_id: int | None = None, ip_address: str | None = None,
                 resource_type: str | None = None, resource_id: str | None = None, success: bool | None = None,
                 start: str | None = None, end: str | None = None, offset: int = 0,
                 limit: int = 100) -> DataFrame:
    """Newest-first page of audit events matching the optional filters, with
    the total number of matches on every row."""
    e = _events(spark, base_dir)
    for col, val in [("event_type", event_type), ("action", action), ("severity", severity),
                     ("user_id", user_id), ("ip_address", ip_address), ("resource_type", resource_type),
                     ("resource_id", resource_id), ("success", success)]:
        if val is not None:
            e = e.filter(F.col(col) == F.lit(val))
    if start:
        e = e.filter(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end:
        e = e.filter(F.col("timestamp") <= F.lit(end).cast("timestamp_ntz"))
    limit = max(0, min(int(limit), 1000))
    hits = e.select("id", "timestamp", "event_type", "action", "user_id", "ip_address")
    return page(hits, [F.col("timestamp").desc(), F.col("id").desc()], offset, limit)


def _cutoff(as_of: str, retention_days: int) -> Column:
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(retention_days))


def audit_retention_cleanup(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01",
                            retention_days: int = 365, target: str | None = None) -> DataFrame:
    """Write the audit table anew without the events older than the retention
    period; returns how many were deleted and kept, with the cutoff time. Events
    without a time are kept."""
    e = _events(spark, base_dir)
    target = target or new_work_dir(spark, "audit-events")
    rewrite_without_expired(e, target, as_of, retention_days)
    before = e.select(F.lit(False).alias("stays"))
    after = sinks.read_snapshot(spark, target).select(F.lit(True).alias("stays"))
    return before.unionByName(after).agg(
        (F.count_if(~F.col("stays")) - F.count_if("stays")).alias("deleted"),
        F.count_if("stays").alias("kept")).withColumn("cutoff", _cutoff(as_of, retention_days))


def rewrite_without_expired(events: DataFrame, target_base: str, as_of: str = "2025-01-01",
                            retention_days: int = 365) -> str:
    """Commit a new version of the audit table without the expired events;
    readers switch to it atomically once it is complete."""
    expired = F.coalesce(F.col("timestamp") < _cutoff(as_of, retention_days), F.lit(False))
    return sinks.write_snapshot(events.filter(~expired), target_base)


def expected_checksum() -> Column:
    """SHA-256 (lower-case hex) over event_id, event_type, action, user_id (or
    'None'), the time as 'YYYY-MM-DD HH:MM:SS' plus '.ffffff' when there are
    microseconds, and the details text (or 'None'), joined without separator."""
    full = F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    ts = F.when(full.endswith(".000000"), F.substring(full, 1, 19)).otherwise(full)
    payload = F.concat(F.col("event_id"), F.col("event_type"), F.col("action"),
                       F.coalesce(F.col("user_id").cast("string"), F.lit("None")), ts,
                       F.coalesce(F.col("details"), F.lit("None")))
    return F.sha2(payload, 256)


def audit_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose stored checksum is missing or differs from the one
    recomputed from their fields."""
    e = _events(spark, base_dir)
    reason = (F.when(F.col("checksum").isNull(), "missing")
               .when(F.col("checksum") != expected_checksum(), "mismatch"))
    return e.select("id", "event_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


NAMES_SECRET = re.compile("|".join(SENSITIVE_TERMS), re.IGNORECASE)
MASK = "[REDACTED]"


class _Fields(list):
    """The key-value pairs of a JSON object, in order and with repeated keys."""


def _masked(value) -> str:
    """What stands for the value of a secret key: a short digest of a text, so
    that equal secrets can be told apart from others, or the mask."""
    if isinstance(value, str) and value:
        return f"sha256:{hashlib.sha256(value.encode()).hexdigest()[:16]}..."
    return MASK


def _safe_json(value) -> str:
    """Compact JSON of a parsed value without its secrets."""
    if isinstance(value, _Fields):
        fields = ((k, json.dumps(_masked(v), ensure_ascii=False) if NAMES_SECRET.search(k) else _safe_json(v))
                  for k, v in value)
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{text}" for k, text in fields) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_safe_json, value)) + "]"
    return json.dumps(MASK if isinstance(value, str) and NAMES_SECRET.search(value) else value, ensure_ascii=False)


def redact_text(details: str | None) -> str | None:
    """Redacted compact JSON of one details text (see ``redact_details``)."""
    if details is None:
        return None
    try:
        return _safe_json(json.loads(details, object_pairs_hook=_Fields))
    except (ValueError, RecursionError):
        return MASK if NAMES_SECRET.search(details) else details


@F.pandas_udf(T.StringType())
def _redact_udf(details: pd.Series) -> pd.Series:
    return details.map(lambda d: None if d is None or (isinstance(d, float) and pd.isna(d)) else redact_text(d))


def redact_details(details: Column) -> Column:
    """Sensitive values inside JSON details replaced at any depth: values of
    keys naming a secret become a short SHA-256 tag (strings) or
    '[REDACTED]'; other strings that mention a secret become '[REDACTED]'.
    Runs as an Arrow-batched UDF; each value is parsed once."""
    return _redact_udf(details)


def audit_redaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit event details with sensitive values redacted, for export."""
    e = _events(spark, base_dir)
    return e.select("id", redact_details(F.col("details")).alias("redacted_details"))


def malicious_input_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose details or endpoint contain a script, markup or SQL
    injection pattern: the patterns found and the sanitised details."""
    e = _events(spark, base_dir)
    d, ep = F.lower(F.coalesce("details", F.lit(""))), F.lower(F.coalesce("endpoint", F.lit("")))
    found = F.filter(F.array(*[F.when(d.contains(p) | ep.contains(p), F.lit(p)) for p in MALICIOUS_PATTERNS]),
                     lambda x: x.isNotNull())
    return (e.select("id", found.alias("matched"), text.strip_markup(F.col("details")).alias("sanitized_details"))
             .filter(F.size("matched") > 0))
