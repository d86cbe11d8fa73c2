import datetime as dt

from pyspark.sql import functions as F

from eduspark.plans import audit, etl, warehouse
from eduspark.plans.warehouse.dims import merge_teacher_versions, teacher_dimension_rows
from eduspark.session import work_root
from eduspark.sources.tables import Tables
from eduspark.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_teacher_dimension_incremental_equals_full(spark, odd):
    work_root(spark)
    versions = Tables(spark, odd).teachers
    full = teacher_dimension_rows(merge_teacher_versions(None, versions))
    cuts = ["2018-01-01", "2021-06-30"]
    dim = None
    lo = None
    for cut in cuts + [None]:
        part = versions
        if lo:
            part = part.filter(F.col("updated_at") > F.lit(lo).cast("timestamp_ntz"))
        if cut:
            part = part.filter(F.col("updated_at") <= F.lit(cut).cast("timestamp_ntz"))
        dim = merge_teacher_versions(dim, part).checkpoint()
        lo = cut
    assert _rows(teacher_dimension_rows(dim)) == _rows(full)
    again = merge_teacher_versions(dim, versions)
    assert _rows(teacher_dimension_rows(again)) == _rows(full)


def test_student_dimension_has_one_current_row(spark, odd):
    d = warehouse.dim_students_scd2(spark, odd)
    per = d.groupBy("student_id").agg(F.count_if("is_current").alias("c")).filter("c <> 1")
    assert per.count() == 0


def test_quarantine_lists_every_failed_rule(spark, odd):
    q = etl.enrollment_quarantine(spark, odd)
    raw = Tables(spark, odd).enrollments
    assert q.count() == raw.count()
    assert q.filter(F.col("is_valid") != (F.size("failed_rules") == 0)).count() == 0


def test_integrity_check_flags_only_bad_checksums(spark, odd):
    bad = {r.id for r in audit.audit_integrity_check(spark, odd).collect()}
    e = Tables(spark, odd).audit_events.select("id", "checksum", audit.expected_checksum().alias("x")).collect()
    assert bad == {r.id for r in e if r.checksum is None or r.checksum != r.x}


def test_redaction_hides_secrets():
    # Made-up credentials for the test.
    out = audit.jobs.redact_text('{"user": "a", "password": "pw-1", "nested": {"api_key": "", "note": "my token"}}')
    assert '"password":"sha256:' in out and '"api_key":"[REDACTED]"' in out and '"note":"[REDACTED]"' in out
    assert audit.jobs.redact_text("not json with secret") == "[REDACTED]"
    assert audit.jobs.redact_text("plain") == "plain"


def test_login_alert_stream_equals_batch(spark, small):
    streamed = jobs.failed_login_alert(spark, small)
    batch = jobs.login_failure_windows(Tables(spark, small).audit_events)
    assert _rows(streamed) == _rows(batch)


def test_attendance_upsert_stream_equals_fact(spark, small):
    streamed = jobs.late_attendance_reprocess(spark, small)
    fact = warehouse.fct_attendances(spark, small).select("attendance_id", "attendance_date",
                                                         "attendance_status", "month")
    assert _rows(streamed) == _rows(fact)


def test_dedupe_stream_deals_rows_by_their_number(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_OF_A_TASK", 10)
    rows = [{"attendance_id": str(k % 100), "recorded_at": dt.datetime(2023, 5, 1)} for k in range(150)]
    base = folder(attendances=rows)
    Tables(spark, base).attendances.limit(20).coalesce(1).write.mode("append").parquet(f"{base}/attendances.parquet")
    out = jobs.run_attendance_dedupe_stream(spark, base, f"{tmp_path}/work", max_files=1)
    found = spark.read.parquet(out)
    assert sorted(int(r.attendance_id) for r in found.collect()) == list(range(100))
    assert len(found.inputFiles()) > 8


def test_dedupe_stream_keeps_distinct_rows(spark, small):
    streamed = jobs.attendance_stream_dedupe(spark, small)
    expected = Tables(spark, small).attendances.distinct().select("attendance_id", "recorded_at", "is_present")
    assert _rows(streamed) == _rows(expected)
