"""Loads write their target, findings and report, and may be repeated. All input
is made up for the tests."""

import datetime as dt
import uuid

import pytest

from eduspark.plans import audit, etl, warehouse
from eduspark.sources import sinks


def day(*ymd):
    return dt.datetime(*ymd)


def student(key, name, born="2012-05-01", created=day(2023, 1, 1)):
    return {"student_id": key, "full_name": name, "date_of_birth": born, "created_at": created}


def report(spark, target):
    return tuple(etl.load_report(spark, target).first())


def test_student_load_reports_and_repeats(spark, folder, tmp_path):
    base = folder(students=[student(" s1", "ann  LEE"), student("S1", "ann may lee", created=day(2024, 1, 1)),
                            student("S2", "bo", born="1980-01-01"), student(None, "nobody")])
    target = f"{tmp_path}/target"
    for inserted, updated in ((2, 0), (0, 2)):
        rows = {r.student_id: r.full_name for r in etl.student_etl_load(spark, base, target).collect()}
        assert rows == {"S1": "Ann May Lee", "S2": "Bo"}
        assert report(spark, target) == (4, inserted, updated, 1)
        findings = sinks.read_batch(spark, f"{target}/findings", "run", "2025-01-01").collect()
        assert [(r.student_id, r.errors) for r in findings] == [("S2", ["bad_age"])]


def enrollment(key, year=2023, grade="Class 5", status="active", **more):
    return {"enrollment_id": key, "student_id": "S1", "school_id": "X", "enrollment_year": year, "grade": grade,
            "status": status, "updated_at": day(2024, 1, 1), "enrollment_date": dt.date(2024, 1, 9), **more}


def test_enrollment_load_holds_back_rows_with_errors(spark, folder, tmp_path):
    base = folder(enrollments=[enrollment("E1"), enrollment("E2", year=1900), enrollment("E3", grade="Class 13")])
    target = f"{tmp_path}/target"
    for _ in range(2):
        rows = {r.enrollment_id: (r.year_valid, r.grade_number)
                for r in etl.enrollment_etl_load(spark, base, target).collect()}
        assert rows == {"E1": (True, 5), "E2": (False, 5), "E3": (True, 13)}
        assert [r.enrollment_id for r in sinks.read_snapshot(spark, f"{target}/rows").collect()] == ["E1"]
    assert report(spark, target) == (3, 0, 1, 2)


def test_quarantine_batch_repeats_without_copies(spark, folder, tmp_path):
    base = folder(enrollments=[enrollment("E1"), enrollment("E1"), enrollment(" ", status="?")],
                  schools=[{"school_id": "X "}])
    rows = sorted((r.enrollment_id, r.failed_rules, r.is_valid)
                  for r in etl.enrollment_quarantine(spark, base).collect())
    assert rows == [(" ", ["missing_enrollment_id", "bad_status"], False), ("E1", [], True), ("E1", [], True)]
    batch, schools = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("enrollments", "schools"))
    load = lambda **how: etl.load_enrollment_batch(spark, batch, schools, f"{tmp_path}/t", f"{tmp_path}/q", **how)
    assert load(dry_run=True) == {"valid": 2, "rejected": 1, "dry_run": True}
    assert not (tmp_path / "t").exists()
    load(), load()
    assert (spark.read.parquet(f"{tmp_path}/t").count(), spark.read.parquet(f"{tmp_path}/q").count()) == (2, 1)


def test_nightly_extract_adds_each_night_once(spark, folder, tmp_path):
    base = folder(students=[student("S1", "a", created=day(2024, 12, 31)), student("S2", "b", created=day(2025, 1, 1))],
                  assessment_results=[{"assessment_result_id": "R1", "recorded_at": day(2024, 12, 25)},
                                      {"assessment_result_id": "R2", "recorded_at": day(2024, 12, 24)}])
    staging = f"{tmp_path}/staging"
    rows = etl.nightly_incremental_extract(spark, base, staging=staging).collect()
    assert sorted(map(tuple, rows)) == [("assessment_results", "R1", day(2024, 12, 25)),
                                        ("students", "S1", day(2024, 12, 31))]
    assert not etl.run_nightly_extract(spark, base, staging, "2025-01-01 00:00:00")
    assert etl.run_nightly_extract(spark, base, staging, "2025-01-01 12:00:00")
    staged = spark.read.parquet(f"{staging}/students").select("student_id").collect()
    assert sorted(r.student_id for r in staged) == ["S1", "S2"]


def test_upsert_modes(spark, folder):
    base = folder(students=[student("S1", "a"), student("S1", "b", created=day(2024, 5, 1)), student("S2", "c"),
                            student("S3", "d", created=day(2024, 5, 1)), student(None, "e", created=day(2024, 5, 1))])
    origins = lambda mode: {r.student_id: r.origin for r in etl.student_upsert_modes(spark, base, mode).collect()}
    assert origins("update") == {"S1": "both_batch_won", "S2": "target", "S3": "batch"}
    assert origins("ignore") == {"S1": "both_target_kept", "S2": "target", "S3": "batch"}
    with pytest.raises(ValueError, match="already in the target"):
        origins("error")


def test_audit_cleanup_keeps_events_without_a_time(spark, folder, tmp_path):
    base = folder(audit_events=[{"id": 1, "timestamp": day(2023, 12, 31)}, {"id": 2, "timestamp": day(2024, 1, 2)},
                                {"id": 3}])
    done = audit.audit_retention_cleanup(spark, base, target=f"{tmp_path}/audit").first()
    assert tuple(done) == (1, 2, day(2024, 1, 2))
    assert sorted(r.id for r in sinks.read_snapshot(spark, f"{tmp_path}/audit").collect()) == [2, 3]


def test_fact_refresh_rewrites_late_changes(spark, folder):
    base = folder(enrollments=[enrollment("E1"), enrollment("E2", enrollment_date=None),
                               enrollment("E1", status="transfer", updated_at=day(2024, 6, 1))])
    table = f"fact_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        rows = warehouse.fct_enrollments(spark, base, table=table).select("enrollment_id", "status", "month")
        assert sorted(map(tuple, rows.collect())) == [("E1", "transferred", dt.date(2024, 1, 1)),
                                                      ("E2", "active", None)]
    spark.sql(f"DROP TABLE {table}")


def test_teacher_dimension_is_stored_and_merged(spark, folder, tmp_path):
    base = folder(teachers=[{"teacher_id": "T", "qualification": q, "updated_at": day(y, 1, 1)}
                            for q, y in (("BA", 2020), ("BA", 2021), ("MA", 2022))])
    for _ in range(2):
        rows = warehouse.dim_teachers_scd2(spark, base, target=f"{tmp_path}/dim").collect()
        assert sorted((r.qualification, r.valid_from.year, r.is_current) for r in rows) == [
            ("BA", 2020, False), ("MA", 2022, True)]
