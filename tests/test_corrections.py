"""Rows that loads must keep and inputs that reports must survive. All input is
made up for the tests."""

import datetime as dt
import hashlib
import uuid
from decimal import Decimal

import pytest

from eduspark.plans import audit, dashboard, etl, profiles
from eduspark.sources import sinks

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_upsert_keeps_null_months_and_drops_emptied_ones(spark):
    table = f"fact_{uuid.uuid4().hex[:8]}"
    rows = lambda *r: spark.createDataFrame(list(r), "id string, v int, month date")
    sinks.upsert_partitions(spark, table, rows(("a", 1, None), ("b", 1, None), ("c", 1, JAN), ("d", 1, FEB)), "id")
    sinks.upsert_partitions(spark, table, rows(("a", 2, None), ("c", 2, FEB)), "id")
    spark.catalog.refreshTable(table)
    assert sorted(map(tuple, spark.table(table).select("id", "v", "month").collect())) == [
        ("a", 2, None), ("b", 1, None), ("c", 2, FEB), ("d", 1, FEB)]
    spark.sql(f"DROP TABLE {table}")


def result(key, school, year, marks, subject="SUB1"):
    return {"assessment_result_id": key, "school_id": school, "student_id": f"S{key}", "academic_year": year,
            "subject_id": subject, "marks_obtained": marks and Decimal(marks), "max_marks": 100,
            "recorded_at": dt.datetime(2024, 1, 1), "assessment_id": "A"}


def test_school_rollup_keeps_every_year(spark, folder):
    base = folder(
        assessment_results=[result("1", "X", "2020", 50), result("2", "X", "2022", 60), result("3", "X", "2023", None)],
        attendances=[{"attendance_id": "1", "school_id": "X", "academic_year": "2021-22", "is_present": True,
                      "recorded_at": dt.datetime(2024, 1, 1)}])
    rows = {r.year: tuple(r)[2:] for r in dashboard.school_performance_rollup(spark, base).collect()}
    assert rows == {2020: (50.0, 100.0, None, None), 2021: (None, None, 100.0, None),
                    2022: (60.0, 100.0, None, 10.0), 2023: (None, None, None, None)}
    none = dashboard.performance_key_metrics(spark, base, academic_year="1999").first()
    assert (none.students, none.pass_rate) == (0, None)


def test_heatmap_keeps_null_groups(spark, folder):
    base = folder(assessment_results=[result("1", "X", "2020", 50, None), result("2", "Y", "2020", 70)],
                  schools=[{"school_id": "X", "division": "Dhaka"}, {"school_id": "Y", "division": None}])
    rows = {(r.division, r.subject_id, r.avg_score, r.n)
            for r in dashboard.division_subject_heatmap(spark, base).collect()}
    assert rows == {("Dhaka", None, 50.0, 1), (None, "SUB1", 70.0, 1)}


def test_profile_statistics_of_flat_and_short_data(spark, folder):
    base = folder(student_profiles=[
        {"student_id": str(k), "academic_year": 2020 + k % 2, "bangla": 50.0, "english": float(k), "science": 2.0 * k,
         "gpa": 1.0 + k} for k in range(6)])
    pairs = {(r.col_a, r.col_b): r.r for r in profiles.correlation_matrix(spark, base).collect()}
    assert pairs["bangla", "english"] is None
    assert pairs["english", "science"] == pytest.approx(1.0)
    assert {r.p_value for r in profiles.subject_trend_stats(spark, base).collect()} == {None}


def test_redaction():
    redact = audit.jobs.redact_text
    assert redact('{"a": 1, "a": [true, {"Token": 5}], "Api_Key": "", "n": null}') == \
        '{"a":1,"a":[true,{"Token":"[REDACTED]"}],"Api_Key":"[REDACTED]","n":null}'
    assert redact('{"password": "pw-1"}') == \
        f'{{"password":"sha256:{hashlib.sha256(b"pw-1").hexdigest()[:16]}..."}}'
    assert redact('["my SECRET", "fine"]') == '["[REDACTED]","fine"]'
    assert (redact("{broken secret"), redact("{broken"), redact(None)) == ("[REDACTED]", "{broken", None)


def test_loads_stop_when_files_lack_a_required_column(spark, tmp_path):
    spark.createDataFrame([("1",)], "student_id string").write.parquet(f"{tmp_path}/students.parquet")
    with pytest.raises(ValueError, match="full_name"):
        etl.student_etl_load(spark, str(tmp_path))
