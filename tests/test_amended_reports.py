"""Ties, impossible and missing values, flat data; all rows are made up."""

import datetime as dt
import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from eduspark.operators.filters import condition
from eduspark.plans import ml, profiles, warehouse
from eduspark.sources.files import read_csv
from eduspark.sources.tables import Tables
from eduspark.streaming import jobs

DAY = dt.datetime(2024, 5, 1)


def test_one_teacher_version_counts_per_update(spark, folder):
    same = {"teacher_id": "T1", "updated_at": DAY, "created_at": DAY}
    base = folder(teachers=[
        {**same, "qualification": "BA", "full_name": "B"}, {**same, "qualification": "MA", "full_name": "B"},
        {**same, "qualification": "PhD", "full_name": "A"},
        {**same, "qualification": "None", "full_name": "Z", "created_at": DAY - dt.timedelta(1)},
        {**same, "qualification": "MA", "full_name": "B", "updated_at": DAY + dt.timedelta(2)},
        {**same, "qualification": "BEd", "full_name": "B", "updated_at": DAY + dt.timedelta(3)}])
    found = sorted((r.valid_from, r.valid_to, r.qualification) for r in warehouse.dim_teachers_scd2(spark, base).collect())
    end = DAY + dt.timedelta(3)
    assert found == [(DAY, end, "MA"), (end, None, "BEd")]


def test_teacher_keys_are_unique_on_odd_tables(spark, odd):
    dim = warehouse.dim_teachers_scd2(spark, odd)
    assert dim.count() == dim.select("teacher_id", "valid_from").distinct().count()


@pytest.mark.parametrize("gpas", [[], [3.0], [3.0, 3.0, 3.0, 3.0], [2.0, 3.0]])
def test_statistics_of_flat_data(spark, folder, gpas):
    base = folder(student_profiles=[
        {"student_id": str(k), "academic_year": 2020, "gpa": g, "gender": ["Female", "Male"][k % 2], "division": "ab"[k % 2],
         "socioeconomic_status": "xy"[k % 2], "bangla": (-1.0) ** k} for k, g in enumerate(gpas)])
    tests = profiles.group_tests(spark, base).collect()
    assert sorted(r.test for r in tests) == ["anova", "kruskal", "mann_whitney", "t"]
    if len(set(gpas)) < 2:
        assert all(r.p_value is None for r in tests if r.test != "mann_whitney")
    described = {r.column: r for r in profiles.describe_profiles(spark, base).collect()}
    if len(gpas) == 4:
        assert described["bangla"].mean == 0 and described["bangla"].cv is None
    profiles.iqr_outliers(spark, base).collect()


def test_expired_months_are_deleted(spark, folder, tmp_path):
    days = [dt.date(2018, 1, 5), dt.date(2019, 12, 31), dt.date(2020, 1, 1), dt.date(2023, 3, 3), None]
    base = folder(
        attendances=[{"attendance_id": str(k), "attendance_date": d, "recorded_at": DAY} for k, d in enumerate(days)],
        enrollments=[{"enrollment_id": str(k), "enrollment_date": d, "updated_at": DAY, "created_at": DAY}
                     for k, d in enumerate(days)])
    tables = {fact: f"{fact}_{uuid.uuid4().hex}" for fact in ("attendances", "enrollments")}
    for table, load in zip(tables.values(), (warehouse.fct_attendances, warehouse.fct_enrollments)):
        load(spark, base, "2025-01-01", table)
    kept = warehouse.fact_partition_retention(spark, base, tables=tables, report=f"{tmp_path}/report").collect()
    assert {(r.fact, str(r.month), r.kept) for r in kept} == {
        ("attendances", "2018-01-01", False), ("attendances", "2019-12-01", False), ("attendances", "2020-01-01", False),
        ("attendances", "2023-03-01", True), ("enrollments", "2018-01-01", False), ("enrollments", "2019-12-01", False),
        ("enrollments", "2020-01-01", True), ("enrollments", "2023-03-01", True)}
    deleted = {r.fact: r.deleted_rows for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    assert deleted == {"attendances": 3, "enrollments": 3}
    left = [[str(r.month) for r in spark.table(t).orderBy("month").collect()] for t in tables.values()]
    assert left == [["2023-03-01"], ["2020-01-01", "2023-03-01"]]


def test_saved_models_score_raw_profiles(spark, small, tmp_path):
    report = {r.model: r for r in ml.gpa_regression(spark, small, target=str(tmp_path)).collect()}
    rows = ml.profile_features(spark, small)
    for name in report:
        scored = PipelineModel.load(f"{tmp_path}/{name}").transform(rows.filter("is_test and gpa is not null"))
        rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("gpa")) ** 2))).first()[0]
        assert rmse == pytest.approx(report[name].rmse)


def login(key, ip, minute):
    return {"id": key, "event_type": "authentication", "action": "login_failed", "success": False, "ip_address": ip,
            "timestamp": DAY + dt.timedelta(minutes=minute)}


def test_each_alert_is_stored_once_with_its_severity(spark, folder, tmp_path):
    base = folder(audit_events=[login(k, "1.1.1.1", 60 + k) for k in range(6)] + [login(9, "2.2.2.2", 60)])
    run = lambda: jobs.run_alert_stream(spark, base, f"{tmp_path}/work", "audit_events", jobs.login_failure_windows, "high")
    schema = "ip_address string, window_start timestamp_ntz, failures bigint"
    first = jobs.alerts(spark, run(), schema).collect()
    assert len(first) == 12 and {(r.ip_address, r.severity) for r in first} == {("1.1.1.1", "high")}
    more = spark.createDataFrame([tuple(login(20 + k, "2.2.2.2", 61 + k).values()) for k in range(5)]
                                 + [tuple(login(30, "1.1.1.1", 62).values())],
                                 "id long, event_type string, action string, success boolean, ip_address string, timestamp timestamp_ntz")
    more.write.mode("append").parquet(f"{base}/audit_events.parquet")
    for _ in range(2):  # the second run finds nothing new
        found = jobs.alerts(spark, run(), schema)
        want = jobs.login_failure_windows(Tables(spark, base).audit_events)
        rows = sorted((r.ip_address, r.window_start, r.failures) for r in found.collect())
        assert rows == sorted((r.ip_address, r.window_start, r.failures) for r in want.collect()) and len(rows) > 12


def test_an_alert_is_withdrawn_when_its_window_recovers(spark, folder, tmp_path):
    line = lambda key, status: {"log_id": key, "received_at": DAY, "line": f"2024-03-01T10:01:00Z INFO web.access GET /x {status} 12ms"}
    base = folder(app_logs=[line(1, 500), line(2, 200)])
    run = lambda: jobs.alerts(spark, jobs.run_alert_stream(
        spark, base, f"{tmp_path}/work", "app_logs", jobs.error_rate_windows, "critical", "1 day"),
        "window_start timestamp_ntz, requests bigint, errors bigint, error_rate double").collect()
    assert [r.error_rate for r in run()] == [0.5]
    more = spark.createDataFrame([tuple(line(k, 200).values()) for k in range(3, 30)], "log_id long, received_at timestamp_ntz, line string")
    more.write.mode("append").parquet(f"{base}/app_logs.parquet")
    assert run() == []


def test_lines_above_the_header_are_skipped(spark, tmp_path):
    for k in range(2):
        (tmp_path / f"{k}.csv").write_text(f"Export of school {k}\n\nid,name\n{k},a\n{k + 10},\"b, c\"\n")
    found = read_csv(spark, str(tmp_path), "id int, name string", skip_rows=2)
    assert sorted(map(tuple, found.collect())) == [(0, "a"), (1, "a"), (10, "b, c"), (11, "b, c")]


def test_conditions(spark):
    df = spark.createDataFrame([(1, "Ab"), (2, "b"), (3, None)], "n int, s string")
    left = lambda *filters: [r.n for r in df.filter(condition(filters)).orderBy("n").collect()]
    assert left(("n", "ge", 2), ("s", "not_null", None)) == [2]
    assert left(("s", "ilike", "%B")) == [1, 2] and left(("n", "in", [1, 3])) == [1, 3] and left(("s", "is_null", None)) == [3]
