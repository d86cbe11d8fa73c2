"""Search, expectations, delivered files and links between records. All rows, files
and rules are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from eduspark.operators.rules import BatchRule
from eduspark.plans import dashboard, etl, quality
from eduspark.plans.dashboard.text_search import SEARCHED, refresh_search_index, search_students, searchable_cells
from eduspark.sources import deliveries
from eduspark.sources.deliveries import judge_delivery, load_delivery, structure_findings
from eduspark.sources.tables import Tables

DAY = dt.datetime(2023, 5, 1)


def test_search_finds_what_a_scan_finds(spark, odd, tmp_path):
    terms = ["ideal", "o'", "ঢাকা", "a", "mal", "aa", "", "%", "a s", "zzz", "MALE", "male", "MALE", " "]
    cells = [c for c in searchable_cells(spark, odd).collect() if c.value is not None]
    want = {(t, c.student_id): [] for t in terms for c in cells if t.lower() in c.value}
    for t in dict.fromkeys(terms):
        for c in sorted(cells, key=lambda c: c.place):
            if t.lower() in c.value:
                want[t, c.student_id].append(SEARCHED[c.place])
    found = dashboard.student_text_search(spark, odd, terms).collect()
    assert len(found) == len(want) and {(r.term, r.student_id): r.matched_columns for r in found} == want


def test_search_reads_its_own_runs_and_sees_later_loads(spark, folder, tmp_path):
    student = lambda k, name, day=0: {"student_id": k, "full_name": name, "school_id": "S", "created_at": DAY + dt.timedelta(day)}
    base = folder(students=[student("1", "Anna Berg"), student("2", "Bo Ek")], schools=[{"school_id": "S", "name": "Norra"}])
    index = f"{tmp_path}/index"
    refresh_search_index(spark, base, index)
    ids = lambda term: sorted(r.student_id for r in search_students(spark, index, [term]).collect())
    assert (ids("berg"), ids("norra"), ids("lind")) == (["1"], ["1", "2"], [])
    rows = Tables(spark, base).students
    more = spark.createDataFrame([tuple(student(*x).get(c) for c in rows.columns)
                                  for x in (("1", "Anna Lind", 1), ("3", "Cia Berg"))], rows.schema)
    more.write.mode("append").parquet(f"{base}/students.parquet")
    refresh_search_index(spark, base, index)
    assert (ids("berg"), ids("lind"), ids("norra")) == (["3"], ["1"], ["1", "2", "3"])
    plan = spark.read.parquet(f"{index}/grams").where("gram in ('ber', 'erg')")._jdf.queryExecution().toString()
    assert "PushedFilters: [In(gram, [ber,erg])]" in plan


def test_expectations_come_from_earlier_records(spark, folder, tmp_path):
    row = lambda k, day, **x: {"student_id": k, "full_name": "n" * x.pop("n", 5), "created_at": DAY + dt.timedelta(day), **x}
    fee = lambda k, day, fee: {"enrollment_id": k, "enrollment_year": 2020, "fee_amount": fee and Decimal(fee), "created_at": DAY,
                               "updated_at": DAY + dt.timedelta(day)}
    base = folder(students=[row("1", 0, gender="M"), row("2", 400, n=1001), row(None, 400, n=0), row("3", 400, gender="F")],
                  enrollments=[fee("1", 0, 10), fee("2", 0, 20), fee("3", 400, 20), fee("4", 400, 21), fee("5", 400, None)])
    name = BatchRule("long_name", lambda rows: rows["full_name"].str.len() > 1000)
    check = lambda **x: {(r.table, r.column, r.expectation): (r.checked, r.failures) for r in quality.batch_expectations(
        spark, base, store=f"{tmp_path}/store", **x).collect()}
    found = check(rules={"students": (name,)})
    assert found["students", "full_name", "length"] == (3, 2) and found["students", "student_id", "not_null"] == (3, 1)
    assert found["students", "gender", "not_null"] == (3, 2) and ("students", "email", "not_null") not in found
    assert found["enrollments", "fee_amount", "range"] == (2, 1) and found["students", None, "long_name"] == (3, 1)
    assert not any(table == "teachers" for table, _, _ in found)
    # Later batches are held against the stored expectations.
    assert check(as_of="2030-01-01")["students", "gender", "not_null"] == (0, 0)


def test_user_rules_name_their_errors_and_batches_their_columns(spark, folder):
    students = Tables(spark, folder(students=[{"student_id": "1", "created_at": DAY}])).students
    known = quality.derive_expectations("students", students)
    with pytest.raises(Exception, match="rule no_column: KeyError"):
        quality.check_batch("students", students, known, (BatchRule("no_column", lambda rows: rows["x"] > 1),)).collect()
    with pytest.raises(ValueError, match="columns of students"):
        quality.check_batch("students", students.drop("email"), known)


def test_structure_of_delivered_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    files = {"right": "b,a\n1,x\n", "empty": '"a",b\n', "twice": "a,b,a\nx,1,y\n", "other": "﻿a,c\nx,2\n"}
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    spark.createDataFrame([("z", "3")], "a string, b string").coalesce(1).write.parquet(f"{tmp_path}/in/typed")
    found = judge_delivery(spark, f"{tmp_path}/in", [("a", "string"), ("b", "int")],
                           lambda path: path.rsplit("/", 1)[1].split(".")[0].split("-")[0])
    assert sorted(map(tuple, structure_findings(spark, found).collect())) == [
        ("other", "b", "missing"), ("other", "c", "extra"), ("part", "b", "retyped"), ("twice", "a", "repeated")]
    assert [f.name for f in found if f.empty] == ["empty"]
    assert sorted(map(tuple, load_delivery(spark, found, "a string, b int").collect()), key=str) == [("x", 1), ("x", None), ("z", 3)]


def test_one_delivered_file_of_each_kind_is_opened(spark, tmp_path, monkeypatch):
    for k in range(4):
        (tmp_path / f"{k}.csv").write_text("a,b\n1,x\n" if k else "a,b\n")
        spark.createDataFrame([(k, "x")] * (k > 0), "a int, b string").coalesce(1).write.parquet(f"{tmp_path}/typed{k}")
    opened, look_at = [], deliveries._look_at
    monkeypatch.setattr(deliveries, "_look_at", lambda spark, path, name: opened.append(path) or look_at(spark, path, name))
    judge = lambda: [(f.path, f.columns, f.empty, f.findings) for f in judge_delivery(spark, str(tmp_path), [("a", "string")])]
    found = judge()
    assert len(found) == 8 and len(opened) == 2 and sum(f[2] for f in found) == 2
    monkeypatch.setattr(deliveries, "WHOLE", 0)
    assert judge() == found and len(opened) == 10


def test_duplicate_registrations(spark):
    rows = [("1", "Anna Berg", "2010-01-01"), ("R1", "ANNA BERG", "2010-01-01"), ("0", "anna berg", "2010-01-01"),
            ("2", "Anna Berg", "2010-01-02"), ("3", "Anna Berg", None), ("4", "Anna Berg", None), ("5", " ", "2010-01-01"),
            ("6", " ", "2010-01-01"), ("7", None, "2010-01-01")]
    students = spark.createDataFrame(rows, "student_id string, full_name string, date_of_birth string")
    assert sorted(map(tuple, etl.duplicate_registrations(students).collect())) == [("0", "0", 3), ("1", "0", 3), ("R1", "0", 3)]


def test_attendances_find_their_enrollment(spark, folder, tmp_path):
    enrolled = lambda k, school, year, day=1, student="A": {
        "enrollment_id": k, "student_id": student, "school_id": school, "enrollment_year": year,
        "enrollment_date": dt.date(2020, 1, day), "updated_at": DAY, "created_at": DAY}
    seen = lambda k, school, year, date=None, student="A": {
        "attendance_id": k, "student_id": student, "school_id": school, "academic_year": year, "attendance_date": date,
        "recorded_at": DAY}
    base = folder(
        enrollments=[enrolled("1", "S", 2020), enrolled("2", "T", 2020, 5), enrolled("3", "T", 2020, 5), enrolled("4", None, 2021),
                     enrolled("5", "S", None), enrolled("6", "S", 2020, student=None)],
        attendances=[seen("a", "S", "2020-21"), seen("b", "T", "2020"), seen("c", "?", "2020"), seen("d", None, None, dt.date(2021, 3, 1)),
                     seen("e", "S", "x", dt.date(2020, 3, 1)), seen("f", "S", None), seen("g", "S", "2020", student=None), seen("a", "S", "2020")])
    found = etl.attendance_enrollment_link(spark, base, f"{tmp_path}/linked")
    assert sorted(((r.attendance_id, r.enrollment_id, r.same_school) for r in found.collect()), key=str) == [
        ("a", "1", True), ("a", "1", True), ("b", "3", True), ("c", "3", False), ("d", "4", None), ("e", None, None),
        ("f", None, None), ("g", None, None)]
    assert tuple(spark.read.parquet(f"{tmp_path}/linked/report").first()) == (8, 3)


def test_small_delivered_files_share_tasks(spark, tmp_path):
    for k in range(40):
        (tmp_path / f"{k}.csv").write_text("a\n" + "1\n" * (k % 2))
    context, setting = spark.sparkContext, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    context.setJobGroup("judge", "delivered files")
    try:
        files = judge_delivery(spark, str(tmp_path), [("a", "string")])
    finally:
        spark.conf.set(setting, before)
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {f.name: (f.empty, f.findings) for f in files} == {f"{k}.csv": (k % 2 == 0, []) for k in range(40)}
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("judge") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= context.defaultParallelism
