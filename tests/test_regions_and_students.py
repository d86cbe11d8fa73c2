"""Regional and per-student reports on rows made up for the tests."""

import csv
import datetime as dt
from decimal import Decimal

import pytest

from eduspark.plans import dashboard, profiles, quality
from eduspark.plans.etl.release import deidentified_student_release, release_students
from eduspark.sources.files import read_json_envelope
from eduspark.sources.student_files import read_student_folder
from eduspark.sources.tables import Tables

T0, T1, T2 = (dt.datetime(2024, 1, day) for day in (1, 2, 3))


def result(key, student, marks, **more):
    return {"assessment_result_id": key, "student_id": student, "school_id": "X", "academic_year": "2024",
            "marks_obtained": marks if marks is None else Decimal(str(marks)), "max_marks": 100,
            "assessment_id": "A", "assessment_date": dt.date(2024, 3, 5), "recorded_at": T0} | more


def enrollment(key, student, school="X", status="active", **more):
    return {"enrollment_id": key, "student_id": student, "school_id": school, "enrollment_year": 2024,
            "grade": "6", "status": status, "created_at": T0, "updated_at": T0} | more


def student(key, when=T0, **more):
    return {"student_id": key, "full_name": "name", "school_id": "X", "created_at": when} | more


def school(key, division, **more):
    return {"school_id": key, "name": key, "division": division, "total_teachers": 2, "created_at": T0} | more


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_ranks_share_ties_and_ignore_spelling(spark, folder):
    base = folder(
        enrollments=[enrollment("1", "a"), enrollment("2", "b", grade="Class 6"), enrollment("3", "c"),
                     enrollment("4", "d", section=" a "), enrollment("5", "e", section="A"), enrollment("6", "none")],
        assessment_results=[result("1", "a", 80), result("2", "b", 80), result("3", "c", 70), result("4", "d", 90),
                            result("5", "e", 10), result("6", "e", 10.01), result("7", "e", None)])
    assert rows(dashboard.class_school_ranks(spark, base),
                "enrollment_id", "avg_percentage", "rank_in_class", "rank_in_school") == {
        ("1", Decimal("80.00"), 1, 2), ("2", Decimal("80.00"), 1, 2), ("3", Decimal("70.00"), 3, 4),
        ("4", Decimal("90.00"), 1, 1), ("5", Decimal("10.01"), 2, 5)}


def test_yearly_development_of_a_student(spark, folder):
    base = folder(
        assessment_results=[result("1", "a", 50, academic_year="2020", subject_id="S"),
                            result("2", "a", 60, academic_year="2022-23"), result("3", "a", 30, academic_year="2023"),
                            result("4", "a", 99, academic_year="?"), result("5", None, 5)],
        attendances=[{"attendance_id": str(k), "student_id": "a", "academic_year": "2021", "recorded_at": T0,
                      "attendance_date": dt.date(2021, 1, 1), "is_present": x}
                     for k, x in enumerate([True, False, None])])
    found = {r.year: tuple(r)[3:] for r in dashboard.student_performance_rollup(spark, base).collect()}
    assert found == {2020: ("B", 1, None, None, None), 2021: (None, 0, 50.0, None, None),
                     2022: ("A-", 0, None, 20.0, "improving"), 2023: ("F", 0, None, -50.0, "fluctuating"),
                     None: ("A+", 0, None, None, None)}


def test_detail_rows_and_their_filters(spark, folder):
    base = folder(
        students=[student("A", division="dhaka"), student("B")], schools=[school("X", "Dhaka")],
        subjects=[{"subject_id": "M", "subject_name": "Maths 100%"}],
        assessment_results=[result("1", "A", 50, subject_id="M"), result("2", "A", 20, school_id="?"),
                            result("3", "stranger", 20)])
    def keys(**options):
        return rows(dashboard.performance_dashboard_rows(spark, base, **options), "student_id", "assessment_result_id")
    assert keys() == {("A", "1"), ("A", "2"), ("B", None)}
    assert keys(filters={"subject_name": "S 100%"}) == {("A", "1")}
    assert keys(filters={"subject_name": "m%s"}) == set()
    assert keys(filters={"division": ["Dhaka", "Khulna"]}, last_date="2024-03-05") == {("A", "1"), ("A", "2")}
    assert keys(first_date="2024-03-06") == set()
    with pytest.raises(ValueError):
        keys(filters={"marks": "1"})


def test_results_take_the_version_of_their_day(spark, folder):
    base = folder(
        students=[student("a", T0, division="Dhaka"), student("a", T0, division="Dhaka"),
                  student("a", dt.datetime(2024, 1, 2, 0, 0, 0, 500000), division="Khulna")],
        assessment_results=[result(str(day), "a", 50, assessment_date=day and dt.date(2024, 1, day))
                            for day in (1, 2, 3, None)]
        + [result("early", "a", 50, assessment_date=dt.date(2023, 1, 1)), result("lost", "z", 50)])
    assert rows(dashboard.results_with_student_history(spark, base),
                "assessment_result_id", "student_version", "division") == {
        ("1", 1, "Dhaka"), ("2", 1, "Dhaka"), ("3", 2, "Khulna"), ("None", None, None), ("early", None, None),
        ("lost", None, None)}


def test_regions_keep_records_without_a_place(spark, folder):
    base = folder(
        schools=[school("X", "DHAKA", is_rural=True, total_capacity=4), school("Y", None), school("Z", "Khulna")],
        students=[student("a", gender="F"), student("b", gender="M", school_id="?"), student("a", T1, gender="F")],
        enrollments=[enrollment("1", "a"), enrollment("2", "b", status="dropout"),
                     enrollment("2", "b", updated_at=T1), enrollment("3", "c", status="Transfer", transfer_school_id="Z"),
                     enrollment("4", "c", "?", "transferred"), enrollment("5", "d", transfer_school_id="Z")],
        attendances=[{"attendance_id": str(k), "school_id": s, "attendance_date": dt.date(2024, 1, 9), "is_present": x,
                      "is_excused": e, "recorded_at": T0}
                     for k, (s, x, e) in enumerate([("X", True, None), ("X", False, True), (None, False, None),
                                                    ("?", None, None)])])
    month = dt.date(2024, 1, 1)
    assert rows(dashboard.division_attendance_months(spark, base)) == {
        ("Dhaka", month, 1, 1, 0, 0, 50.0), (None, month, 0, 0, 1, 1, 0.0)}
    assert rows(dashboard.division_yearly_rollup(spark, base)) == {("Dhaka", 2024, 4, 0, 1, 0.0)}
    assert rows(dashboard.regional_resources(spark, base)) == {
        ("Dhaka", 1, 1, 2, 4, 1, 1, 0, 1.0, 0.5), ("Khulna", 1, 0, 2, None, 0, 0, 0, 0.0, 0.0),
        (None, 1, 0, 2, None, 1, 0, 1, 1.0, 0.5)}
    assert rows(dashboard.school_enrollment_capacity(spark, base)) == {
        ("X", "X", 4, 3, 75.0, 1.5), ("Y", "Y", 0, 0, None, 0.0), ("Z", "Z", 0, 0, None, 0.0)}
    assert rows(dashboard.transfer_flows(spark, base)) == {
        ("Dhaka", True, "Khulna", None, 1, 1, 100.0), (None, None, None, None, 1, 1, 100.0)}


def test_monthly_scores(spark, folder):
    base = folder(assessment_results=[
        result("1", "a", 20), result("1", "a", 40, recorded_at=T1), result("2", "b", 20), result("3", "b", None),
        result("4", "b", 50, assessment_date=dt.date(2024, 4, 1)), result("5", "b", 50, assessment_date=None)])
    found = {r.month.month: tuple(r)[1:] for r in dashboard.monthly_score_trend(spark, base).collect()}
    assert found == {3: (2, 30.0, pytest.approx(200 ** 0.5), 1, 50.0), 4: (1, 50.0, None, 1, 100.0)}


def test_gpa_changes(spark, folder):
    gpa = {2019: 2.0, 2020: 2.0, 2021: 2.0, 2023: 3.0, 2024: 2.0}
    base = folder(student_profiles=[{"student_id": str(y), "academic_year": y, "division": "Dhaka", "gpa": g}
                                    for y, g in gpa.items()]
                  + [{"student_id": "k", "academic_year": 2020, "division": "Khulna", "gpa": 0.0}])
    assert {(*tuple(r)[:-1], *r.change_years) for r in profiles.division_gpa_changes(spark, base).collect()} == {
        ("Dhaka", 2019, 2024, 2.0, 2.0, 0.0, 0.0, 2023), ("Khulna", 2020, 2020, 0.0, 0.0, 0.0, None)}


def test_consistency_counts_known_values_only(spark, folder):
    base = folder(
        students=[student("A", date_of_birth="2010-05-05", email=""), student("B", email="x" * 1000)],
        enrollments=[enrollment("1", "A", enrollment_date=dt.date(2010, 5, 5)),
                     enrollment("2", "A", enrollment_date=dt.date(2010, 5, 4)),
                     enrollment("3", "B", enrollment_date=dt.date(1999, 1, 1))],
        assessment_results=[result("1", "A", 101), result("2", "A", -1), result("3", "A", 100),
                            result("4", "A", 5, max_marks=0), result("5", "A", None)])
    found = {(r.table, r.check): tuple(r)[2:] for r in quality.record_consistency_checks(spark, base).collect()}
    assert len(found) == 16
    assert found["students", "text_length"] == (2, 1, False)
    assert found["enrollments", "enrolled_before_birth"] == (2, 1, False)
    assert found["assessment_results", "bad_percentage"] == (3, 2, False)
    assert found["assessment_results", "negative_marks"] == (4, 1, False)
    assert found["assessment_results", "bad_max_marks"] == (5, 1, False)
    assert found["student_profiles", "bad_gpa"] == (0, 0, True)


def test_release_withholds_rare_students(spark, folder, tmp_path):
    base = folder(students=[student(str(k), gender="F") for k in range(3)] + [student("rare", gender="M")])
    students = Tables(spark, base).students
    assert release_students(students, f"{tmp_path}/out", "made up", min_group=3) == {"released": 3, "withheld": 1}
    one, same, other = (rows(deidentified_student_release(spark, base, salt, 3)) for salt in ("a", "a", "b"))
    assert one == same and len(one) == 3 and not one & other
    assert {r[1:] for r in one} == {(None, "Female", None)}
    with pytest.raises(ValueError):
        deidentified_student_release(spark, base)


def test_student_files_match_by_header(spark, tmp_path):
    odd = ' 007, "q"\r\nঢাকা '
    files = {"a": [["student_id", "full_name", "created_at"], ["1", odd, "2024-01-01T06:00:00+06:00"]],
             "e": [["student_id", "full_name"], ["3", odd]],
             "b": [["SEX", "Name", "Student_ID"], ["F", "n", "2"], ["", "n", "2"], ["", "n", "2"]],
             "c": [["full_name"], ["n"]], "d": []}
    for name, lines in files.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(lines)
    found, skipped = read_student_folder(spark, str(tmp_path))
    assert sorted(map(tuple, found.select("student_id", "full_name", "gender", "created_at").collect()), key=str) == [
        ("1", odd, None, T0), ("2", "n", "F", None), ("2", "n", None, None), ("2", "n", None, None),
        ("3", odd, None, None)]
    assert sorted(path[-5:] for path in skipped) == ["c.csv", "d.csv"]
    with pytest.raises(ValueError):
        read_student_folder(spark, str(tmp_path / "c.csv"))


def test_json_payloads_come_in_four_shapes(spark, tmp_path):
    payloads = ['[{"a": 1, "d": 1.25}, {"a": 2}]', '{"data": [{"a": 3}, {"a": 4}]}', '{"results": [{"a": 5}]}', '{"a": 6}']
    for k, payload in enumerate(payloads):
        (tmp_path / f"{k}.json").write_text(payload)
    found = read_json_envelope(spark, str(tmp_path), "a int, d decimal(5,2)")
    assert rows(found) == {(1, Decimal("1.25")), *((k, None) for k in range(2, 7))}
