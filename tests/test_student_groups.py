"""Groups of students, grids and n-th results on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from eduspark.plans import dashboard, profiles


def profile(k, **x):
    return {"student_id": str(k), "academic_year": 2020, "dropout_risk": 0, "total_school_days": 200, "days_present": 180, **x}


def test_risk_groups(spark, folder):
    base = folder(student_profiles=[
        profile(1, dropout_risk=1, gpa=2.0, gender="Female", area_type="Rural", days_present=100),
        profile(2, dropout_risk=1, gpa=3.0, gender="Male", area_type="Rural"), profile(3, gpa=4.0, gender="Male", area_type="Urban"),
        profile(4, gpa=None, gender="Male", area_type="Rural"), profile(5, gpa=1.0, dropout_risk=None)])
    found = {r.feature: tuple(r)[1:] for r in profiles.risk_group_profile(spark, base).collect()}
    assert found["gpa"] == (2.5, 4.0, None, None, -1.5) and found["days_absent"][:2] == (60.0, 20.0)
    assert found["gender"] == (50.0, 0.0, "Female", "Male", 50.0)
    assert found["area_type"] == (100.0, 50.0, "Rural", "Rural", 50.0)
    assert "mother_education" not in found


def test_income_bands(spark, folder):
    incomes = [9999.0, 10000.0, 30000.0, 30001.0, None]
    base = folder(student_profiles=[profile(k, family_income=x, gpa=float(k), institution_type="ba"[k % 2], dropout_risk=k % 2)
                                    for k, x in enumerate(incomes)])
    found = {r.income_band: (r.students, r.avg_gpa, r.at_risk_pct, r.usual_institution)
             for r in profiles.income_band_performance(spark, base).collect()}
    assert found == {"Low Income": (1, 0.0, 0.0, "b"), "Middle Income": (2, 1.5, 50.0, "a"), "High Income": (1, 3.0, 100.0, "a"),
                     "Unknown": (1, 4.0, 0.0, "b")}


def test_projection_goes_on_by_the_mean_step(spark, folder):
    base = folder(student_profiles=[profile(k, division="dhaka", academic_year=y, gpa=g) for k, (y, g) in enumerate(
        [(2019, 3.0), (2020, 3.5), (2022, 4.5)])] + [profile(9, division="Khulna", gpa=3.0)])
    found = [(r.division, r.academic_year, r.projected_gpa) for r in profiles.division_gpa_projection(spark, base, 2).collect()]
    assert sorted(found) == [("Dhaka", 2023, 5.0), ("Dhaka", 2024, 5.0)]


@pytest.fixture
def results(folder):
    row = lambda k, day, marks, **x: {
        "assessment_result_id": str(k), "student_id": "A", "subject_id": "M", "school_id": "S", "assessment_date": day,
        "marks_obtained": Decimal(marks), "max_marks": 100, "recorded_at": dt.datetime(2024, 1, 1), **x}
    return folder(schools=[{"school_id": "S", "division": "DHAKA"}], assessment_results=[
        row(1, dt.date(2020, 2, 1), 50), row(2, dt.date(2020, 2, 1), 70), row(3, dt.date(2021, 3, 1), 90), row(4, None, 10),
        row(5, dt.date(2020, 1, 1), 20, student_id="B")])


def test_grid_has_all_columns(spark, results, empty_tables):
    grid = dashboard.division_score_grid(spark, results).first().asDict()
    assert len(grid) == 13 and (grid["division"], grid["m01"], grid["m02"], grid["m03"], grid["m04"]) == ("Dhaka", 20, 60, 90, None)
    years = dashboard.division_score_grid(spark, results, "year", (2020, 2022)).first()
    assert (years.y2020, years.y2021, years.y2022) == (pytest.approx(140 / 3), 90, None)
    assert len(dashboard.division_score_grid(spark, str(empty_tables)).columns) == 13


def test_nth_latest_result(spark, results):
    nth = lambda n: [(r.student_id, r.assessment_result_id) for r in dashboard.nth_latest_results(spark, results, n).orderBy("student_id").collect()]
    assert [nth(n) for n in (1, 2, 3, 4, 5)] == [[("A", "3"), ("B", "5")], [("A", "2")], [("A", "1")], [("A", "4")], []]
