"""Models on made-up profiles and on tables with repeated rows."""

import pytest

from eduspark.plans import ml
from eduspark.sources.tables import Tables


def test_only_the_feature_behind_the_target_matters(spark, folder):
    base = folder(student_profiles=[
        {"student_id": str(k), "academic_year": 2020, "gpa": k % 50 / 10, "previous_year_gpa": k % 50 / 10,
         "english": float(k * 7 % 31), "total_school_days": 100, "days_present": k * 13 % 100, "dropout_risk": k % 2,
         **{c: float(k * p % 29) for c, p in (("bangla", 3), ("mathematics", 5), ("science", 11),
                                              ("social_studies", 17), ("study_hours_per_day", 19),
                                              ("family_income", 23), ("teacher_student_ratio", 2),
                                              ("school_infrastructure_score", 13))},
         "home_internet": k % 3 % 2, "extracurricular_activities": k % 5} for k in range(600)])
    found = {r.feature: r for r in ml.permutation_importance(spark, base, repeats=4).collect()}
    assert len(found) == 17
    # Two independent draws of values with deviation 1.44 differ by 1.44 * sqrt(2).
    assert found.pop("previous_year_gpa").importance_mean == pytest.approx(2.04, abs=0.2)
    assert all(abs(r.importance_mean) < 1e-6 for r in found.values())


def test_risk_scores_keep_repeated_rows(spark, odd):
    scores = ml.batch_risk_scoring(spark, odd)
    assert scores.count() == Tables(spark, odd).student_profiles.count()
