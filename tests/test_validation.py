"""Cross-validation and ROC curve of the models."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from eduspark.plans import ml
from eduspark.plans.ml.models import dropout_predictions


def test_each_row_is_predicted_by_models_of_other_students(spark, small, tmp_path):
    found = ml.gpa_cross_validation(spark, small, target=str(tmp_path))
    rows = found.collect()
    profiles = ml.profile_features(spark, small)
    assert len(rows) == profiles.count() and {r.fold for r in rows} == {1, 2, 3, 4, 5}
    assert found.select("student_id", "fold").distinct().count() == found.select("student_id").distinct().count()
    assert all(r.ensemble == pytest.approx((r.random_forest + r.gradient_boosting + r.ridge) / 3) for r in rows)
    report = {r.model: r for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    assert len(report) == 4 and sum(r.best for r in report.values()) == 1 and report["ensemble"].mean_r2 > 0.5
    again = PipelineModel.load(f"{tmp_path}/ensemble").transform(profiles).select(
        F.max(F.abs(F.col("ensemble") - (F.col("random_forest") + F.col("gradient_boosting") + F.col("ridge")) / 3)))
    assert again.first()[0] < 1e-9


def test_hardly_any_profiles(spark, folder):
    row = {"student_id": "1", "academic_year": 2020, "gpa": 3.0}
    assert [r.ensemble for r in ml.gpa_cross_validation(spark, folder(student_profiles=[row])).collect()] == [0.0]


def test_roc_curve_counts_every_row(spark, small):
    curve = ml.dropout_roc_curve(spark, small).collect()
    best = min(dropout_predictions(spark, small), key=lambda m: (-m[1], m[0]))
    rows = [(r.probability, r.dropout_risk) for r in best[2].collect()]
    assert {r.model for r in curve} == {best[0]}
    for r in curve:
        flagged = [y for p, y in rows if r.threshold is not None and p >= r.threshold]
        assert (r.true_positives, r.false_positives) == (flagged.count(1), flagged.count(0))
    assert {r.threshold for r in curve} == {None, *(p for p, _ in rows)}
    points = sorted((r.false_positive_rate, r.true_positive_rate) for r in curve)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    assert points[-1] == (1, 1) and area == pytest.approx(best[1])
