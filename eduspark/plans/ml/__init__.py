"""Models over student profiles with pyspark.ml: GPA regression, dropout
classification, batch risk scoring, permutation importance and k-means
segments."""

from .models import (batch_risk_scoring, dropout_classifier, feature_stages, gpa_regression,
                     permutation_importance, profile_features, save_models, student_segments)
from .validation import dropout_roc_curve, gpa_cross_validation

__all__ = ["batch_risk_scoring", "dropout_classifier", "feature_stages", "gpa_regression",
           "permutation_importance", "profile_features", "save_models", "student_segments",
           "dropout_roc_curve", "gpa_cross_validation"]
