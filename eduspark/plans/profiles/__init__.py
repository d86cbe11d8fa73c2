"""Student-profile analytics: per-row metrics and flags, group reports,
descriptive statistics, correlation, hypothesis tests, ranks and trends."""

from .analysis import (correlation_matrix, describe_profiles, early_warning_flags, gap_trends,
                       group_tests, institution_report, iqr_outliers, percentile_rank,
                       period_impact, profile_performance_metrics, profile_train_test_split,
                       regional_disparity_index, risk_score_bands, score_trim_outliers,
                       ses_area_crosstab, subject_trend_stats, subject_weakness,
                       NUMERIC_COLUMNS, SUBJECTS, split_flag)
from .changes import division_gpa_changes
from .groups import division_gpa_projection, income_band_performance, risk_group_profile

__all__ = ["correlation_matrix", "describe_profiles", "early_warning_flags", "gap_trends", "group_tests",
           "institution_report", "iqr_outliers", "percentile_rank", "period_impact",
           "profile_performance_metrics", "profile_train_test_split", "regional_disparity_index",
           "risk_score_bands", "score_trim_outliers", "ses_area_crosstab", "subject_trend_stats",
           "subject_weakness", "NUMERIC_COLUMNS", "SUBJECTS", "split_flag",
           "division_gpa_changes", "division_gpa_projection", "income_band_performance", "risk_group_profile"]
